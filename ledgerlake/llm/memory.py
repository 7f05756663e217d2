"""What a Python worker has worked out and may need again, within bounds."""

from __future__ import annotations

from collections.abc import Hashable


class Remembered(dict):
    """Results by key. Once it is full, those not asked for lately are forgotten."""

    def __init__(self, most: int):
        super().__init__()
        self.most, self.older = most, {}

    def unknown(self, keys: set[Hashable]) -> set[Hashable]:
        """Those of the keys without a result; all others are at hand until the next call."""
        if len(self) > self.most // 2:
            self.older = dict(self)
            self.clear()
        new = keys.difference(self)
        kept = new.intersection(self.older)
        self.update((key, self.older[key]) for key in kept)
        return new - kept
