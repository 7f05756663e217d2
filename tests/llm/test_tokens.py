"""Digests of token ids and of decoded texts against the tokenizers library, on made-up texts."""

from __future__ import annotations

from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import bpe
from ledgerlake.llm.memory import Remembered
from ledgerlake.llm.queries import tokenizer_text


def test_digests_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(bpe, "IDS", 7)  # characters are cut between ids
    text = tokenizer_text("byte_bpe_50k.json")
    library = Tokenizer.from_str(text)
    texts = ["", None, "a", "Größe 😀😀 日本語 <|endoftext|> end", " \x1c  x\r\n\n  y ", "word " * 400, "é" * 50, "<|endoftext|>" * 3]
    texts += ["".join(chr(32 + (i * j) % 900) for j in range(300)) for i in range(1, 40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id int, text string, n_tokens int")
    found = {r.doc_id: tuple(r)[1:] for r in bpe.round_trip_digests(docs, text).collect()}
    digest = lambda value: sha256(value.encode()).hexdigest()
    for i, t in [*enumerate(texts), (None, "a")]:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))), t


@pytest.mark.parametrize("most", [2, 20, 1000])
def test_remembered_results_stay_at_hand(most):
    known = Remembered(most)
    for start in range(0, 60, 3):
        keys = {0, *range(start, start + 9)}
        new = known.unknown(keys)
        known.update((key, -key) for key in new)
        assert all(known[key] == -key for key in keys) and len(known) <= most // 2 + len(keys)
