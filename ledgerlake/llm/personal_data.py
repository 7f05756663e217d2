"""Finds and masks e-mail addresses, IP addresses, card and phone numbers.

Plain patterns find what stands by itself. They lose numbers that stand side by side,
since one match runs on into the next and then fails its check, and phone numbers
without a country code. On every passage where they leave enough over, a
semi-Markov conditional random field scores whole candidate segments by features of the
entire span, and dynamic programming over segments of at most ``LONGEST`` pieces chooses
boundaries and kinds together. It is trained on a bounded sample of passages on which
the patterns are sure, alone, joined to each other and with phone numbers in national form.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ledgerlake.llm.arrow import appended, in_slices, schema_with

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

ADDRESS_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
COUNTRY = re.compile(r"\+[0-9]{1,3}(?:[ .-]+|(?=\())")
#: Phone numbers without their country code: three groups, five pairs or a long number behind an area code.
NATIONAL = re.compile(
    r"(?<![0-9])(?:\(?[0-9]{2,4}(?:\) ?|[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
    r"|0[0-9](?:[ .-][0-9]{2}){4}|\(?0[0-9]{2,4}(?:\) ?|[ -])[0-9]{5,8})(?![0-9])"
)

#: Words next to each other that hold a digit or an at sign.
PASSAGE = re.compile(r"[0-9@]\S*(?: \S*[0-9@]\S*)*")
PIECE = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
LONGEST = 24
SLOTS = 4096


def luhn(number: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = 0
    for i, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def valid(kind: str, found: str) -> bool:
    """The check that a match of the kind's pattern has to pass."""
    if kind == "ip":
        return IP.fullmatch(found) is not None and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    if kind == "email":
        return HOST.search(found) is not None
    digits = "".join(DIGITS.findall(found))
    if kind == "card":
        return CARD.fullmatch(found) is not None and 12 <= len(digits) <= 19 and luhn(digits)
    return (PHONE.fullmatch(found) or NATIONAL.fullmatch(found)) is not None and 9 <= len(digits) <= 15


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Matches of the patterns, by start and kind: those that pass their check, and those that fail it."""
    spans, end = [], 0
    for match in HOST.finditer(text) if "@" in text else ():
        begin = max(end, text.rfind("@", end, match.start()) + 1)
        local = text[begin : match.start()]
        if own := len(local) - len(local.rstrip(ADDRESS_CHARS)):
            spans.append(("email", match.start() - own, match.end()))
            end = match.end()
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    passed = [valid(kind, text[a:b]) for kind, a, b in spans]
    return [s for s, ok in zip(spans, passed) if ok], [s for s, ok in zip(spans, passed) if not ok]


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each passage that could hold personal data, whole words."""
    end = 0
    for match in PASSAGE.finditer(text):
        start = match.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = match.end()
        yield start, end


def without(text: str, spans: list[Span]) -> str:
    """The text with blanks in place of the spans."""
    parts, at = [], 0
    for _, start, end in spans:
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def could_hold(left: str) -> bool:
    """Whether any span in what the patterns left over could pass its check."""
    return "@" in left or len(DIGITS.findall(left)) >= 9 or IP.search(left) is not None


def nationally(text: str, spans: list[Span], sign: str = "") -> tuple[str, list[Span]]:
    """The passage with its phone numbers in national form, their digit groups as written or parted by ``sign``."""
    parts, moved, at, length = [], [], 0, 0
    for kind, start, end in spans:
        own = text[start:end]
        if kind == "phone" and (code := COUNTRY.match(own)) and len(DIGITS.findall(own[code.end() :])) >= 9:
            own = own[code.end() :]
            own = sign.join(re.findall(r"[0-9]+", own)) if sign else own
        parts += [text[at:start], own]
        length += start - at
        moved.append((kind, length, length + len(own)))
        length, at = length + len(own), end
    return "".join([*parts, text[at:]]), moved


def _features(text: str, start: int, end: int) -> np.ndarray:
    """Slots of what describes a whole segment and its surroundings."""
    span = text[start:end]
    digits = "".join(DIGITS.findall(span))
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "9", span))
    around = [("^" if not c else "9" if c.isdigit() else "a" if c.isalpha() else " " if c.isspace() else c) for c in (text[start - 1 : start] if start else "", text[end : end + 1])]
    groups = "-".join(str(len(g)) for g in re.findall(r"[0-9]+", span))
    facts = ["any", f"digits {len(digits)}", f"shape {shape[:40]}", f"first {shape[0]}", f"before {around[0]}", f"after {around[1]}", f"groups {groups[:40]}", f"signs {''.join(sorted(set(shape)))}"]
    facts += [f"passes {kind}" for kind, whole in (("ip", IP), ("card", CARD), ("phone", PHONE)) if whole.fullmatch(span) and valid(kind, span)]
    if HOST.search(span):
        facts.append("host")
    return np.array([xxh3_64_intdigest(f) % SLOTS for f in facts])


class Lattice:
    """Candidate segments of a passage: from piece ``i`` to before piece ``j``, with features."""

    def __init__(self, text: str):
        self.edges = [m.start() for m in PIECE.finditer(text)] + [len(text)]
        self.segments: list[tuple[int, int]] = []
        self.features: list[np.ndarray] = []
        count = len(self.edges) - 1
        alnum = [text[a].isascii() and text[a].isalnum() for a in self.edges[:-1]] + [False]
        for i in range(count):
            if not (alnum[i] or text[self.edges[i]] in "+(") or (i and alnum[i] and alnum[i - 1]):
                continue
            for j in range(i + 1, min(i + LONGEST, count) + 1):
                a, b = self.edges[i], self.edges[j]
                if alnum[j - 1] and not alnum[j] and ("@" in text[a:b] or sum(c.isdigit() for c in text[a:b]) >= 4):
                    self.segments.append((i, j))
                    self.features.append(_features(text, a, b))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.array([weights[f].sum(axis=0) for f in self.features]).reshape(-1, len(KINDS))

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """Probability of each segment with each kind, over all ways to cut the passage."""
        scores, count = self.scores(weights), len(self.edges) - 1
        whole = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.empty(0)
        ahead, behind = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
        ahead[0] = behind[count] = 0
        ending: dict[int, list[int]] = {}
        for n, (_, j) in enumerate(self.segments):
            ending.setdefault(j, []).append(n)
        for j in range(1, count + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[self.segments[n][0]] + whole[n] for n in ending.get(j, ()))])
        for j in range(count, 0, -1):
            behind[j - 1] = np.logaddexp(behind[j - 1], behind[j])
            for n in ending.get(j, ()):
                i = self.segments[n][0]
                behind[i] = np.logaddexp(behind[i], behind[j] + whole[n])
        outer = np.array([ahead[i] + behind[j] for i, j in self.segments]).reshape(-1, 1)
        return np.exp(outer + scores - ahead[count])

    def best(self, weights: np.ndarray) -> list[Span]:
        """The segments and kinds of the most likely way to cut the passage."""
        scores, count = self.scores(weights), len(self.edges) - 1
        reached: list[tuple[float, int, int]] = [(0.0, 0, -1)] + [(-np.inf, 0, -1)] * count  # score, from where, segment
        starting: dict[int, list[int]] = {}
        for n, (i, _) in enumerate(self.segments):
            starting.setdefault(i, []).append(n)
        for i in range(count):
            here = reached[i][0]
            reached[i + 1] = max(reached[i + 1], (here, i, -1))
            for n in starting.get(i, ()):
                j = self.segments[n][1]
                reached[j] = max(reached[j], (here + float(scores[n].max()), i, n))
        spans, at = [], count
        while at:
            _, start, n = reached[at]
            if n >= 0:
                spans.append((KINDS[int(scores[n].argmax())], self.edges[start], self.edges[at]))
            at = start
        return spans[::-1]


def train(examples: list[tuple[str, list[Span]]], rounds: int = 8, rate: float = 0.2, seed: int = 7) -> np.ndarray:
    """Weights of features by kind, by gradient ascent on the likelihood of the examples' spans.

    Besides each passage by itself, the model sees passages joined to each other, with
    borders the patterns cannot find, and phone numbers without their country code. No
    examples give zero weights.
    """
    weights = np.zeros((SLOTS, len(KINDS)))
    draw = random.Random(seed)
    joined = []
    for text, spans in examples:
        other, more = draw.choice(examples)
        joined.append((f"{text} {other}", spans + [(k, a + len(text) + 1, b + len(text) + 1) for k, a, b in more]))
    national = [nationally(*e, sign) for e in examples for sign in ("", draw.choice(".- "))]
    known = {text for text, _ in examples}
    prepared = []
    for text, spans in examples + joined + [e for e in national if e[0] not in known]:
        lattice, truth = Lattice(text), {(a, b): KINDS.index(k) for k, a, b in spans}
        wanted = np.zeros((len(lattice.segments), len(KINDS)))
        for n, (i, j) in enumerate(lattice.segments):
            if (kind := truth.get((lattice.edges[i], lattice.edges[j]))) is not None:
                wanted[n, kind] = 1
        if lattice.segments:
            prepared.append((lattice, wanted))
    for _ in range(rounds):
        draw.shuffle(prepared)
        for lattice, wanted in prepared:
            for features, step in zip(lattice.features, rate * (wanted - lattice.chances(weights))):
                weights[features] += step
        weights *= 0.999
    return weights


def find(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and those that the model adds where the patterns left something over.

    An added span overlaps none of the patterns' and passes its kind's check.
    """
    base, _ = pattern_spans(text)
    left, added = without(text, base), []
    for start, end in passages(text):
        if could_hold(left[start:end]):
            part = text[start:end]
            for kind, a, b in Lattice(part).best(weights):
                if valid(kind, part[a:b]) and left[start + a : start + b] == part[a:b]:
                    added.append((kind, start + a, start + b))
    return base, added


def examples_of(text: str) -> list[tuple[str, list[Span]]]:
    """Passages on which the patterns are sure: no match failed its check, none overlaps another, and nothing left over looks like a phone number."""
    base, failed = pattern_spans(text)
    left, found = without(text, base), []
    for start, end in passages(text):
        if any(a < end and b > start and b - a >= 9 for _, a, b in failed) or end - start > 200 or NATIONAL.search(left[start:end]):
            continue
        own = [(k, a - start, b - start) for k, a, b in base if start <= a and b <= end]
        if all(x[2] <= y[1] for x, y in zip(own, own[1:])):
            found.append((text[start:end], own))
    return found


def fit(docs: DataFrame, rows: int = 5_000, passages_used: int = 600, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Trains the model on at most ``passages_used`` passages of ``rows`` documents, drawn by a hash of their ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for t in batch.column(text).to_pylist() for e in examples_of(t or "")]
            spans = [[f"{k}:{a}:{b}" for k, a, b in own] for _, own in found]
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array(spans, pa.list_(pa.string()))], names=["passage", "spans"])

    drawn = docs.where(F.col(key).isNotNull()).select(key).distinct().orderBy(F.xxhash64(key), key).limit(rows)
    found = docs.select(key, text).join(F.broadcast(drawn), key).select(text).mapInArrow(read, "passage string, spans array<string>")
    sample = found.distinct().orderBy(F.size("spans") == 0, F.xxhash64("passage"), "passage").limit(passages_used).collect()
    split = lambda s: (s.split(":")[0], *map(int, s.split(":")[1:]))
    return train([(r.passage, [split(s) for s in r.spans]) for r in sample])


def with_spans(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``base`` and ``added``: arrays of ``kind``, ``start`` and ``end`` (characters, end exclusive), by start.

    Null and empty texts have none. Rows are neither merged nor dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            found = [find(t or "", shared.value) for t in batch.column(text).to_pylist()]
            columns = {name: pa.array([as_rows(f[i]) for f in found], pa.list_(span)) for i, name in enumerate(("base", "added"))}
            yield appended(batch, columns)

    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    return docs.mapInArrow(run, schema_with(docs, {"base": spans, "added": spans}))


def mask(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """The rows with each span replaced by its kind in angle brackets; of overlapping spans the first names the whole."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def masked(value: str | None) -> str | None:
        parts, at = [], 0
        for kind, start, end in sorted(sum(find(value or "", shared.value), []), key=lambda s: s[1]):
            if start >= at:
                parts += [value[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            column = pa.array([masked(t) for t in batch.column(text).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([column if name == text else batch.column(name) for name in batch.schema.names], names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each pattern, their digest, and all spans as ``kind:start:end``."""
    found = with_spans(docs.select("doc_id", "text"), fit(docs)).drop("text")
    order = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"])
    listed = lambda spans: F.array_join(F.transform(F.sort_array(F.transform(spans, order)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
