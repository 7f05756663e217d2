"""Packs token sequences of documents into as few training sequences as it can.

Best fit, largest pieces first, in supersteps. Pieces are range-sorted by length and
numbered within their length. In each superstep all pieces of one length go at once to
the smallest gaps that take them (the successors of their length among the gaps); rank
decides which piece gets which gap. The gaps left are sorted in again, and the next
length follows. Pieces of one length, and sequences with one gap, need not be told apart
for that: what the sweep works on are counts by length, at most one for each length up
to the capacity, however many documents there are. Each piece then finds its place by
its rank.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.arrow import appended, in_slices, number_lists, schema_with
from ledgerlake.llm.memory import Remembered
from ledgerlake.session import materialize

REMEMBERED = 300_000
#: Signs that are a word of their own behind letters, however many follow each other. (The apostrophe is not: it starts endings such as ``'s``.)
SIGNS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class WordIds:
    """Token ids of texts as little-endian bytes; words between spaces are encoded once.

    Only for tokenizers that lower-case, drop white space, and split words from signs.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # For text that is lower-case letters and spaces already.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known, self.letters = Remembered(REMEMBERED), Remembered(REMEMBERED)
        self.signs: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn_letters(self, words: list[str]) -> None:
        """Encodes words of letters alone, many in one text: each ends with the only token that can end a word."""
        for at in range(0, len(words), 2000):
            some = words[at : at + 2000]
            text = normalize("NFC", " ".join(some))
            if text.replace(" ", "").isalpha():
                ids = np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4")
            else:  # a few letters are written as a letter and a mark
                ids = self._encode(text)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some) and ends[-1] == len(ids):
                whole, edges = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.letters.update((w, whole[a:b]) for w, a, b in zip(some, edges, edges[1:]))
            else:
                self.letters.update((w, self._encode(w).tobytes()) for w in some)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.signs) > REMEMBERED:
            self.signs = {"": b""}
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if new := self.known.unknown(set(chain.from_iterable(words))):
            # A word is mostly letters with perhaps signs behind them, which are a word of their own.
            parts = {}
            for word in new:
                core = word.rstrip(SIGNS)
                plain = core.lower()
                parts[word] = (plain, word[len(core) :]) if plain.isalpha() and "Σ" not in core else None
            self._learn_letters(list(self.letters.unknown({p[0] for p in parts.values() if p})))
            for word, part in parts.items():
                if part:
                    letters, signs = part
                    if signs not in self.signs:
                        self.signs[signs] = self._encode(signs).tobytes()
                    self.known[word] = self.letters[letters] + self.signs[signs]
                else:
                    self.known[word] = self._encode(word).tobytes()
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def ids_of(tokenizer: str) -> WordIds:
    """The encoder of a tokenizer; tasks of one Python worker share what it has learned."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, keep_ids: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids and an ``end`` id, in pieces of at most ``capacity``.

    One row for each piece: key, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` and, if wanted, ``ids``. Only documents longer than the
    capacity are cut. Null and empty texts have the ``end`` id alone. Rows with a null or
    repeated key are documents like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key_type = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type)] + [T.StructField(n, t) for n, t in (("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids_crc32", T.LongType()))] + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = ids_of(shared.value), np.array([end], "<u4").tobytes()
        for batch in in_slices(batches, text, (2 if keep_ids else 8) << 20):  # ids take as much room as their words
            rows, piece, found = [], [], []
            for row, ids in enumerate(words.encode([t or "" for t in batch.column(text).to_pylist()])):
                ids += last
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append(row)
                    piece.append(number)
                    found.append(ids[at : at + 4 * capacity])
            numbers = np.array(piece, np.int32)
            columns = {
                key: batch.column(key).take(pa.array(rows, pa.int64())),
                "piece": pa.array(numbers),
                "start": pa.array(numbers.astype(np.int64) * capacity),
                "length": pa.array([len(f) // 4 for f in found], pa.int64()),
                "ids_crc32": pa.array(map(crc32, found), pa.int64()),
            }
            if keep_ids:
                columns["ids"] = number_lists(found)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.select(key, text).mapInArrow(cut, schema)


def sweep(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    A row for each run of pieces placed alike: length, rank of the first, first sequence,
    offset there, and how many pieces of the run each sequence takes.
    """
    runs, opened = [], 0
    gaps: list[int] = []  # sizes of all gaps, ascending
    sequences: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence and number of sequences

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in sequences:
                insort(gaps, gap)
                sequences[gap] = []
            sequences[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = sequences[gap].pop()
                if not sequences[gap]:
                    del sequences[gap], gaps[at]
            else:
                gap = capacity
                first, number = opened, -(-left // (capacity // length))
                opened += number
            each = gap // length
            full = min(number, left // each)
            runs.append((length, rank, first, capacity - gap, each))
            leave(gap - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < number:
                if left:
                    leave(gap - left * length, first + full, 1)
                    rank, left, full = rank + left, 0, full + 1
                leave(gap, first + full, number - full)
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Each sequence is filled from offset 0 without a gap. Rows are neither merged nor
    dropped; no rows give an empty table.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(pieces)  # a range sort reads its input twice

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count = None, 0
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            starts = np.flatnonzero(np.r_[True, lengths[1:] != lengths[:-1]]) if len(lengths) else np.empty(0, int)
            rank = np.arange(len(lengths)) - np.repeat(starts, np.diff(np.r_[starts, len(lengths)]))
            if len(lengths):
                if lengths[0] == last:
                    rank[: starts[1] if len(starts) > 1 else None] += count
                last, count = lengths[-1], rank[-1] + 1
            yield appended(batch, {"rank": pa.array(rank)})

    ordered = pieces.repartitionByRange(parts, "length", F.xxhash64(*[c for c in pieces.columns if c != "ids"])).sortWithinPartitions("length")
    ranked = materialize(ordered.mapInArrow(number, schema_with(pieces, {"rank": T.LongType()})).withColumn("part", F.spark_partition_id()))
    # Parts are ranges of lengths: there are no more rows here than parts and lengths together.
    before, counts = {}, {}
    for row in sorted(ranked.groupBy("part", "length").count().collect()):
        before[row["part"], row["length"]] = counts.get(row["length"], 0)
        counts[row["length"]] = counts.get(row["length"], 0) + row["count"]
    runs = sweep(counts, capacity)
    order = np.lexsort((runs[:, 1], runs[:, 0]))
    shared = pieces.sparkSession.sparkContext.broadcast((runs[order], before))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, before = shared.value
        most = int(runs[:, 1].max(initial=0)) + 1
        for batch in batches:
            length, rank, part = (batch.column(c).to_numpy() for c in ("length", "rank", "part"))
            keys, which = np.unique(np.column_stack([part, length]), axis=0, return_inverse=True)
            rank = rank + np.array([before[p, n] for p, n in keys.tolist()], np.int64)[which.reshape(-1)]
            run = np.searchsorted(runs[:, 0] * most + runs[:, 1], length * most + np.minimum(rank, most - 1), side="right") - 1
            _, first_rank, sequence, offset, each = runs[run].T
            columns = {"sequence_id": pa.array(sequence + (rank - first_rank) // each), "offset": pa.array(offset + (rank - first_rank) % each * length)}
            yield appended(batch.drop_columns(["rank", "part"]), columns)

    return ranked.mapInArrow(place, schema_with(pieces, {"sequence_id": T.LongType(), "offset": T.LongType()}))
