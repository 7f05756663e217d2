"""Removal of passages that an earlier document already holds.

Every window of ``length`` consecutive words gets a Rabin-Karp hash (a polynomial of
its words' hashes, modulo 2**64). Windows are counted by hash over all documents, and
a document loses each word that lies in a window which a document of smaller id also
has; overlapping windows merge into one gap.

A block of documents sends each hash once, with the smallest id that has it there, so
that a passage in very many documents is met once for each block. What moves are long
arrays of hashes, not a row for each word. With ``n`` windows, the chance that one is
wrongly taken for a repeat is below ``n / 2**64``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from ledgerlake.llm.arrow import appended, in_slices, schema_with

BASE = np.uint64(0x9E3779B97F4A7C15)
#: A word with the white space before it.
SPACED_WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+")


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive word hashes."""
    windows = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length if len(windows) else 0):
        windows *= BASE
        windows += words[i : i + len(windows)]
    return windows


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _lists(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """The distinct keys of sorted ``keys``, and the list of values of each."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    offsets = pa.array(np.r_[first, len(keys)].astype(np.int32))
    return keys[first], pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def _later(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the rows whose hash a smaller id also has, and one row for each hash with its smallest id."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    first = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.empty(0, bool)
    smallest = ids[first][np.cumsum(first) - 1] if len(hashes) else ids
    later, kept = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order], kept[order] = ids > smallest, first
    return later, kept


def repeated_windows(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    """Per key: the hashes of its windows that a document of smaller key has too (``key``, ``windows``)."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            windows = [window_hashes(word_hashes(t or ""), length) for t in batch.column(text).to_pylist()]
            ids = np.repeat(batch.column(key).to_numpy(zero_copy_only=False), [len(w) for w in windows])
            hashes = np.concatenate([np.empty(0, np.uint64), *windows])
            later, kept = _later(hashes, ids)
            for known, rows in ((False, kept), (True, later)):
                part = (hashes[rows] % np.uint64(parts)).astype(np.int32)
                yield from _packed(part, known, ids[rows], hashes[rows])

    def read(batches: Iterator[pa.RecordBatch]) -> dict[bool, tuple[np.ndarray, np.ndarray]]:
        found: dict[bool, list] = {known: [(np.empty(0, np.int64), np.empty(0, np.uint64))] for known in (False, True)}
        for batch in batches:
            for known, *lists in zip(*(batch.column(i) for i in range(1, 5))):
                ids, counts, hashes = (x.values.to_numpy() for x in lists)
                found[known.as_py()].append((np.repeat(ids, counts), hashes.view(np.uint64)))
        return {known: tuple(map(np.concatenate, zip(*rows))) for known, rows in found.items()}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = read(batches)
        (ids, hashes), (known_ids, known_hashes) = found[False], found[True]
        later, _ = _later(hashes, ids)
        ids, hashes = np.r_[ids[later], known_ids], np.r_[hashes[later], known_hashes]
        owner = ((ids.view(np.uint64) * BASE >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
        yield from _packed(owner, True, ids, hashes)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes = read(batches)[True]
        order = np.argsort(ids, kind="stable")
        keys, lists = _lists(ids[order], hashes[order])
        for start in range(0, len(keys), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[start : start + 10_000]), lists[start : start + 10_000]], names=["key", "windows"])

    packed = "part int, known boolean, ids array<bigint>, counts array<int>, hashes array<bigint>"
    by_hash = docs.select(key, text).mapInArrow(collect, packed).repartitionById(parts, F.col("part"))
    by_document = by_hash.mapInArrow(settle, packed).repartitionById(parts, F.col("part"))
    return by_document.mapInArrow(gather, "key bigint, windows array<bigint>")


def _packed(part: np.ndarray, known: bool, ids: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part: its ids, how many hashes each has, and the hashes."""
    order = np.lexsort((ids, part))
    part, ids, hashes = part[order], ids[order], hashes[order]
    for p, start, end in _runs(part):
        keys, lists = _lists(ids[start:end], hashes[start:end])
        counts = pa.array(np.diff(lists.offsets.to_numpy()))
        columns = [pa.array([p], pa.int32()), pa.array([known]), _single(pa.array(keys)), _single(counts), _single(lists.values)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "known", "ids", "counts", "hashes"])


def _runs(sorted_values: np.ndarray) -> list[tuple[int, int, int]]:
    """Value, start and end of each run of equal values."""
    edges = np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1], True]) if len(sorted_values) else [0]
    return [(int(sorted_values[a]), int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])]


def _single(values: pa.Array) -> pa.ListArray:
    """One list that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def without_windows(text: str, windows: np.ndarray, length: int) -> tuple[str, int]:
    """The text without the words that the given windows cover, and how many those are."""
    own = window_hashes(word_hashes(text), length)
    starts = np.flatnonzero(np.isin(own, windows))
    edges = np.zeros(len(own) + length, np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    covered = np.cumsum(edges)[: len(own) + length - 1] > 0
    kept = [word for word, gone in zip(SPACED_WORD.findall(text), covered.tolist()) if not gone]
    return "".join(kept), int(covered.sum())


def remove_repeats(docs: DataFrame, length: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with repeated passages cut from ``text``, and the columns ``n_words`` and ``n_removed``.

    ``n_words`` counts the words before the cut. White space before a kept word stays as
    it was, and a text that loses nothing is unchanged. Null and empty texts have no
    words; texts shorter than a window lose nothing. Rows of equal key are one document
    to each other: neither loses to the other. A null key counts as larger than all others.
    """
    order = "__order"
    ordered = docs.withColumn(order, F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)))
    repeated = repeated_windows(ordered, length, order, text).select(F.col("key").alias(order), F.col("windows").alias("__windows"))
    joined = ordered.join(repeated, order, "left").drop(order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            texts, words, removed = [], [], []
            for t, windows in zip(batch.column(text).to_pylist(), batch.column("__windows")):
                words.append(len((t or "").encode().split()))
                gone = 0
                if windows.is_valid:
                    t, gone = without_windows(t, windows.values.to_numpy().view(np.uint64), length)
                texts.append(t)
                removed.append(gone)
            columns = {text: pa.array(texts, pa.string()), "n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield appended(batch, columns).drop_columns(["__windows"])

    schema = schema_with(joined, {text: T.StringType(), "n_words": T.LongType(), "n_removed": T.LongType()})
    return joined.mapInArrow(cut, T.StructType([f for f in schema if f.name != "__windows"])).select(*docs.columns, "n_words", "n_removed")


def removal_digests(docs: DataFrame, length: int = 13) -> DataFrame:
    """Per document: words, removed words, and the SHA-256 of the words that stay, joined by single spaces."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeats(docs.select("doc_id", "text"), length).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
