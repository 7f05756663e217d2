"""Near-duplicate groups of documents by SimHash fingerprints.

Two fingerprints are linked if at most ``max_distance`` of their 64 bits differ. The
bits are cut into parts, correlated ones together, and each part gets a threshold
of its own: the thresholds of ``m`` parts add up to ``max_distance - m + 1``, so by
the pigeonhole principle linked fingerprints agree within the threshold in one part
at least (a part with threshold -1 is not searched). Which cut and thresholds are
cheapest follows from a bounded sample of fingerprints; they never change the
result. Fingerprints that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ledgerlake.llm.arrow import appended, in_slices, schema_with
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.joins import sized
from ledgerlake.session import materialize

BITS = 64
SEED = 42


def fingerprint_of(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, A-Z lower-cased; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Adds each row's fingerprint as a signed 64-bit number; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            values = [fingerprint_of(t or "", shingle) for t in batch.column(text).to_pylist()]
            yield appended(batch, {fingerprint: pa.array(values, pa.int64())})

    return docs.mapInArrow(run, schema_with(docs, {fingerprint: T.LongType()}))


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Cuts the columns of a 0/1 matrix into parts of nearly equal size that hold correlated columns."""
    spread = bits.std(axis=0)
    centred = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
    likeness = np.abs(centred.T @ centred) / max(len(bits), 1)
    free, cut = list(range(bits.shape[1])), []
    for size in (len(x) for x in np.array_split(np.arange(bits.shape[1]), parts)):
        part = [max(free, key=lambda b: likeness[b, free].sum())]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: likeness[b, part].sum()))
            free.remove(part[-1])
        cut.append(sorted(part))
    return cut


def masks_of(part: list[int], threshold: int) -> list[int]:
    """Bit masks whose keys two fingerprints share in one case at least if they differ in ``threshold`` bits of the part or fewer."""
    if threshold < 0:
        return []
    whole = sum(1 << b for b in part)
    return [whole & ~sum(1 << b for b in left_out) for left_out in combinations(part, min(threshold, len(part)))]


def search_masks(sample: np.ndarray, rows: int, max_distance: int) -> list[int]:
    """The masks by which to search ``rows`` fingerprints, cheapest by the keys and candidates that the sample promises."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
    best: tuple[float, list[int]] = (float("inf"), [])
    for parts in range(max(1, max_distance), max_distance + 3):
        cut = correlated_parts(bits, parts)
        # allocation[t]: least cost of the parts so far with thresholds that add up to t, and those thresholds
        allocation: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for part in cut:
            costs = {t: _cost(sample, rows, part, t) for t in range(-1, max_distance + 1)}
            longer: dict[int, tuple[float, tuple[int, ...]]] = {}
            for total, (cost, chosen) in allocation.items():
                for t, more in costs.items():
                    longer[total + t] = min(longer.get(total + t, (float("inf"), ())), (cost + more, (*chosen, t)))
            allocation = longer
        cost, thresholds = allocation[max_distance - parts + 1]
        if cost < best[0]:
            best = cost, [m for part, t in zip(cut, thresholds) for m in masks_of(part, t)]
    return best[1]


def _cost(sample: np.ndarray, rows: int, part: list[int], threshold: int) -> float:
    """Estimated keys and candidate pairs of a part searched with a threshold."""
    if threshold < 0:
        return 0.0
    keys, chance = comb(len(part), min(threshold, len(part))), 2.0 ** -(len(part) - threshold)
    if threshold > 1:  # so many keys for each row that candidates matter little
        return keys * float(rows) + keys * chance * rows * rows / 2
    shared = 0.0
    for mask in masks_of(part, threshold):
        _, counts = np.unique(sample & np.uint64(mask), return_counts=True)
        shared += max((counts * (counts - 1.0)).sum() / max(len(sample) * (len(sample) - 1.0), 1.0), chance)
    return keys * float(rows) + shared * rows * rows / 2


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask


def links(fingerprints: DataFrame, max_distance: int = 2, sample_rows: int = 5_000, crowd: int = 2_000) -> DataFrame:
    """Links (``a`` > ``b``) between distinct fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one row for each value of its column ``fingerprint``. A key
    that more than ``crowd`` of them share is not compared pair by pair: see
    :func:`crowd_links`.
    """
    rows = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_rows).collect()
    masks = search_masks(np.array([r.fingerprint for r in sample], np.int64).view(np.uint64), rows, max_distance)
    key_of = lambda mask: F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
    search = F.array(*[F.struct(F.lit(i).alias("part"), key_of(mask).alias("key")) for i, mask in enumerate(masks)])
    keyed = fingerprints.select("fingerprint", F.inline(search))
    crowded = keyed.groupBy("part", "key").count().where(F.col("count") > crowd).drop("count")
    sparse = keyed.join(crowded, ["part", "key"], "left_anti")
    other = sparse.withColumnRenamed("fingerprint", "b")
    near = (
        sparse.withColumnRenamed("fingerprint", "a")
        .join(other, ["part", "key"])
        .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )
    dense = keyed.join(crowded, ["part", "key"], "left_semi").select("fingerprint").distinct()
    return near.union(crowd_links(dense, max_distance)).distinct()


def crowd_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect what pairwise comparison would, for many fingerprints close together.

    Two fingerprints differ in at most ``2 r`` bits if and only if some value lies
    within ``r`` bits of both. So each is sent to all values around it, and what meets
    there is linked to its smallest. No value is met by more fingerprints than there
    are values around one, whatever their number. An odd ``max_distance`` of ``2 r + 1``
    also sends each fingerprint's neighbours there, marked as such, and links those
    that meet an unmarked one.
    """
    radius = max_distance // 2
    flips = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(BITS), r)]
    near = fingerprints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in flips])).alias("flip")).select(
        "fingerprint", F.col("flip").bitwiseXOR(F.col("fingerprint")).alias("centre")
    )
    if max_distance % 2:
        single = F.array(*[F.lit(_signed(m)) for m in (0, *(1 << b for b in range(BITS)))])
        far = near.select("fingerprint", "centre", F.explode(single).alias("flip")).select(
            F.col("fingerprint").alias("b"), F.col("flip").bitwiseXOR(F.col("centre")).alias("centre")
        )
        met = near.withColumnRenamed("fingerprint", "a").join(far.distinct(), "centre")
        return met.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    met = near.groupBy("centre").agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    return met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a > b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its key, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that links lead to, the row's own included.
    Null and empty texts have fingerprint zero and are linked like any others. Rows of
    equal key or text all stay; a null key stays and names no group unless all keys
    of the group are null. No rows give an empty table.
    """
    marked = materialize(with_fingerprints(docs.select(key, text), shingle, text).drop(text))
    groups = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(links(groups.select("fingerprint"), max_distance))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document of smallest id stays.

    Rows of one id are one document. Those without an id go if any of them is a near
    copy of a document that has one.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance)
    copies = sized(groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__copy")))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("__copy")), "left_anti")
