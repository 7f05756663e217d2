"""Hard negatives: other-label vectors that an anchor likes almost as much as its own kind.

Every vector is stored with the mean and the deviation of its segments, for one segment, then
four, then sixteen. The inner product of two segments lies around the product of their means,
at most the product of their deviations away. So a few numbers tell what a vector can reach:
those that cannot be among the best are left out, the others are looked at in finer segments,
and only what is left is multiplied out.

Anchors meet all vectors in blocks of rows, each block pair in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import materialize

SEGMENTS = (1, 4, 16)
#: Anchors and vectors of a block.
ANCHORS, VECTORS = 1_024, 32_768


def summarize(vectors: np.ndarray) -> np.ndarray:
    """Per vector and number of segments: means (times the root of a segment's length), then deviations."""
    columns = []
    for count in SEGMENTS:
        length = -(-vectors.shape[1] // count)
        parts = np.pad(vectors, ((0, 0), (0, length * count - vectors.shape[1]))).reshape(len(vectors), count, length)
        means = parts.mean(axis=2)
        columns += [means * np.sqrt(length), np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))]
    return np.concatenate(columns, axis=1)


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy().reshape(len(table), -1)


class Block:
    """Vectors with their summaries, as they reach a task."""

    def __init__(self, table: pa.Table):
        self.rows, self.ids, self.labels = (table.column(c).to_numpy() for c in ("row", "id", "label"))
        self.vectors, self.summaries = _matrix(table, "vector"), _matrix(table, "summary")

    def search(self, anchor: np.ndarray, summary: np.ndarray, places: np.ndarray, most: int, windows: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and products of the ``most`` best products inside each window, ties to the smaller id."""
        start = 0
        for count in SEGMENTS:
            middle, end = start + count, start + 2 * count
            near = self.summaries[places, start:middle] @ summary[start:middle]
            away = self.summaries[places, middle:end] @ summary[middle:end]
            away += 1e-9 * (np.abs(near) + away) + 0.01  # sums are rounded, products are whole
            low, high, stays, start = near - away, near + away, np.zeros(len(places), bool), end
            for least, greatest in windows:
                sure = low[(low >= least) & (high <= greatest)]
                if len(sure) >= most:
                    least = np.partition(sure, len(sure) - most)[len(sure) - most]
                stays |= (high >= least) & (low <= greatest)
            places = places[stays]
        products = self.vectors[places] @ anchor
        found = []
        for least, greatest in windows:
            inside = np.flatnonzero((products >= least) & (products <= greatest))
            best = inside[np.lexsort((self.ids[places[inside]], -products[inside]))[:most]]
            found.append((places[best], products[best]))
        return found


def _usable(table: DataFrame, is_anchor: Column, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """Rows that take part, numbered, with whole numbers for components and their summaries."""
    kept = table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(vector).cast("array<double>").alias("vector"))
    kept = kept.where("id is not null and label is not null and size(vector) > 0")
    size = kept.agg(F.max(F.size("vector"))).first()[0] or 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            values = np.zeros((len(batch), size))
            values[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)  # null becomes NaN
            usable = np.isfinite(values).all(axis=1)
            whole = np.floor(values[usable] * scale)
            summaries = summarize(whole)
            one = lambda matrix: pa.FixedSizeListArray.from_arrays(pa.array(matrix.reshape(-1)), matrix.shape[1]).cast(pa.list_(pa.from_numpy_dtype(matrix.dtype)))
            rest = batch.drop_columns(["vector"]).filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*rest.columns, one(whole.astype(np.int64)), one(summaries)], names=[*rest.schema.names, "vector", "summary"])

    rows = kept.mapInArrow(read, "id bigint, label bigint, asks boolean, vector array<bigint>, summary array<double>")
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def _ranked(found: DataFrame, of: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*of).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding"
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best rows of other labels.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``. A score is the inner product with the anchor, each component x taken as
    ``floor(scale * x)``. A negative scores at least ``share`` percent of the positive and no
    more than it; each pair gets the first ``negatives`` of them by score, ties by smaller id,
    or all if there are fewer.

    Labels are whole numbers. Rows with a null id or label, or whose vector is null, empty or
    holds a null or non-finite component, take no part; a shorter vector counts as padded with
    zeros. Rows of equal id are rows like any others. Other columns are ignored, and a table
    without anchors gives an empty one.
    """
    rows = _usable(table, is_anchor, key, label, vector, scale)
    count, anchors = rows.agg(F.count("*"), F.count_if("asks")).first()
    groups, lanes = max(1, -(-anchors // ANCHORS)), max(table.sparkSession.sparkContext.defaultParallelism, -(-count // VECTORS))
    group, lane = F.pmod(F.xxhash64("row"), F.lit(groups)), F.pmod(F.xxhash64("row", F.lit(1)), F.lit(lanes))
    every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    vectors = rows.drop("asks").withColumn("lane", lane).withColumn("group", every(groups))

    def search(asked: DataFrame, compare, schema: str) -> DataFrame:
        """``compare`` finds what a block of vectors has for each anchor."""

        def run(asking: pa.Table, there: pa.Table) -> pa.Table:
            found = []
            if len(asking) and len(there):
                block, own = Block(there), Block(asking)
                for place in range(len(asking)):
                    found += compare(block, own, place, asking)
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
            return pa.table(columns, names=names)

        names = [column.split()[0] for column in schema.split(", ")]
        # Both sides stem from one table; under names of their own Spark can tell their columns apart.
        spread = asked.select(*(F.col(c).alias(c) for c in asked.columns), group.alias("group"), every(lanes).alias("lane"))
        return spread.groupBy("group", "lane").cogroup(vectors.groupBy("group", "lane")).applyInArrow(run, schema)

    def same_label(block: Block, own: Block, place: int, asking: pa.Table) -> list[tuple]:
        others = np.flatnonzero((block.labels == own.labels[place]) & (block.rows != own.rows[place]))
        [(best, scores)] = block.search(own.vectors[place], own.summaries[place], others, positives, [(-np.inf, np.inf)])
        return [(np.full(len(best), own.rows[place]), block.rows[best], block.ids[best], scores)]

    def other_label(block: Block, own: Block, place: int, asking: pa.Table) -> list[tuple]:
        others = np.flatnonzero(block.labels != own.labels[place])
        liked = asking.column("liked")[place].values.to_numpy()
        windows = [(-(-share * score // 100), score) for score in liked.tolist()]
        found = block.search(own.vectors[place], own.summaries[place], others, negatives, windows)
        return [(np.full(len(best), own.rows[place]), np.full(len(best), score), block.ids[best], scores) for score, (best, scores) in zip(liked, found)]

    asking = rows.where("asks").drop("asks")
    near = search(asking, same_label, "anchor bigint, row bigint, id bigint, score bigint")
    near = materialize(_ranked(near, ["anchor"], positives).select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    liked = near.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_set("positive_score")).alias("liked"))
    hard = search(asking.join(liked, "row"), other_label, "anchor bigint, positive_score bigint, id bigint, score bigint")
    hard = _ranked(hard, ["anchor", "positive_score"], negatives)
    named = asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return near.join(hard, ["anchor", "positive_score"]).join(named, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
