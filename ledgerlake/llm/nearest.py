"""Exact top-k search by inner product with a pivot-distance index.

All vectors get one more component that brings them to the same length; a query gets
zero there. The largest inner products are then the smallest distances. The index keys
each vector by its nearest pivot and its distance to it, and stores sorted rings of
neighbours in that order. A query first searches the rings where its best results can
be, and then every other ring that the triangle inequality cannot exclude.

Pivots come from a bounded sample; they decide how much is excluded, not the result.
Vectors and queries are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import materialize

#: Vectors of a ring, and queries compared with it at once.
RING, QUERIES = 2048, 256
#: Beyond so many rings, rings grow instead, which bounds what each task knows of the index.
MOST_RINGS = 65_536


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null if the vector is null or holds a null, NaN or infinite one."""
    number = lambda x: x.cast("double")
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < F.lit(float("inf")))
    return F.when(F.forall(vector, usable), F.transform(vector, lambda x: F.floor(number(x) * scale)))


class Pivots:
    """Distances to the pivots in the lengthened space; ``longest`` is the greatest squared length of any vector."""

    def __init__(self, sample: np.ndarray, longest: float, count: int):
        self.longest = longest
        points = self._lengthened(sample)
        chosen, distance = [0], np.full(len(points), np.inf)
        while len(chosen) < min(count, len(points)):  # each next one as far as can be from those before
            distance = np.minimum(distance, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
            if distance.max() <= 0:
                break
            chosen.append(int(distance.argmax()))
        self.points = points[chosen]

    def _lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def _distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * points @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        return self._distances(self._lengthened(vectors))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return self._distances(np.column_stack([vectors, np.zeros(len(vectors))]))


def _matrix(lists: pa.ListArray | pa.ListScalar, size: int) -> np.ndarray:
    values = lists.values if isinstance(lists, pa.ListScalar) else lists.flatten()
    return values.to_numpy().reshape(-1, size)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floating point is used only where it cannot round."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _blocks(keyed: DataFrame, rows: int, size: int) -> DataFrame:
    """Packs rows (``pivot``, ``distance``, ``id``, ``vector``) into blocks of neighbours in that order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            pivots = batch.column("pivot").to_numpy()
            cuts = np.flatnonzero(np.r_[False, pivots[1:] != pivots[:-1]])
            for part in (batch.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(batch)])):
                while len(part):
                    if held and (held[0].column("pivot")[0] != part.column("pivot")[0] or sum(map(len, held)) == rows):
                        yield packed(held)
                        held = []
                    free = rows - sum(map(len, held))
                    held.append(part.slice(0, free))
                    part = part.slice(free)
        if held:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(held).combine_chunks().to_batches(rows)[0]
        distances = whole.column("distance")
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [whole.column("pivot")[:1], distances[:1], distances[-1:], one(whole.column("id")), one(whole.column("vector").flatten())],
            names=["pivot", "low", "high", "ids", "vectors"],
        )

    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(parts, "pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    blocks = ordered.mapInArrow(pack, "pivot int, low double, high double, ids array<bigint>, vectors array<bigint>")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _search(rings: DataFrame, queries: DataFrame, wanted: DataFrame, k: int, size: int) -> DataFrame:
    """The ``k`` best of each wanted pair of query block and ring, as ``query_id``, ``vec_id``, ``score``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, query_ids, query_vectors in zip(*(batch.column(c) for c in ("ids", "vectors", "query_ids", "query_vectors"))):
                ids, own = ids.values.to_numpy(), query_ids.values.to_numpy()
                found = []
                for query, scores in zip(own, _products(_matrix(query_vectors, size), _matrix(vectors, size))):
                    rows = np.flatnonzero(ids != query)
                    if len(rows) > k:
                        rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - k)[len(rows) - k]]
                    rows = rows[np.lexsort((ids[rows], -scores[rows]))][:k]
                    found.append((np.full(len(rows), query), ids[rows], scores[rows]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    asked = wanted.join(queries.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), "query_block")
    return asked.join(rings.select(F.col("block").alias("ring"), "ids", "vectors"), "ring").mapInArrow(compare, "query_id bigint, vec_id bigint, score bigint")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(
    table: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024, pivots: int = 32, sample: int = 2_000
) -> DataFrame:
    """For each query row, the ``k`` other rows of greatest inner product (``query_id``, ``rank``, ``vec_id``, ``score``).

    Components become ``floor(scale * x)``; ties go to the smaller id. Fewer than ``k``
    other rows are all returned. Rows with a null id, or whose vector is null or holds a
    null or non-finite component, take no part; a shorter vector counts as padded with
    zeros. A row is no result of a query with its own id. Rows of equal id all count.
    """
    usable = table.select(F.col(key).cast("long").alias("id"), whole_numbers(F.col(vector), scale).alias("vector"), is_query.alias("asks")).where("id is not null and vector is not null")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows, size, longest = usable.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    result = "query_id bigint, rank int, vec_id bigint, score bigint"
    if not rows or not size:
        return table.sparkSession.createDataFrame([], result)
    padded = usable.withColumn("vector", F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.get("vector", i), F.lit(0).cast("long"))))
    drawn = padded.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()
    centres = Pivots(np.array([r.vector for r in drawn], np.float64), longest, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = centres.of_vectors(_matrix(batch.column("vector"), size).astype(np.float64))
            nearest = distances.argmin(axis=1)
            columns = [pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(nearest)), nearest]), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, names=["pivot", "distance", *batch.schema.names])

    keyed = padded.mapInArrow(place, "pivot int, distance double, id bigint, vector array<bigint>, asks boolean")
    rings = _blocks(keyed.drop("asks"), max(RING, rows // MOST_RINGS), size)
    queries = _blocks(keyed.where("asks").drop("asks"), QUERIES, size)
    # At most MOST_RINGS rows, and one more for each pivot and partition.
    known = rings.select("block", "pivot", "low", "high").toPandas()

    def promising(first: bool):
        """Rings worth a search by a block: those that promise each query most, or all others that may hold a result."""

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ring_blocks, ring_pivots, low, high = (known[c].to_numpy() for c in ("block", "pivot", "low", "high"))
            for batch in batches:
                for row in range(len(batch)):
                    vectors = _matrix(batch.column("vectors")[row], size).astype(np.float64)
                    away = centres.of_queries(vectors)[:, ring_pivots]
                    gap = np.maximum(np.maximum(low - away, away - high), 0)
                    most = ((vectors**2).sum(axis=1)[:, None] + longest - gap**2) / 2
                    best = np.unique(most.argmax(axis=1))
                    if first:
                        wanted = best
                    else:
                        reached = dict(zip(*(batch.column(c)[row].values.to_pylist() if batch.column(c)[row].is_valid else [] for c in ("reached_by", "reached"))))
                        least = np.array([reached.get(i, -np.inf) for i in batch.column("ids")[row].values.to_pylist()], np.float64)
                        slack = 1e-6 * (longest + 1)  # distances are rounded
                        wanted = np.setdiff1d(np.flatnonzero((most + slack >= least[:, None]).any(axis=0)), best)
                    block = np.full(len(wanted), batch.column("block")[row].as_py())
                    yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(ring_blocks[wanted], pa.int64())], names=["query_block", "ring"])

        return choose

    pairs = "query_block bigint, ring bigint"
    near = materialize(_best(_search(rings, queries, queries.mapInArrow(promising(True), pairs), k, size), k))
    # A query's k-th best so far; one with fewer results yet has none and searches everywhere.
    reached = near.where(F.col("rank") == k).select(F.col("query_id"), "score")
    members = queries.select("block", F.explode("ids").alias("query_id")).join(reached, "query_id").groupBy("block")
    reached = members.agg(F.collect_list(F.struct("query_id", "score")).alias("x")).select("block", F.col("x.query_id").alias("reached_by"), F.col("x.score").alias("reached"))
    others = queries.join(reached, "block", "left").mapInArrow(promising(False), pairs)
    far = _search(rings, queries, others, k, size)
    return _best(near.drop("rank").union(far), k).select("query_id", "rank", "vec_id", "score")
