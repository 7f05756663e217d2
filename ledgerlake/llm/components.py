"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each linked node, the smallest node it can reach (columns ``node``, ``root``).

    Turns the links into stars in alternating steps: every node passes its smallest
    neighbour to its larger ones, then to its smaller ones. The number of steps grows
    with the logarithm of the longest path. Minima are combined before each shuffle,
    so a node with very many links is no load of its own. Links to itself and null
    ends are ignored; no links give an empty table.
    """
    stars = materialize(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    )
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = materialize(_to_smaller(_to_larger(stars)))
    return stars.union(stars.select("root", "root").distinct())


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())


def _to_larger(stars: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of it and its neighbours."""
    smallest = stars.groupBy("node").agg(F.min("root").alias("least"))
    larger = stars.select(F.col("root").alias("node"), F.col("node").alias("other"))
    return (
        larger.join(smallest, "node", "left")
        .select(F.col("other").alias("node"), F.coalesce("least", "node").alias("root"))
        .distinct()
    )


def _to_smaller(stars: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("root").alias("least"))
    others = stars.join(smallest, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return smallest.select("node", F.col("least").alias("root")).union(others).distinct()
