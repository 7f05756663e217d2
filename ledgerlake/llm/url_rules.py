"""Allow and block rules for URLs, matched by hash joins.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains. Each URL is expanded into the host suffixes and path beginnings that
rules can have, and these meet the rules in an equi-join on a short hash prefix. The
full digests then confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substr(url, start + 3)).otherwise("")


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", prefix: int = 8) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` (with its leading slash) and ``verdict``.
    Of the rules that fit, the longest by host and path together wins, then the one
    with the longer host, then a block. Without one, ``rule`` is null and the verdict is
    ``default``; null, empty and unreadable URLs fit no rule. Rows are neither merged nor
    dropped; columns of ``pages`` with the names of the new ones are replaced.
    """
    labels = lambda host: F.size(F.split(host, r"\."))
    # How many labels and characters rules have: a few small numbers, whatever the number of rules.
    shapes = rules.select(labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    text = F.concat("host", "path")
    keyed = rules.select(
        F.sha2(text, 256).alias("digest"),
        F.struct(F.length(text).alias("size"), F.length("host").alias("host_size"), F.col("verdict"), text.alias("rule")).alias("found"),
    ).withColumn("short", F.left("digest", F.lit(prefix)))

    new = {"host": host_of(F.col(url)), "path": path_of(F.col(url))}
    placed = pages.drop("rule", "verdict").withColumns(new)
    expressions = [
        F.when(
            (labels(F.col("host")) >= s.labels) & (F.length("path") >= s.chars),
            F.concat(F.substring_index("host", ".", -s.labels), F.left("path", F.lit(s.chars))),
        )
        for s in shapes
    ]
    expanded = (
        placed.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *expressions))).alias("expression"))
        .withColumn("full", F.sha2("expression", 256))
        .withColumn("short", F.left("full", F.lit(prefix)))
    )
    decided = (
        expanded.join(keyed, "short").where("full = digest")
        .groupBy("host", "path").agg(F.max("found").alias("found"))
    )
    return placed.join(decided, ["host", "path"], "left").select(
        *[c for c in placed.columns if c not in new],
        *new,
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
