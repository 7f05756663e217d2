"""Transaction lifecycles and reproducible synthetic transactions.

A settled transaction is the last of two status rows: a ``Pending`` row when it
is created and a ``Settled`` row when it settles. :func:`expand_lifecycle`
rebuilds both rows from the settled one, and :func:`generate_transactions`
draws new transactions the same way the demo producer does -- 25 customers,
amounts from 2.50 to 500.00, created within the 29 days before a reference
time and settled one minute to an hour later -- but seeded, so any partition
count yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.relational import PENDING, SETTLED
from ledgerlake.schemas import TRANSACTION_AMOUNT, TRANSACTION_COLUMNS


def expand_lifecycle(transactions: DataFrame) -> DataFrame:
    """Two rows per settled transaction: its ``Pending`` row (status ``Pending``,
    no ``settledAt``) and the ``Settled`` row unchanged. Other statuses give nothing."""
    cols = [F.col(c) for c in TRANSACTION_COLUMNS]
    pending = F.struct(*[
        F.lit(PENDING).alias("status") if c == "status"
        else F.lit(None).cast("timestamp").alias("settledAt") if c == "settledAt"
        else F.col(c)
        for c in TRANSACTION_COLUMNS
    ])
    settled = F.struct(*cols)
    return (transactions.where(F.col("status") == F.lit(SETTLED))
            .select(F.inline(F.array(pending, settled)))
            .select(*TRANSACTION_COLUMNS))


def uniform_draw(seed: int, field: str, row: Column) -> Column:
    """A uniform integer in ``[0, 2^32)`` from the seed, a field name and a row number.

    It is the first 32 bits of ``md5("seed:field:row")``, so it depends on
    nothing but its inputs.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw_between(seed: int, field: str, row: Column, low: int, high: int) -> Column:
    """A draw in ``[low, high]`` (both included)."""
    return F.lit(low) + uniform_draw(seed, field, row) % F.lit(high - low + 1)


def _uuid_text(seed: int, row: Column) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("id"), row.cast("string")))
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.concat(F.lit("4"), F.substring(digest, 14, 3)),
                       F.substring(digest, 17, 4), F.substring(digest, 21, 12))


def generate_transactions(spark: SparkSession, count: int, seed: int = 0,
                          as_of: str = "2026-12-01T00:00:00Z", customers: int = 25,
                          partitions: int | None = None) -> DataFrame:
    """``count`` synthetic settled transactions with their ``Pending`` rows, in
    creation order (``Pending`` before ``Settled`` on ties), ``2 * count`` rows.

    Columns are those of the transaction table. ``as_of`` replaces the wall
    clock of the demo producer; ``customers`` sets the pool size.
    """
    row = F.col("id")
    base = spark.range(0, count, numPartitions=partitions)
    reference = F.unix_micros(F.lit(as_of).cast("timestamp"))
    days_back = draw_between(seed, "days", row, 1, 29)
    seconds_back = draw_between(seed, "seconds", row, 0, 86_399)
    created_us = reference - days_back * F.lit(86_400_000_000) - seconds_back * F.lit(1_000_000)
    settle_after = draw_between(seed, "settle", row, 60, 3_599)
    cents = draw_between(seed, "amount", row, 250, 50_000)
    settled = base.select(
        _uuid_text(seed, row).alias("id"),
        F.lit(SETTLED).alias("status"),
        F.timestamp_micros(created_us).alias("createdAt"),
        F.timestamp_micros(created_us + settle_after * F.lit(1_000_000)).alias("settledAt"),
        F.concat(F.lit("customer-"), (draw_between(seed, "customer", row, 1, customers)).cast("string")).alias("customerId"),
        F.lit("GBP").alias("currency"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast(TRANSACTION_AMOUNT).alias("amount"),
    )
    return expand_lifecycle(settled).orderBy("createdAt", "id", "status")
