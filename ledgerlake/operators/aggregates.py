"""Grouped and windowed aggregates.

All aggregates here are decomposable (sums and counts), so Spark computes a
partial result in every map task before the shuffle. A customer holding a large
share of the rows therefore sends one partial row per task and window, not its
raw rows, and windowed groups spread that customer over many reducers.

Batch inputs group by an integer window index (epoch microseconds divided by
the window size), which hashes cheaply and needs no ``window`` struct. Streaming
inputs group by ``F.window`` on the watermarked column, which is what lets Spark
close windows and drop late rows in append mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import sum_abs_amount, sum_amount
from ledgerlake.functions.timecols import (bucket_of, bucket_start, duration_micros,
                                          local_wall_clock, utc_wall_clock)
from ledgerlake.schemas import PAYMENT_WINDOW_COLUMNS


def windowed_volume(payments: DataFrame, size: str = "10 minutes", time_col: str = "settledAt",
                    key: str = "customerId", amount: str = "amount") -> DataFrame:
    """Signed total and row count per customer and tumbling event-time window.

    Windows are half-open ``[start, start + size)`` and aligned to UTC midnight.
    Rows without an event time are left out; a null customer is one customer.
    ``totalAmount`` is null when every amount in the group is null; ``count``
    counts rows. Output: customerId, totalAmount, count, windowStart, windowEnd.
    """
    if payments.isStreaming:
        window = F.window(F.col(time_col), size)
        grouped = payments.groupBy(F.col(key).alias("customerId"), window.alias("_w"))
        result = grouped.agg(sum_amount(F.col(amount)).alias("totalAmount"),
                             F.count(F.lit(1)).alias("count"))
        return result.select("customerId", "totalAmount", "count",
                             F.col("_w.start").alias("windowStart"), F.col("_w.end").alias("windowEnd"))
    size_us = duration_micros(size)
    grouped = (payments.where(F.col(time_col).isNotNull())
               .groupBy(F.col(key).alias("customerId"), bucket_of(F.col(time_col), size_us).alias("_w")))
    result = grouped.agg(sum_amount(F.col(amount)).alias("totalAmount"), F.count(F.lit(1)).alias("count"))
    return result.select(
        "customerId", "totalAmount", "count",
        bucket_start(F.col("_w"), size_us).alias("windowStart"),
        bucket_start(F.col("_w") + 1, size_us).alias("windowEnd"),
    ).select(*PAYMENT_WINDOW_COLUMNS)


def daily_totals(transactions: DataFrame, time_col: str = "createdAt", amount: str = "amount",
                 zone: str = "UTC") -> DataFrame:
    """Absolute-amount total and amount count per calendar day of ``time_col``.

    Days are cut at midnight in ``zone`` (UTC by default). ``window_start`` and
    ``window_end`` are that midnight and the next, as wall-clock times of the
    zone (``timestamp_ntz``); a day may last 23 or 25 hours where clocks change.
    ``total_count`` counts non-null amounts and ``total_amount`` sums their
    absolute values (null when there are none). Rows without a time are left out.
    """
    if transactions.isStreaming:
        if zone != "UTC":
            raise ValueError("streaming daily totals are cut at UTC midnight")
        window = F.window(F.col(time_col), "1 day")
        grouped = transactions.groupBy(window.alias("_w"))
        result = grouped.agg(sum_abs_amount(F.col(amount)).alias("total_amount"),
                             F.count(F.col(amount)).alias("total_count"))
        return result.select(utc_wall_clock(F.col("_w.start")).alias("window_start"),
                             utc_wall_clock(F.col("_w.end")).alias("window_end"),
                             "total_amount", "total_count")
    local_day = F.to_date(local_wall_clock(F.col(time_col), zone))
    grouped = transactions.where(F.col(time_col).isNotNull()).groupBy(local_day.alias("_day"))
    result = grouped.agg(sum_abs_amount(F.col(amount)).alias("total_amount"),
                         F.count(F.col(amount)).alias("total_count"))
    return result.select(
        F.col("_day").cast("timestamp_ntz").alias("window_start"),
        F.date_add(F.col("_day"), 1).cast("timestamp_ntz").alias("window_end"),
        "total_amount", "total_count",
    )


def customer_row_counts(df: DataFrame, key: str = "customerId") -> DataFrame:
    """Rows per customer, every status and repeat included; null is one customer."""
    return df.groupBy(F.col(key).alias("customerId")).agg(F.count(F.lit(1)).alias("totalCount"))


def customer_id_counts(df: DataFrame, key: str = "customerId", id_col: str = "id") -> DataFrame:
    """Non-null ids per customer (not distinct ids); 0 when all ids are null."""
    return df.groupBy(F.col(key).alias("customerId")).agg(F.count(F.col(id_col)).alias("totalCount"))
