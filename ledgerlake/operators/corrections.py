"""Corrected totals for windows that a running job published short, or not at all.

A job with a watermark drops a payment whose window has closed before the micro-batch that
brings it. Which ones those are follows from the batches' arrival times: the watermark of a
batch is the latest event time of all batches before it. Only the windows that dropped
payments fall into are totalled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timecols import bucket_of, duration_micros
from ledgerlake.operators.aggregates import windowed_volume
from ledgerlake.operators.relational import settled
from ledgerlake.schemas import PAYMENT_WINDOW


def with_watermark_met(payments: DataFrame, span: str = "6 hours", delay: str = "0 seconds") -> DataFrame:
    """Adds what the watermark was, in microseconds, for each payment's micro-batch (``met``) and in the end (``final``).

    Each ``span`` of arrivals is one micro-batch; both are null before any event time.
    """
    batched = payments.withColumn("_batch", bucket_of(F.col("record_ts"), duration_micros(span)))
    # One row for each batch, however many payments there are.
    latest = batched.groupBy("_batch").agg((F.max(F.unix_micros("settledAt")) - duration_micros(delay)).alias("_latest"))
    every = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = latest.select("_batch", F.max("_latest").over(earlier).alias("met"), F.max("_latest").over(every).alias("final"))
    return batched.join(watermarks, "_batch").drop("_batch")


def dropped_payments(payments: DataFrame, span: str = "6 hours", window: str = "10 minutes", delay: str = "0 seconds") -> DataFrame:
    """The settled payments that a job drops as late if each ``span`` of arrivals is one micro-batch.

    ``payments`` are decoded, with their arrival time ``record_ts``; rows of every status move
    the watermark.
    """
    size = duration_micros(window)
    end = (bucket_of(F.col("settledAt"), size) + 1) * size
    return settled(with_watermark_met(payments, span, delay)).where(end <= F.col("met")).select(*payments.columns)


def _same_window(one: DataFrame, other: DataFrame) -> Column:
    return one["customerId"].eqNullSafe(other["customerId"]) & (one["windowStart"] == other["windowStart"])


def corrected_windows(payments: DataFrame, published: DataFrame, span: str = "6 hours", window: str = "10 minutes",
                      delay: str = "0 seconds") -> DataFrame:
    """The complete totals of every customer window that lost a payment, beside what was ``published`` for it.

    ``published`` holds the job's output messages, ``value`` being a window as JSON. A window that
    was not published has a null ``publishedAmount`` and a ``publishedCount`` of 0. A null
    customer is one customer.
    """
    size = duration_micros(window)
    start = F.timestamp_micros(bucket_of(F.col("settledAt"), size) * size)
    touched = dropped_payments(payments, span, window, delay).select("customerId", start.alias("windowStart")).distinct()
    kept = settled(payments).where("settledAt is not null").withColumn("windowStart", start)
    complete = windowed_volume(kept.join(touched, _same_window(kept, touched), "left_semi").drop("windowStart"), size=window)
    told = published.select(F.from_json("value", PAYMENT_WINDOW).alias("w")).select("w.*")
    told = told.select("customerId", "windowStart", F.col("totalAmount").alias("publishedAmount"), F.col("count").alias("publishedCount"))
    return complete.join(told, _same_window(complete, told), "left").select(
        complete["customerId"], complete["windowStart"], "windowEnd", "publishedAmount",
        F.coalesce("publishedCount", F.lit(0).cast("long")).alias("publishedCount"), "totalAmount", "count")
