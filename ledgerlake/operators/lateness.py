"""Which settled payments a zero-delay event-time watermark drops as late.

A stream's watermark is the largest event time seen so far minus the allowed
delay. A row is dropped when the window it belongs to has already closed, that
is when the window end is at or before the watermark at the moment the row
arrives. This module replays a captured topic in arrival order (broker arrival
time, then partition and offset) and applies that rule to every message, which
is the finest a streaming engine could advance the watermark; a micro-batch
engine advances it less often and so drops a subset of these rows.

The running maximum of event time over the arrival order is computed as a
distributed prefix maximum: per arrival bucket (ten seconds by default) a
maximum, a prefix over the bucket maxima (per hour, then per bucket within
the hour; independent of data volume), and a running maximum inside each
bucket. No task ever holds more than one bucket of arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import sum_abs_amount, sum_amount
from ledgerlake.functions.timecols import bucket_of, bucket_start, duration_micros, floor_div, utc_wall_clock

_HOUR = 3_600_000_000


def watermark_before_arrival(messages: DataFrame, event_time: str, arrival: str = "record_ts",
                             delay: str = "0 seconds", bucket: str = "10 seconds") -> DataFrame:
    """Add ``watermark``: the largest ``event_time`` among messages that arrived
    strictly before each message, minus ``delay`` (null before any event time)."""
    size = duration_micros(bucket)
    delay_us = duration_micros(delay)
    arrived = messages.withColumn("_a", bucket_of(F.col(arrival), size))
    per_bucket = arrived.groupBy("_a").agg(F.max(F.unix_micros(F.col(event_time))).alias("_m"))
    # Prefix maximum over earlier buckets, in two levels: across hours (one row
    # per hour of arrival span, a tiny global window) and across the buckets of
    # the same hour (a window partitioned by hour).
    per_bucket = per_bucket.withColumn("_h", floor_div(F.col("_a"), max(_HOUR // size, 1)))
    hour_max = per_bucket.groupBy("_h").agg(F.max("_m").alias("_hm"))
    before_hour = hour_max.select(
        F.col("_h").alias("_ph"),
        F.max("_hm").over(Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)).alias("_phm"))
    within_hour = Window.partitionBy("_h").orderBy("_a").rowsBetween(Window.unboundedPreceding, -1)
    before_bucket = (per_bucket.select("_a", "_h", F.max("_m").over(within_hour).alias("_wm"))
                     .join(before_hour, F.col("_h") == F.col("_ph"), "left")
                     .select(F.col("_a").alias("_pa"), F.greatest("_wm", "_phm").alias("_pm")))
    in_bucket = (Window.partitionBy("_a").orderBy(F.unix_micros(F.col(arrival)))
                 .rangeBetween(Window.unboundedPreceding, -1))
    running = arrived.withColumn("_im", F.max(F.unix_micros(F.col(event_time))).over(in_bucket))
    # The bucket table is small, but its size follows the replayed time span, so
    # the join strategy is left to adaptive execution, which broadcasts it only
    # after measuring it.
    joined = running.join(before_bucket, running["_a"] == before_bucket["_pa"], "left")
    latest = F.greatest(F.col("_im"), F.col("_pm"))
    return joined.select(*messages.columns,
                         F.timestamp_micros(latest - F.lit(delay_us)).alias("watermark"))


def late_rows(messages: DataFrame, event_time: str = "settledAt", arrival: str = "record_ts",
              window: str = "10 minutes", delay: str = "0 seconds", bucket: str = "10 seconds",
              status: str | None = "Settled") -> DataFrame:
    """Messages with ``status`` (any status when None) whose window had closed
    when they arrived.

    ``messages`` are decoded rows with ``partition``, ``offset`` and the arrival
    column. Every message with an event time advances the watermark, whatever
    its status. Adds ``windowStart``, ``windowEnd`` and ``watermark``.
    """
    size = duration_micros(window)
    marked = watermark_before_arrival(messages, event_time, arrival, delay, bucket)
    w = bucket_of(F.col(event_time), size)
    with_window = marked.select("*", bucket_start(w, size).alias("windowStart"),
                                bucket_start(w + 1, size).alias("windowEnd"))
    kept = with_window.where(F.col(event_time).isNotNull() & (F.col("windowEnd") <= F.col("watermark")))
    return kept if status is None else kept.where(F.col("status") == F.lit(status))


def delay_losses(messages: DataFrame, delays: list[int], window: str = "10 minutes") -> DataFrame:
    """What each watermark delay (in seconds) would lose of the settled payments.

    ``messages`` are decoded payments with their arrival time ``record_ts``, taken one by
    one in that order. One row for each delay, also where nothing is lost: number and
    absolute total of the lost rows, and the number of all settled rows. The messages
    are read once for all delays.
    """
    size = duration_micros(window)
    marked = watermark_before_arrival(messages, "settledAt").where("status = 'Settled' and settledAt is not null")
    end = (bucket_of(F.col("settledAt"), size) + 1) * size
    behind = marked.select("amount", (F.unix_micros("watermark") - end).alias("behind"))
    lost = [F.col("behind") >= F.lit(d * 1_000_000) for d in delays]
    sums = behind.agg(F.count(F.lit(1)).alias("settledCount"), *[
        F.struct(F.lit(d).cast("bigint").alias("delaySeconds"), F.count_if(is_lost).alias("lostCount"),
                 F.coalesce(sum_abs_amount(F.when(is_lost, F.col("amount"))), F.lit(0).cast("decimal(38,2)")).alias("lostAmount")
                 ).alias(f"_{d}") for d, is_lost in zip(delays, lost)])
    return sums.select("settledCount", F.inline(F.array(*[f"_{d}" for d in delays]))).select(
        "delaySeconds", "lostCount", "lostAmount", "settledCount")


def late_rows_report(messages: DataFrame, **kwargs) -> DataFrame:
    """Late settled payments per customer and window: how many were dropped, their
    signed total, and the arrival span of the dropped messages."""
    late = late_rows(messages, **kwargs)
    return late.groupBy("customerId", "windowStart", "windowEnd").agg(
        F.count(F.lit(1)).alias("lateCount"),
        sum_amount(F.col("amount")).alias("lateAmount"),
        F.min("record_ts").alias("firstLateArrival"),
        F.max("record_ts").alias("lastLateArrival"),
    )


def late_transactions_report(transactions: DataFrame, **kwargs) -> DataFrame:
    """Transactions of every status dropped by a zero-delay watermark on
    ``createdAt`` from the daily totals, per UTC day: how many, their absolute
    total and count of amounts, and the arrival span of the dropped messages."""
    late = late_rows(transactions, event_time="createdAt", window="1 day", status=None, **kwargs)
    return late.groupBy(utc_wall_clock(F.col("windowStart")).alias("window_start"),
                        utc_wall_clock(F.col("windowEnd")).alias("window_end")).agg(
        F.count(F.lit(1)).alias("lateRows"),
        sum_abs_amount(F.col("amount")).alias("late_amount"),
        F.count(F.col("amount")).alias("late_count"),
        F.min("record_ts").alias("firstLateArrival"),
        F.max("record_ts").alias("lastLateArrival"),
    )
