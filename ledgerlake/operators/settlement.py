"""How long transactions take from creation to settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timecols import bucket_of, bucket_start, duration_micros, floor_div, utc_wall_clock
from ledgerlake.operators.relational import settled

_DAY = duration_micros("1 day")


def settlement_times(transactions: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Median, 95th percentile and longest time to settle, per UTC day of creation.

    Each percentile is a time that occurs: the shortest that at least that share of the
    day's rows do not exceed. Rows are counted by day and time first. Running totals over
    buckets of ``bucket_ms`` then tell which bucket holds a percentile, and only the
    times in that bucket are put in order, so no task sorts a whole day.
    """
    took = floor_div(F.unix_micros("settledAt"), 1000) - floor_div(F.unix_micros("createdAt"), 1000)
    timed = settled(transactions).where("createdAt is not null and settledAt is not null")
    counts = (timed.groupBy(bucket_of(F.col("createdAt"), _DAY).alias("day"), took.alias("ms"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", floor_div(F.col("ms"), bucket_ms)))
    buckets = counts.groupBy("day", "bucket").agg(F.sum("n").alias("n"), F.max("ms").alias("longest"))
    day = Window.partitionBy("day")
    running = buckets.select(
        "day", "bucket", F.sum("n").over(day).alias("total"), F.max("longest").over(day).alias("max_ms"),
        (F.sum("n").over(day.orderBy("bucket")) - F.col("n")).alias("before"), F.sum("n").over(day.orderBy("bucket")).alias("until"))
    holds = [(F.col("before") * 100 < F.col("total") * p) & (F.col("until") * 100 >= F.col("total") * p) for p in (50, 95)]
    inside = Window.partitionBy("day", "bucket").orderBy("ms")
    reached = (counts.join(running.where(holds[0] | holds[1]), ["day", "bucket"])
               .withColumn("rank", F.col("before") + F.sum("n").over(inside)))
    percentile = lambda p: F.min(F.when(F.col("rank") * 100 >= F.col("total") * p, F.col("ms")))
    return reached.groupBy("day").agg(
        F.first("total").alias("settled_count"), percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms"), F.first("max_ms").alias("max_ms"),
    ).select(utc_wall_clock(bucket_start(F.col("day"), _DAY)).alias("window_start"),
             utc_wall_clock(bucket_start(F.col("day") + 1, _DAY)).alias("window_end"),
             "settled_count", "median_ms", "p95_ms", "max_ms")
