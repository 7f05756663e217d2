"""Trailing-window totals per key without putting a whole key in one task.

The plain form of a trailing seven-day total is a range window,
``Window.partitionBy(customer).orderBy(createdAt).rangeBetween(-7 days, 0)``.
Spark evaluates that with every row of a customer in one task, so a customer
holding a third of all rows makes one task read a third of the table.

We compute the same numbers as a prefix sum that splits every customer by time
bucket. For a row at time ``t`` the frame ``[t - W, t]`` holds

    N(<= t) - N(<= t - W - 1us)

where ``N(<= x)`` is the count (or amount) of the customer's rows up to ``x``.
Each row therefore contributes ``+1`` at ``t`` and ``-1`` at ``t + W + 1us``,
and the frame total at ``t`` is the running sum of those contributions over a
merged timeline. The running sum is split in two:

* inside the row's own time bucket, a window partitioned by
  ``(customer, bucket)`` -- a bounded slice of even the busiest customer;
* across earlier buckets, a prefix over per-bucket totals, a small table with
  one row per non-empty ``(customer, bucket)``.

Rows without a time frame each other. They are dealt to a number of buckets of their
own, and each adds the totals of all the others.

Only one shuffle moves whole rows (by ``(customer, bucket)``); the bucket
totals are pre-aggregated before their own, much smaller, shuffles; they
read only the key, time and amount columns of the input a second time, so an
input that is expensive to produce (decoded messages) should be materialised
first (:func:`ledgerlake.session.materialize`). Rows with equal times get equal
results (range-frame peers), and amounts are summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import wide
from ledgerlake.functions.timecols import duration_micros, floor_div

#: Time value used for rows without a time; such rows frame only each other.
_NO_TIME = -(2 ** 63)
#: Buckets that one key's rows without a time are dealt to.
_UNTIMED_BUCKETS = 64


def trailing_totals(rows: DataFrame, key: str = "customerId", time_col: str = "createdAt",
                    amount: str = "amount", frame: str = "7 days", bucket: str = "1 minute",
                    count_name: str = "one_week_total_count",
                    amount_name: str = "one_week_total_amount", absolute: bool = True) -> DataFrame:
    """Append trailing-frame totals to every row of ``rows``.

    The frame of a row is every row with the same ``key`` (null is one key) and
    a time from exactly ``frame`` before it up to and including it.
    ``count_name`` counts non-null amounts in the frame; ``amount_name`` sums
    their absolute values (signed values with ``absolute=False``) as
    ``decimal(38,2)``, null when the count is 0. Rows with a null time frame
    only the rows of their key with a null time.

    ``bucket`` sets how finely each key is cut: the largest window partition
    holds one key's rows of one bucket, and the bucket-total table holds one
    row per non-empty key and bucket. Any bucket gives the same result.
    """
    width = duration_micros(frame)
    size = duration_micros(bucket)
    columns = rows.columns

    t = F.coalesce(F.unix_micros(F.col(time_col)), F.lit(_NO_TIME))
    counted = F.when(F.col(amount).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    value = F.abs(F.col(amount)) if absolute else F.col(amount)
    summand = F.coalesce(wide(value), wide(F.lit(0)))

    def bucket_of(time):
        return F.when(time == F.lit(_NO_TIME), F.lit(_NO_TIME) + F.col("_salt")).otherwise(floor_div(time, size))

    keyed = rows.select(
        *[F.col(c) for c in columns],
        F.col(key).isNull().alias("_kn"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_kv"),
        t.alias("_t"), counted.alias("_c"), summand.alias("_s"),
        F.pmod(F.xxhash64(*columns), F.lit(_UNTIMED_BUCKETS)).alias("_salt"),
    )
    entry = F.struct(F.col("_t").alias("_time"), F.col("_c").alias("_dc"),
                     F.col("_s").alias("_ds"), F.lit(True).alias("_row"))
    leave = F.struct((F.col("_t") + F.lit(width + 1)).alias("_time"), (-F.col("_c")).alias("_dc"),
                     (-F.col("_s")).alias("_ds"), F.lit(False).alias("_row"))
    events = F.when(F.col("_t") == F.lit(_NO_TIME), F.array(entry)).otherwise(F.array(entry, leave))
    timeline = keyed.select(*[F.col(c) for c in columns], "_kn", "_kv", "_salt", F.inline(events))
    # Only entry rows carry the payload columns into the shuffle.
    timeline = timeline.select(
        *[F.when(F.col("_row"), F.col(c)).alias(c) for c in columns],
        "_kn", "_kv", "_time", bucket_of(F.col("_time")).alias("_b"), "_dc", "_ds", "_row",
    )

    within = (Window.partitionBy("_kn", "_kv", "_b").orderBy("_time")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = timeline.repartition("_kn", "_kv", "_b").select(
        "*",
        F.sum("_dc").over(within).alias("_rc"),
        F.sum("_ds").over(within).alias("_rs"),
    ).where(F.col("_row"))

    bucket_totals = (timeline.groupBy("_kn", "_kv", "_b")
                     .agg(F.sum("_dc").alias("_bc"), F.sum("_ds").alias("_bs"))
                     .withColumn("_untimed", F.col("_b") < F.lit(_NO_TIME + _UNTIMED_BUCKETS)))
    together = Window.partitionBy("_kn", "_kv", "_untimed")
    earlier = together.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)

    def outside(total):
        """What earlier buckets add, or without a time all others."""
        before = F.coalesce(F.sum(total).over(earlier), F.lit(0))
        return F.when(F.col("_untimed"), F.sum(total).over(together) - F.col(total)).otherwise(before)

    base = bucket_totals.select(
        F.col("_kn").alias("_bkn"), F.col("_kv").alias("_bkv"), F.col("_b").alias("_bb"),
        outside("_bc").alias("_pc"), outside("_bs").alias("_ps"),
    ).repartition("_bkn", "_bkv", "_bb")

    joined = running.join(
        base,
        (running["_kn"] == base["_bkn"]) & (running["_kv"] == base["_bkv"]) & (running["_b"] == base["_bb"]),
        "left",
    )
    total_count = F.col("_rc") + F.coalesce(F.col("_pc"), F.lit(0))
    total = F.col("_rs") + F.coalesce(F.col("_ps"), F.lit(0))
    return joined.select(
        *[F.col(c) for c in columns],
        total_count.cast("bigint").alias(count_name),
        F.when(total_count > 0, total.cast("decimal(38,2)")).alias(amount_name),
    )


def trailing_week_totals(settled_rows: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Trailing seven-day count and absolute sum per settled transaction.

    Output: id, customerId, createdAt, abs_amount, one_week_total_count,
    one_week_total_amount, plus any of ``partition``/``offset`` present in the input.
    """
    lead = [c for c in ("partition", "offset") if c in settled_rows.columns]
    base = settled_rows.select(*lead, "id", "customerId", "createdAt", "amount")
    totals = trailing_totals(base, bucket=bucket)
    return totals.select(*lead, "id", "customerId", "createdAt",
                         F.abs(F.col("amount")).alias("abs_amount"),
                         "one_week_total_count", "one_week_total_amount")
