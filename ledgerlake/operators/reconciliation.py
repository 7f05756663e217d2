"""What the continuous payment-volume job published, beside what was really settled.

The two differ by payments that came after their window had closed, by windows still open,
and by payments that the broker delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import sum_amount
from ledgerlake.functions.timecols import bucket_of, duration_micros, utc_wall_clock
from ledgerlake.operators.corrections import with_watermark_met
from ledgerlake.operators.relational import settled
from ledgerlake.schemas import TOTAL_AMOUNT


def reconciled_days(payments: DataFrame, span: str = "6 hours", window: str = "10 minutes", delay: str = "0 seconds") -> DataFrame:
    """Per customer and UTC day of settlement, the amounts published, late, still open, repeated and settled.

    ``payments`` are decoded, with ``record_ts``, ``partition`` and ``offset``; each ``span`` of
    arrivals is one micro-batch of the job. A payment counts as settled once, by its first
    arrival; later ones are repeats, whatever became of them. Payments without an id are never
    repeats. A null customer is one customer. ``settledAmount`` is always ``publishedAmount +
    lateAmount + openAmount - repeatedAmount``.
    """
    size = duration_micros(window)
    end = (bucket_of(F.col("settledAt"), size) + 1) * size
    late = F.coalesce(end <= F.col("met"), F.lit(False))
    closed = end <= F.col("final")
    day = utc_wall_clock(F.col("settledAt")).cast("date").alias("day")
    rows = settled(with_watermark_met(payments, span, delay)).where("settledAt is not null").select(
        "paymentId", "customerId", day, "amount", "record_ts", "partition", "offset",
        F.when(late, "late").when(closed, "published").otherwise("open").alias("fate"))
    # The first arrival of each payment is found by a partial aggregate, so a payment repeated without end is no load of its own.
    arrival = F.struct("record_ts", "partition", "offset", "customerId", "day", "amount")
    once = rows.where("paymentId is not null").groupBy("paymentId").agg(F.min(arrival).alias("first")).select("first.customerId", "first.day", "first.amount")
    once = once.union(rows.where("paymentId is null").select("customerId", "day", "amount"))
    both = rows.select("customerId", "day", "amount", "fate").union(once.select("customerId", "day", "amount", F.lit("settled")))

    def total(fate: str) -> Column:
        return F.coalesce(sum_amount(F.when(F.col("fate") == fate, F.col("amount"))), F.lit(0).cast(TOTAL_AMOUNT)).alias(f"{fate}Amount")

    sums = both.groupBy("customerId", "day").agg(*map(total, ("published", "late", "open", "settled")))
    repeated = F.col("publishedAmount") + F.col("lateAmount") + F.col("openAmount") - F.col("settledAmount")
    return sums.select("customerId", "day", "publishedAmount", "lateAmount", "openAmount",
                       repeated.cast(TOTAL_AMOUNT).alias("repeatedAmount"), "settledAmount")
