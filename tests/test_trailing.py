"""Trailing seven-day totals: frame edges, any bucket width, and equality with
the plain range window over whole tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions import json_decode as jd
from ledgerlake.operators.relational import settled
from ledgerlake.operators.trailing import trailing_week_totals
from ledgerlake.sources import tables
from tests.helpers import assert_same, spark_rows

SCHEMA = "id string, customerId string, createdAt timestamp, amount decimal(10,2)"
D = dt.datetime


def _frame_case(spark):
    # Made-up rows showing each edge of the frame for one customer.
    rows = [
        ("1", "c", D(2025, 1, 1), Decimal("10.00")),
        ("2", "c", D(2025, 1, 8), Decimal("-5.00")),
        ("3", "c", D(2025, 1, 8), Decimal("2.50")),
        ("4", "c", D(2025, 1, 8, 0, 0, 0, 1000), Decimal("1.00")),
        ("5", "c", D(2025, 1, 20), None),
        ("6", None, D(2025, 1, 1), Decimal("3.00")),
        ("7", None, D(2025, 1, 2), Decimal("4.00")),
        ("8", "c", None, Decimal("1.25")),
        ("9", "c", None, Decimal("2.00")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


EXPECTED = {
    "1": (1, Decimal("10.00")), "2": (3, Decimal("17.50")), "3": (3, Decimal("17.50")),
    "4": (3, Decimal("8.50")), "5": (0, None), "6": (1, Decimal("3.00")),
    "7": (2, Decimal("7.00")), "8": (2, Decimal("3.25")), "9": (2, Decimal("3.25")),
}


@pytest.mark.parametrize("bucket", ["1 millisecond", "1 second", "1 minute", "1 hour", "1 day", "7 days"])
def test_frame_edges_for_any_bucket(spark, bucket):
    out = trailing_week_totals(_frame_case(spark), bucket=bucket).collect()
    got = {r.id: (r.one_week_total_count, r.one_week_total_amount) for r in out}
    assert got == EXPECTED


def _range_window(df):
    w = (Window.partitionBy("customerId").orderBy(F.unix_micros("createdAt"))
         .rangeBetween(-7 * 86_400_000_000, 0))
    return df.select(
        *[c for c in ("partition", "offset") if c in df.columns], "id", "customerId", "createdAt",
        F.abs("amount").alias("abs_amount"),
        F.count("amount").over(w).alias("one_week_total_count"),
        F.sum(F.abs("amount")).over(w).cast("decimal(38,2)").alias("one_week_total_amount"),
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_feed_totals_equal_range_window(spark, data_dir, scale):
    kept = settled(jd.decode_transactions(tables.transaction_feed(spark, f"{data_dir}/{scale}")))
    assert_same(spark_rows(trailing_week_totals(kept)), spark_rows(_range_window(kept)))


def test_hot_customer_is_split_across_partitions(spark, data_dir):
    kept = settled(tables.transaction_log(spark, f"{data_dir}/sf0.01"))
    plan = trailing_week_totals(kept)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_kn" in plan and ", _b" in plan


def test_many_rows_without_a_time_frame_each_other(spark):
    """Made-up rows of one busy customer, most of them without a time."""
    rows = spark.range(4000).select(
        F.col("id").cast("string").alias("id"), F.when(F.col("id") % 50 > 0, F.lit("c")).alias("customerId"),
        F.when(F.col("id") % 4 == 0, F.timestamp_seconds(F.col("id"))).alias("createdAt"),
        F.when(F.col("id") % 3 > 0, F.lit(-1.5)).cast("decimal(10,2)").alias("amount"))
    totals = trailing_week_totals(rows).where("createdAt is null")
    found = totals.groupBy("customerId", "one_week_total_count", "one_week_total_amount").agg(F.count("*"))
    untimed = [i for i in range(4000) if i % 4]
    expected = {name: [i for i in untimed if (i % 50 > 0) == (name == "c")] for name in ("c", None)}
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert {k: v[:3] for k, v in got.items()} == {
        name: (n := sum(i % 3 > 0 for i in ids), n * Decimal("1.50"), len(ids)) for name, ids in expected.items()}
