"""Corrected windows: with them, what a job published is complete."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerlake.functions import json_decode as jd
from ledgerlake.operators.corrections import corrected_windows
from ledgerlake.plans import queries, streams
from ledgerlake.sources import tables


def windows(df):
    return {(r.customerId, r.windowStart): (r.totalAmount, r["count"]) for r in df.collect()}


def test_published_windows_with_corrections_are_complete(spark, data_dir):
    tables_dir, span = f"{data_dir}/sf0.01", "2 days"
    published = streams.payments_volume_stream_job_output(spark, tables_dir, span=span)
    payments = jd.decode_payments(tables.payment_feed(spark, tables_dir), keep=["record_ts"])
    corrected = corrected_windows(payments, published, span).collect()
    told = windows(published.select(F.from_json("value", "customerId string, totalAmount decimal(38,2), count long, windowStart timestamp").alias("w")).select("w.*"))
    complete = windows(queries.payments_volume_feed(spark, tables_dir))
    assert len(corrected) > 5
    for r in corrected:
        assert (r.publishedAmount, r.publishedCount) == told.get((r.customerId, r.windowStart), (None, 0))
        assert r["count"] > r.publishedCount
        told[r.customerId, r.windowStart] = r.totalAmount, r["count"]
    still_open = complete.keys() - told.keys()
    latest = max(start for _, start in told)
    assert told.items() <= complete.items() and all(start >= latest for _, start in still_open)
