"""The lasting table of status changes, and the reconciliation of published with settled amounts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import queries, streams
from ledgerlake.schemas import PAYMENT_WINDOW
from ledgerlake.streaming.result_table import ResultTable
from tests.brute_force import lenient_payment
from tests.helpers import assert_same, normalise, spark_rows


def messages(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/payment_feed.parquet").collect()
    return [(r, payment) for r in rows if (payment := lenient_payment(r.value)) is not None]


@pytest.mark.parametrize("scale,slices", [("odd", 1), ("odd", 7), ("sf0.01", 3)])
def test_each_status_change_stands_once(spark, data_dir, scale, slices):
    tables_dir = f"{data_dir}/{scale}"
    deliveries = defaultdict(list)
    for row, payment in messages(spark, tables_dir):
        if payment[0] is not None:
            deliveries[payment].append(row.record_ts)
    expected = normalise((*p, p[4] and p[4].date(), min(times), len(times)) for p, times in deliveries.items())
    assert max(map(len, deliveries.values())) > 1
    assert_same(spark_rows(streams.payment_history_job(spark, tables_dir, slices)), expected)


def test_combined_rows_stay_combined_over_merges(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "t"), "day date, name string, n long, least int", keys=["day", "name"],
                        combine={"n": F.sum, "least": F.min}, filed_by="day")
    day = dt.date(2026, 11, 1)
    for batch in range(6):
        rows = [(day, "a", 1, 10 - batch), (None, None, 2, None), (day, f"b{batch}", 1, 0)]
        table.upsert(spark.createDataFrame(rows, table.schema), batch)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in table.read().collect()}
    assert found[day, "a"] == (6, 5) and found[None, None] == (12, None) and len(found) == 8
    assert [tuple(r) for r in table.lookup(day, "a").collect()] == [(day, "a", 6, 5)]


def test_reconciled_amounts(spark, data_dir):
    tables_dir, span, delay = f"{data_dir}/sf0.01", "2 days", "3 hours"
    seen, repeated, settled = set(), defaultdict(int), defaultdict(int)
    order = lambda m: (m[0].record_ts, m[0].partition, m[0].offset)
    for _, (payment_id, amount, customer, status, at) in sorted(messages(spark, tables_dir), key=order):
        if status == "Settled" and at is not None:
            again = payment_id is not None and payment_id in seen
            seen.add(payment_id)
            (repeated if again else settled)[customer, at.date()] += amount or 0
            (settled if again else repeated)[customer, at.date()] += 0
    found = {(r.customerId, r.day): r for r in queries.payments_reconciliation_job(spark, tables_dir, span, delay).collect()}
    assert {k: r.settledAmount for k, r in found.items()} == settled and any(repeated.values())
    assert {k: r.repeatedAmount for k, r in found.items()} == repeated
    assert all(r.settledAmount == r.publishedAmount + r.lateAmount + r.openAmount - r.repeatedAmount for r in found.values())
    assert any(r.lateAmount for r in found.values()) and any(r.openAmount for r in found.values())
    published = defaultdict(int)
    told = streams.payments_volume_stream_job_output(spark, tables_dir, span, delay).select(F.from_json("value", PAYMENT_WINDOW).alias("w")).select("w.*")
    for r in told.collect():
        published[r.customerId, r.windowStart.date()] += r.totalAmount or 0
    assert {k: r.publishedAmount for k, r in found.items() if r.publishedAmount} == {k: v for k, v in published.items() if v}
