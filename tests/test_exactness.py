"""Large totals, malformed messages and daylight saving: cases made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.json_decode import decode_payments, payment_violations
from ledgerlake.functions.timecols import iso_instant
from ledgerlake.operators.aggregates import windowed_volume
from ledgerlake.operators.trailing import trailing_totals
from ledgerlake.streaming.incremental import state_rows

LARGEST = Decimal("9999999999999999.99")


def test_totals_beyond_64_bits(spark):
    at = dt.datetime(2026, 11, 1, 12, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("c", LARGEST, at)] * 10, "customerId string, amount decimal(18,2), settledAt timestamp")
    assert windowed_volume(rows).first().totalAmount == 10 * LARGEST
    totals = trailing_totals(rows, time_col="settledAt").select("one_week_total_amount").distinct().collect()
    assert [r[0] for r in totals] == [10 * LARGEST]


@pytest.mark.parametrize("value", [
    '{"paymentId":"1"}{"paymentId":"2"}', '{"paymentId":"1"} x}', '{"paymentId":"1"}]}', '{"paymentId":"1"}}', '{"paymentId":"1"},{}',
])
def test_text_after_an_object_is_malformed(spark, value):
    messages = spark.createDataFrame([(0, 0, value), (0, 1, ' {"paymentId":"3"} ')], "partition int, offset bigint, value string")
    assert [r.paymentId for r in decode_payments(messages).collect()] == ["3"]
    assert [(r.offset, r.reason) for r in payment_violations(messages).collect()] == [(0, "not_object")]


def test_line_break_inside_a_field_is_not_ignored(spark):
    value = '{"paymentId":"1","amount":"10.00\\n","settledAt":"2026-11-01T00:00:00Z\\n"}'
    row = decode_payments(spark.createDataFrame([(0, 0, value)], "partition int, offset bigint, value string")).first()
    assert row.amount is None and row.settledAt is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/London"])
def test_instants_are_written_alike_in_all_sessions(spark, zone):
    texts = ["2026-11-01T06:30:00Z", "2026-03-08T02:30:00Z", "2026-03-29T01:30:00.250Z", "1969-12-31T23:59:59.500Z"]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_instant(F.col("t").cast("timestamp")))
        assert [r[0] for r in rows.collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unreadable_state_is_an_error(spark, tmp_path):
    assert state_rows(spark, str(tmp_path)) is None
    (tmp_path / "state").mkdir()
    with pytest.raises(Exception):
        state_rows(spark, str(tmp_path)).collect()
