"""Decoding messages: the Spark decoders equal the plain-Python rules on whole tables,
and the hand-written edge cases behave as documented."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from ledgerlake.functions import json_decode as jd
from ledgerlake.sources import tables
from tests import brute_force as bf
from tests.helpers import assert_same, normalise

SCALES = ["sf0.001", "odd", "sf0.01"]


def _feed_rows(spark, tables_dir, name):
    return tables.read_table(spark, tables_dir, name).select("partition", "offset", "value").collect()


@pytest.mark.parametrize("scale", SCALES)
def test_lenient_transactions_match_rules(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    expected = Counter()
    for r in _feed_rows(spark, tables_dir, "txn_feed"):
        decoded = bf.lenient_transaction(r.value)
        if decoded is not None:
            expected[(r.partition, r.offset, *decoded)] += 1
    actual = jd.decode_transactions(tables.transaction_feed(spark, tables_dir))
    assert_same(normalise(actual.collect()), normalise(expected.elements()))


@pytest.mark.parametrize("scale", SCALES)
def test_lenient_payments_match_rules(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    expected = Counter()
    for r in _feed_rows(spark, tables_dir, "payment_feed"):
        decoded = bf.lenient_payment(r.value)
        if decoded is not None:
            expected[(r.partition, r.offset, *decoded)] += 1
    actual = jd.decode_payments(tables.payment_feed(spark, tables_dir))
    assert_same(normalise(actual.collect()), normalise(expected.elements()))


@pytest.mark.parametrize("scale", SCALES)
def test_transaction_rejects_match_rules(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    expected = Counter()
    for r in _feed_rows(spark, tables_dir, "txn_feed"):
        reason = bf.transaction_reject(r.value)
        if reason is not None:
            expected[(r.partition, r.offset, reason)] += 1
    actual = jd.transaction_rejects(tables.transaction_feed(spark, tables_dir)).select("partition", "offset", "reason")
    assert_same(normalise(actual.collect()), normalise(expected.elements()))


@pytest.mark.parametrize("scale", SCALES)
def test_payment_violations_match_rules(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    expected = Counter((r.partition, r.offset) for r in _feed_rows(spark, tables_dir, "payment_feed")
                       if bf.payment_violation(r.value))
    actual = jd.payment_violations(tables.payment_feed(spark, tables_dir)).select("partition", "offset")
    assert_same(normalise(actual.collect()), expected)


# Hand-written messages below are made up for the tests.

def _messages(spark, values):
    return spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "partition int, offset bigint, value string")


def test_lenient_edge_cases(spark):
    values = [
        '{"paymentId":"1","amount":10.005,"customerId":"c","status":"Settled","settledAt":"2025-07-13T12:06:42.529Z"}',
        '{"paymentId":"2","amount":"10.00","extra":{"x":1},"settledAt":"2025-07-13 12:06:42"}',
        '{"paymentId":"3","amount":"abc","settledAt":"nope"}',
        '{"paymentId":"4","amount":12345678901234567.00,"settledAt":"2025-02-30T00:00:00Z"}',
        '{"paymentId":5,"amount":7,"settledAt":"2025-07-13T12:06:42.123456+01:00"}',
        '{"paymentId":"6","status":" Settled ","customerId":"café"}',
        '{"paymentId":"7", "amount":1e400}',
        'null', '[]', '', '   ', '{"paymentId":"8","amo', '"text"',
    ]
    rows = {r.partition: r for r in jd.decode_payments(_messages(spark, values)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 6]
    assert rows[0].amount == Decimal("10.01") and rows[0].settledAt == dt.datetime(2025, 7, 13, 12, 6, 42, 529000)
    assert rows[1].amount == Decimal("10.00") and rows[1].settledAt == dt.datetime(2025, 7, 13, 12, 6, 42)
    assert rows[2].amount is None and rows[2].settledAt is None
    assert rows[3].amount is None and rows[3].settledAt is None
    assert rows[4].paymentId is None and rows[4].amount == Decimal("7.00")
    assert rows[4].settledAt == dt.datetime(2025, 7, 13, 11, 6, 42, 123000)
    assert rows[5].status == " Settled " and rows[5].customerId == "café"
    assert rows[6].amount is None


def test_strict_decoding_accepts_clean_messages(spark):
    values = [
        '{"paymentId":"1","amount":10.00,"customerId":"cust-A","status":"Settled","settledAt":"2025-07-13T12:06:42.529Z"}',
        '{"paymentId":"2","amount":"5","customerId":"cust-A","status":"Pending","settledAt":"2025-07-13T12:06:42.529123+00:00"}',
        '{"paymentId":"3","amount":null,"status":"Failed"}',
    ]
    rows = {r.partition: r for r in jd.decode_payments_strict(_messages(spark, values)).collect()}
    assert rows[0].amount == Decimal("10.00")
    assert rows[1].settledAt == dt.datetime(2025, 7, 13, 12, 6, 42, 529123)
    assert rows[2].amount is None and rows[2].customerId is None


@pytest.mark.parametrize("value", [
    '{"paymentId":"1","amount":10.005}',
    '{"paymentId":"1","channel":"card"}',
    '{"paymentId":"1","paymentId":"2"}',
    '{"paymentId":1}',
    '{"settledAt":"2025-07-13 12:06:42Z"}',
    '{"settledAt":"2025-07-13T12:06:42"}',
    '{"amount":"abc"}',
    '{"amount":12345678901234567}',
    '[]', '', 'null', '{"paymentId":"1"',
])
def test_strict_decoding_fails_on_bad_message(spark, value):
    df = jd.decode_payments_strict(_messages(spark, [value]))
    with pytest.raises((PySparkException, CapturedException)):
        df.count()


def test_volume_job_fails_on_incomplete_settled_payment(spark):
    value = '{"paymentId":"1","amount":1.00,"status":"Settled","settledAt":"2025-07-13T12:06:42Z"}'
    assert jd.decode_payments_strict(_messages(spark, [value])).count() == 1
    with pytest.raises((PySparkException, CapturedException)):
        jd.decode_payments_strict(_messages(spark, [value]), for_volume_job=True).count()


def test_violations_by_reason_add_up(spark, data_dir):
    from ledgerlake.plans import queries
    tables_dir = f"{data_dir}/sf0.01"
    expected = sum(1 for r in _feed_rows(spark, tables_dir, "payment_feed") if bf.payment_violation(r.value))
    counts = {r.reason: r.messages for r in queries.payment_violations_by_reason(spark, tables_dir).collect()}
    assert sum(counts.values()) == expected
    assert set(counts) <= {"not_object", "duplicate_key", "unknown_key", "bad_paymentId", "bad_customerId",
                           "bad_status", "bad_amount", "bad_settledAt", "settled_incomplete"}


def test_keys_are_matched_exactly(spark):
    # Made-up messages whose keys differ from the declared ones only by case.
    values = ['{"paymentId":"1","Amount":5,"STATUS":"Settled"}', '{"paymentId":"2","amount":7}']
    rows = {r.partition: r for r in jd.decode_payments(_messages(spark, values)).collect()}
    assert rows[0].amount is None and rows[0].status is None
    assert rows[1].amount == Decimal("7.00")
    reasons = {r.partition: r.reason for r in jd.payment_violations(_messages(spark, values)).collect()}
    assert reasons == {0: "unknown_key"}


def test_text_after_an_object_is_malformed(spark):
    # Made-up messages: trailing text after an object, and harmless trailing white space.
    values = ['{"paymentId":"1"} x', '{"paymentId":"2"}\n', '\t {"paymentId":"3"}  ']
    assert sorted(r.paymentId for r in jd.decode_payments(_messages(spark, values)).collect()) == ["2", "3"]
    reasons = {r.partition: r.reason for r in jd.payment_violations(_messages(spark, values)).collect()}
    assert reasons == {0: "not_object"}


def test_decimals_count_as_written(spark):
    """Made-up payments; what is in other fields does not matter."""
    amounts = {"10.00": True, "10.000": False, '"10.00"': True, '"10.000"': False, "10": True, "-0.100": False, "1.250e3": True,
               '10.50, "note": {"amount": 1.2345}': None, '10.500, "status": "1.50"': False}
    values = [(i, f'{{"paymentId": "p", "amount": {a}}}') for i, a in enumerate(amounts)]
    values += [(20, r'{"status": "\"amount\": 1.2345, ", "paymentId":"p" , "amount" :1.50}'), (21, r'{"status": "\\", "amount": 1.500 }'),
               (22, '{"customerId": "' + "long " * 20_000 + '", "settledAt": null, "amount": 2.000}')]
    bad = {r.offset: r.reason for r in jd.payment_violations(spark.createDataFrame(values, "offset int, value string"), keep=["offset"]).collect()}
    expected = {i: "unknown_key" if fine is None else "bad_amount" for i, fine in enumerate(amounts.values()) if not fine} | {21: "bad_amount", 22: "bad_amount"}
    assert bad == expected


def test_plain_payments_are_read_like_all_others(spark):
    """An unknown key sends a message the longer way; the values stay."""
    times = ["2025-07-13T12:06:42.529Z", "2025-07-13T12:06:42.123456789Z", "2025-02-30T00:00:00Z", "1969-12-31T23:59:59.9999Z"]
    amounts = ["1.5", "-0", "-0.00", "1234567890123456.78"]
    plain = [f'{{"status":"Settled","paymentId":"é \x7f","amount":{a},"settledAt":"{t}"}}' for a in amounts for t in times]
    plain += ['{"amount":1, "amount":2}', ' {"customerId":""}\n', '{"paymentId":"a","paymentId":"b"}']
    other = [v.replace("{", '{"other":1,') for v in plain]
    fits = spark.createDataFrame([(v,) for v in plain + other], "value string").where(F.col("value").rlike(jd.PLAIN_PAYMENT))
    assert sorted(r.value for r in fits.collect()) == sorted(plain)
    direct, parsed = (normalise(jd.decode_payments(_messages(spark, v)).collect()) for v in (plain, other))
    assert len(direct) == len(plain) and direct == parsed
    broken = ['{"amount":01}', '{"amount":1,}', '{"paymentId":"a"}x', '{"paymentId":"a\tb"}', '{"paymentId":"a";"amount":1}']
    assert jd.decode_payments(_messages(spark, broken)).count() == 0
