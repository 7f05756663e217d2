"""The late-row report equals a row-by-row replay in arrival order."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ledgerlake.operators.lateness import late_rows_report
from ledgerlake.plans import queries
from tests.helpers import assert_same, normalise

WINDOW = dt.timedelta(minutes=10)
EPOCH = dt.datetime(1970, 1, 1)


def _replay(rows):
    latest = None
    late = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.record_ts, r.partition, r.offset)):
        if r.status == "Settled" and r.settledAt is not None:
            start = EPOCH + (r.settledAt - EPOCH) // WINDOW * WINDOW
            if latest is not None and start + WINDOW <= latest:
                late[(r.customerId, start, start + WINDOW)].append(r)
        if r.settledAt is not None and (latest is None or r.settledAt > latest):
            latest = r.settledAt
    out = []
    for (customer, start, end), group in late.items():
        amounts = [g.amount for g in group if g.amount is not None]
        out.append((customer, start, end, len(group), sum(amounts) if amounts else None,
                    min(g.record_ts for g in group), max(g.record_ts for g in group)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_rows_equal_arrival_replay(spark, data_dir, scale):
    decoded = queries.decoded_payments(spark, f"{data_dir}/{scale}")
    expected = normalise(_replay(decoded.collect()))
    assert sum(expected.values()) > 0
    assert_same(normalise(late_rows_report(decoded).collect()), expected)


@pytest.mark.parametrize("bucket", ["1 second", "1 minute", "1 hour"])
def test_late_rows_do_not_depend_on_bucket(spark, data_dir, bucket):
    decoded = queries.decoded_payments(spark, f"{data_dir}/sf0.001")
    assert_same(normalise(late_rows_report(decoded, bucket=bucket).collect()),
                normalise(late_rows_report(decoded).collect()))


def _replay_transactions(rows):
    day = dt.timedelta(days=1)
    latest = None
    late = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.record_ts, r.partition, r.offset)):
        if r.createdAt is not None:
            start = EPOCH + (r.createdAt - EPOCH) // day * day
            if latest is not None and start + day <= latest:
                late[(start, start + day)].append(r)
            if latest is None or r.createdAt > latest:
                latest = r.createdAt
    out = []
    for (start, end), group in late.items():
        amounts = [abs(g.amount) for g in group if g.amount is not None]
        out.append((start, end, len(group), sum(amounts) if amounts else None, len(amounts),
                    min(g.record_ts for g in group), max(g.record_ts for g in group)))
    return out


def test_late_transactions_equal_arrival_replay(spark, data_dir):
    from ledgerlake.functions import json_decode as jd
    from ledgerlake.sources import tables
    tables_dir = f"{data_dir}/sf0.001"
    decoded = jd.decode_transactions(tables.transaction_feed(spark, tables_dir),
                                     keep=["partition", "offset", "record_ts"])
    expected = normalise(_replay_transactions(decoded.collect()))
    assert_same(normalise(queries.late_transaction_rows(spark, tables_dir).collect()), expected)
