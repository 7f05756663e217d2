"""Topic queries and job outputs against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.lateness import delay_losses
from ledgerlake.plans import queries, streams
from tests.brute_force import lenient_payment, lenient_transaction
from tests.helpers import assert_same, spark_rows

WINDOW, DAY = 600_000, 86_400_000


def _millis(at):
    return None if at is None else (at.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)


@pytest.fixture(scope="module")
def payments(spark, data_dir):
    """Decoded payments as (arrival, customer, amount, status, settledAt), times in milliseconds."""
    rows = spark.read.parquet(f"{data_dir}/sf0.01/payment_feed.parquet").select("record_ts", "value").collect()
    decoded = [(r.record_ts, lenient_payment(r.value)) for r in rows]
    return [(_millis(at), *p[2:0:-1], p[3], _millis(p[4])) for at, p in decoded if p is not None]


def _volume(rows):
    """(customer, window) -> (total, count) of (customer, amount, time) rows."""
    found = defaultdict(lambda: [None, 0])
    for customer, amount, at in rows:
        group = found[customer, at // WINDOW]
        group[1] += 1
        if amount is not None:
            group[0] = amount + (group[0] or 0)
    return {k: tuple(v) for k, v in found.items()}


def _collected(df):
    return {(r.customerId, r.w // WINDOW): (r.totalAmount, r["count"])
            for r in df.withColumn("w", F.unix_millis("windowStart")).collect()}


@pytest.mark.parametrize("name,time_of", [
    ("payments_volume_feed", lambda arrival, settled: settled),
    ("payments_volume_record_time", lambda arrival, settled: arrival),
    ("payments_volume_time_fallback", lambda arrival, settled: arrival if settled is None else settled),
])
def test_topic_volumes(spark, data_dir, payments, name, time_of):
    timed = [(c, amount, time_of(at, s)) for at, c, amount, status, s in payments if status == "Settled"]
    assert _collected(getattr(queries, name)(spark, f"{data_dir}/sf0.01")) == _volume(r for r in timed if r[2] is not None)


def test_topic_id_counts(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    expected = defaultdict(int)
    for row in spark.read.parquet(f"{tables_dir}/txn_feed.parquet").select("value").collect():
        if (txn := lenient_transaction(row.value)) is not None:
            expected[txn[4]] += txn[0] is not None
    assert {r.customerId: r.totalCount for r in queries.customer_id_counts_feed(spark, tables_dir).collect()} == expected


def test_volume_job_publishes_what_its_watermark_allows(spark, data_dir, payments):
    batches = defaultdict(list)
    for at, *payment in payments:
        batches[at // DAY].append(payment)
    watermark, counted, late = float("-inf"), [], 0
    for _, rows in sorted(batches.items()):
        for customer, amount, status, settled in rows:
            if status == "Settled" and settled is not None:
                if (settled // WINDOW + 1) * WINDOW > watermark:
                    counted.append((customer, amount, settled))
                else:
                    late += 1
        watermark = max([watermark, *(r[3] for r in rows if r[3] is not None)])
    expected = {k: v for k, v in _volume(counted).items() if (k[1] + 1) * WINDOW <= watermark}
    published = streams.payments_volume_stream_job_output(spark, f"{data_dir}/sf0.01", span="1 day").collect()
    values = [json.loads(r.value, parse_float=Decimal) for r in published]
    assert late > 0 and all(r.key == r.value for r in published)
    instant = lambda at: dt.datetime.fromtimestamp(at // 1000, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    assert {(v["customerId"], v["windowStart"], v["windowEnd"]): (v["totalAmount"], v["count"]) for v in values} == {
        (customer, instant(w * WINDOW), instant((w + 1) * WINDOW)): found for (customer, w), found in expected.items()}
    assert len(values) == len(expected)


def test_batch_log_equals_plain_replay(spark, data_dir):
    batches = defaultdict(list)
    for row in spark.read.parquet(f"{data_dir}/sf0.01/payment_feed.parquet").select("record_ts", "value").collect():
        batches[_millis(row.record_ts) // DAY].append(lenient_payment(row.value))
    expected, watermark, seen = {}, None, set()
    for day, messages in sorted(batches.items()):
        late, amount = 0, Decimal(0)
        for _, paid, customer, status, at in filter(None, messages):
            if status == "Settled" and at is not None:
                end = (_millis(at) // WINDOW + 1) * WINDOW
                if watermark is None or end > watermark:
                    seen.add((customer, end))
                else:
                    late, amount = late + 1, amount + (paid or 0)
        reached = max([watermark or 0, *(_millis(m[4]) for m in messages if m and m[4] is not None)]) or None
        closed = {w for w in seen if reached is not None and w[1] <= reached}
        seen -= closed
        expected[day * DAY] = len(messages), messages.count(None), watermark, late, amount, len(closed)
        watermark = reached
    log = streams.payments_volume_batch_log(spark, f"{data_dir}/sf0.01", span="1 day")
    found = log.withColumn("batchStart", F.unix_millis("batchStart")).withColumn("watermark", F.unix_millis("watermark")).collect()
    assert len(found) == len(expected) and {r[0]: tuple(r[1:]) for r in found} == expected
    assert sum(e[3] for e in expected.values()) > 0 and sum(e[1] for e in expected.values()) > 0


def test_daily_job_appends_the_days_its_watermark_closes(spark, data_dir):
    """A day's rows are lost once an earlier batch has seen a later day end."""
    batches = defaultdict(list)
    for row in spark.read.parquet(f"{data_dir}/sf0.01/txn_feed.parquet").select("record_ts", "value").collect():
        if (txn := lenient_transaction(row.value)) is not None and txn[2] is not None:
            batches[_millis(row.record_ts) // DAY].append((_millis(txn[2]), txn[6]))
    watermark, days, late = float("-inf"), defaultdict(lambda: [None, 0]), 0
    for _, rows in sorted(batches.items()):
        for created, amount in rows:
            if (created // DAY + 1) * DAY <= watermark:
                late += 1
            elif amount is not None:
                day = days[created // DAY]
                day[:] = (day[0] or 0) + abs(amount), day[1] + 1
        watermark = max(watermark, *(created for created, _ in rows))
    appended = streams.daily_totals_stream_job_output(spark, f"{data_dir}/sf0.01", span="1 day").collect()
    start = lambda day: dt.datetime(1970, 1, 1) + dt.timedelta(days=day)
    assert late > 0 and {(r.window_start, r.window_end): (r.total_amount, r.total_count) for r in appended} == {
        (start(day), start(day + 1)): tuple(found) for day, found in days.items() if (day + 1) * DAY <= watermark}


def test_delay_losses(spark, data_dir, payments):
    delays = [0, 600, 86_400]
    lost = dict.fromkeys(delays, 0)
    latest, ready, now = float("-inf"), float("-inf"), None
    for at, _, _, status, settled in sorted(payments, key=lambda p: p[0]):
        if at != now:
            latest, now = ready, at
        if settled is not None:
            if status == "Settled":
                for delay in delays:
                    lost[delay] += (settled // WINDOW + 1) * WINDOW <= latest - delay * 1000
            ready = max(ready, settled)
    found = delay_losses(queries.decoded_payments(spark, f"{data_dir}/sf0.01"), delays).collect()
    assert {r.delaySeconds: r.lostCount for r in found} == lost and lost[0] > lost[86_400]


def test_replay_of_a_table_in_several_files(spark, data_dir, tmp_path):
    source = spark.read.parquet(f"{data_dir}/sf0.001/payment_log.parquet").orderBy("settledAt")
    early = source.limit(100)
    early.coalesce(1).write.parquet(str(tmp_path / "payment_log.parquet"))
    source.exceptAll(early).orderBy("settledAt").coalesce(1).write.mode("append").parquet(str(tmp_path / "payment_log.parquet"))
    streamed = streams.stream_payments_volume(spark, str(tmp_path), slices=5)
    assert_same(spark_rows(streamed), spark_rows(queries.payments_volume(spark, str(tmp_path))))
