"""Streaming queries: replayed in slices (each slice a restart from the
checkpoint), their output equals the batch query over the same table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import queries, streams
from ledgerlake.schemas import PAYMENT
from ledgerlake.sources.replay import Replay
from ledgerlake.streaming import incremental as inc
from ledgerlake.streaming.sinks import FolderSink, run_available
from tests.helpers import assert_same, spark_rows

# Windowed streams use a 10-day watermark delay, longer than any lateness in
# the scaled tables; the odd tables are stored far out of time order, so they
# are only used for the queries without a watermark.
PAIRS = [
    ("stream_payments_volume", "payments_volume", "sf0.001"),
    ("stream_daily_totals", "daily_totals", "sf0.001"),
    ("stream_settled_transactions", "settled_transactions", "odd"),
    ("stream_customer_id_counts", "customer_id_counts", "odd"),
    ("customer_counts_stream_job", "customer_row_counts_feed", "odd"),
]


@pytest.mark.parametrize("stream_name,batch_name,scale", PAIRS)
def test_stream_equals_batch(spark, data_dir, stream_name, batch_name, scale):
    tables_dir = f"{data_dir}/{scale}"
    streamed = getattr(streams, stream_name)(spark, tables_dir)
    batch = getattr(queries, batch_name)(spark, tables_dir)
    assert streamed.columns == batch.columns
    assert_same(spark_rows(streamed), spark_rows(batch))


@pytest.mark.parametrize("slices", [1, 4])
def test_trailing_stream_equals_batch(spark, data_dir, slices):
    tables_dir = f"{data_dir}/sf0.001"
    streamed = streams.stream_trailing_week_totals(spark, tables_dir, slices=slices)
    batch = queries.trailing_week_totals(spark, tables_dir).where(F.col("createdAt").isNotNull())
    assert_same(spark_rows(streamed), spark_rows(batch))


@pytest.mark.parametrize("slices", [1, 5])
def test_volume_stream_is_independent_of_batching(spark, data_dir, slices):
    tables_dir = f"{data_dir}/sf0.001"
    streamed = streams.stream_payments_volume(spark, tables_dir, slices=slices)
    assert_same(spark_rows(streamed), spark_rows(queries.payments_volume(spark, tables_dir)))


# Made-up payments: arrival order differs from event time, to show late drops.
def _payment(pid, customer, minute, status="Settled"):
    return (pid, Decimal("1.00"), customer, status, dt.datetime(2025, 10, 17, 16, minute, 15))


def _replay_volume(spark, tmp_path, slices_of_rows, delay="0 seconds"):
    rows = [(*p, i) for i, batch in enumerate(slices_of_rows) for p in batch]
    df = spark.createDataFrame(rows, PAYMENT.simpleString()[7:-1] + ", slice int")
    replay = Replay(df, str(tmp_path / "landing"), F.col("slice"), len(slices_of_rows))
    sink = FolderSink(str(tmp_path / "out"))
    for index in range(replay.slices):
        replay.land(index)
        stream = replay.stream(spark).drop("slice")
        run_available(sink.attach(inc.payment_volume_stream(stream, delay), str(tmp_path / "ck")))
    return {(r.customerId, r.windowStart.minute, r["count"]) for r in sink.read(spark).collect()}


def test_late_rows_are_dropped_once_their_window_closed(spark, tmp_path):
    first = [_payment("1", "a", 8), _payment("2", "b", 1)]
    second = [_payment("3", "a", 21)]
    late = [_payment("4", "b", 2), _payment("5", "a", 15)]
    close = [_payment("6", "z", 59, status="Pending")]
    out = _replay_volume(spark, tmp_path, [first, second, late, close])
    # a's 16:21 payment moved the watermark past 16:20, closing both the 16:00
    # and the 16:10 windows: the two late payments are lost, and the pending
    # row at 16:59 closes a's 16:20 window without adding to any total.
    assert out == {("a", 0, 1), ("b", 0, 1), ("a", 20, 1)}


def test_replay_with_rocksdb_state_equals_batch(spark, data_dir):
    from ledgerlake.session import RECOMMENDED_CONF, session_conf
    provider = "spark.sql.streaming.stateStore.providerClass"
    tables_dir = f"{data_dir}/sf0.001"
    with session_conf(spark, provider, RECOMMENDED_CONF[provider]):
        streamed = streams.stream_trailing_week_totals(spark, tables_dir)
    batch = queries.trailing_week_totals(spark, tables_dir).where(F.col("createdAt").isNotNull())
    assert_same(spark_rows(streamed), spark_rows(batch))


def test_batches_take_no_more_jobs_after_many_slices(spark, tmp_path):
    source = spark.range(36).select("id", F.timestamp_seconds(F.col("id") * 3600).alias("record_ts"))
    replay, runs = Replay(source, str(tmp_path / "landing"), "record_ts", span="1 hour"), set()

    def start(stream, then):
        def write(batch, _):
            runs.add(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
            batch.write.mode("append").parquet(str(tmp_path / "rows"))
            then()
        return stream.writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).foreachBatch(write)

    streams._run_live(replay, spark, start)
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 36
    first, second = (len(spark.sparkContext.statusTracker().getJobIdsForGroup(run)) for run in runs)
    assert first == second > 0
