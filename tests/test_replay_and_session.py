"""Replay slicing and the session helpers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root, fresh_dir, materialize, materialized, session_conf
from ledgerlake.sources import tables
from ledgerlake.sources.replay import POSITION, Replay, arrival_order, with_position
from tests.helpers import assert_same, spark_rows


def test_replay_lands_every_row_once_in_order(spark, data_dir, tmp_path):
    feed = tables.read_table(spark, f"{data_dir}/odd", "payment_feed")
    replay = Replay(feed, str(tmp_path / "landing"), arrival_order(), slices=4)
    seen = 0
    for index in range(replay.slices):
        replay.land(index)
        landed = replay.landed(spark)
        assert landed.count() > seen
        seen = landed.count()
    assert_same(spark_rows(replay.landed(spark)), spark_rows(feed))
    # Slices follow arrival: every row of slice k arrived no later than any row of slice k+1.
    slice_of = F.regexp_extract("_metadata.file_path", "slice-([0-9]+)", 1)
    spans = replay.landed(spark).groupBy(slice_of.alias("slice")).agg(F.min("record_ts").alias("lo"), F.max("record_ts").alias("hi")).orderBy("slice").collect()
    assert len(spans) == 4 and all(a.hi < b.lo for a, b in zip(spans, spans[1:]))


def test_slices_without_rows_are_passed_over(spark, tmp_path):
    rows = spark.sql("SELECT timestamp_seconds(86400 * id) AS at, id FROM VALUES (0L), (0L), (5L), (null) AS t(id)")
    replay = Replay(rows, str(tmp_path / "landing"), "at", span="1 day")
    assert [replay.land(index) for index in range(replay.slices)] == [True, False, False, False, False, True]
    assert replay.landed(spark).count() == 4


def test_all_cores_read_a_large_slice(spark, tmp_path):
    rows = spark.range(100_000, numPartitions=1).select("id", F.timestamp_seconds("id").alias("at"))
    replay = Replay(rows, str(tmp_path / "landing"), "at", slices=2)
    replay.land(0)
    assert replay.landed(spark).count() == 50_000
    assert replay.landed(spark).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_replay_of_a_table_in_stored_order(spark, data_dir, tmp_path):
    log = tables.transaction_log(spark, f"{data_dir}/odd")
    replay = Replay(with_position(log), str(tmp_path / "landing"), POSITION, slices=3)
    for index in range(replay.slices):
        replay.land(index)
    assert_same(spark_rows(replay.landed(spark)), spark_rows(log))


def test_fresh_dirs_are_distinct_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_session_conf_is_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session_conf(spark, "spark.sql.shuffle.partitions", "3"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_folder_sink_rewrites_a_retried_batch_and_keeps_other_queries(spark, tmp_path):
    from ledgerlake.streaming.sinks import FolderSink
    rows = spark.range(3).toDF("n")
    stream = spark.readStream.format("rate").load()
    sink = FolderSink(str(tmp_path / "out"))
    sink.attach(stream, str(tmp_path / "ck-a"))
    sink.write_batch(rows, 0)
    sink.write_batch(rows, 0)
    assert sink.read(spark).count() == 3
    other = FolderSink(str(tmp_path / "out"))
    other.attach(stream, str(tmp_path / "ck-b"))
    other.write_batch(rows, 0)
    assert other.read(spark).count() == 6


def test_materialized_table_lasts_as_long_as_its_block(spark):
    with materialized(spark.range(5)) as table:
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert table.count() == 5
    assert not os.path.exists(folder) and os.path.exists(os.path.dirname(folder))


def test_python_functions_get_long_rows_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"bytes": [batch.nbytes]})

    rows = spark.range(60, numPartitions=1).select(F.expr("sequence(id, id + 100000)").alias("numbers"))  # 48 MB
    assert materialize(rows.mapInArrow(sizes, "bytes bigint")).agg(F.max("bytes")).first()[0] < 10 << 20
