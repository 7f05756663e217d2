"""Tables that running queries keep up to date: upserts, versions, restarts, and the jobs built on them."""

from __future__ import annotations

import pytest

from ledgerlake.plans import streams
from ledgerlake.streaming.result_table import ResultTable
from tests.brute_force import lenient_payment
from tests.helpers import assert_same, normalise, spark_rows

SCHEMA = "name string, n int, note string"


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changed_rows_replace_those_before(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "t"), SCHEMA, keys=["name"], buckets=3)
    assert table.read().count() == 0 and table.version() == 0
    table.upsert(rows(spark, ("a", 1, None), (None, 2, "x"), ("", 3, "y")), 0)
    table.upsert(rows(spark, ("a", 4, "z"), (None, None, None)), 1)
    table.upsert(rows(spark), 2)
    assert found(table.read()) == sorted([("a", 4, "z"), (None, None, None), ("", 3, "y")], key=str)
    assert found(table.lookup("a")) == [("a", 4, "z")] and found(table.lookup(None)) == [(None, None, None)]
    assert table.lookup("b").count() == 0
    table.replace(rows(spark, ("b", 1, None)), 3)
    assert found(table.read()) == [("b", 1, None)]


def test_greater_row_stays_whenever_it_comes(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "t"), SCHEMA, keys=["name"], newest=["n"])
    for batch, values in enumerate([[("a", 5, "new"), ("a", 1, "older"), ("b", None, "b")], [("a", 3, "late"), ("b", 0, "c")], [("a", 5, "again")]]):
        table.upsert(rows(spark, *values), batch)
    assert found(table.read()) == [("a", 5, "again"), ("b", 0, "c")]


def test_batches_count_once_and_readers_keep_their_version(spark, tmp_path):
    path = str(tmp_path / "t")
    table = ResultTable(spark, path, SCHEMA)
    table.upsert(rows(spark, ("a", 1, "")), 0, "query")
    before = table.read()
    again = ResultTable(spark, path, SCHEMA)  # as after a restart
    again.upsert(rows(spark, ("a", 1, "")), 0, "query")
    again.upsert(rows(spark, ("a", 1, "")), 0, "another query")
    assert before.count() == 1 and again.read().count() == 2
    # A batch whose version was never written is not there.
    again._store(rows(spark, ("half", 1, "")).selectExpr("*", "3L AS _version"))
    assert table.read().count() == 2


def test_few_folders_however_many_batches(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "t"), SCHEMA, keys=["name"], buckets=1)
    first = table.read()
    for batch in range(14):
        table.upsert(rows(spark, (f"k{batch}", batch, ""), ("same", batch, "")), batch)
        assert len(table._state()["folders"]) <= 4
        if batch == 8:
            first = table.read()
    assert table.read().count() == 15 and found(table.lookup("same")) == [("same", 13, "")]
    assert first.count() == 10


def test_two_writers_of_one_version_do_not_both_succeed(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path / "t"), SCHEMA)
    state = {"version": 1, "batches": {}, "folders": []}
    table._publish(state)
    with pytest.raises(RuntimeError, match="another query"):
        table._publish(state)


def payment_states(spark, tables_dir):
    """Each payment's newest message by the plain rules."""
    newest = {}
    for r in spark.read.parquet(f"{tables_dir}/payment_feed.parquet").collect():
        payment = lenient_payment(r.value)
        if payment is not None and payment[0] is not None:
            at = payment[4].replace(tzinfo=None) if payment[4] else r.record_ts
            order = (at, r.record_ts, r.partition, r.offset)
            if payment[0] not in newest or newest[payment[0]][0] < order:
                newest[payment[0]] = order, payment
    return normalise(p for _, p in newest.values())


@pytest.mark.parametrize("scale,slices", [("odd", 1), ("odd", 10), ("sf0.01", 3)])
def test_payment_states(spark, data_dir, scale, slices):
    tables_dir = f"{data_dir}/{scale}"
    table = streams.payment_status_table_job(spark, tables_dir, slices=slices)
    assert table.columns == ["paymentId", "amount", "customerId", "status", "settledAt"]
    assert_same(spark_rows(table), payment_states(spark, tables_dir))
