"""Encoding then decoding gives the typed rows back; the file table reads back typed."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerlake.plans import queries
from ledgerlake.sources import files
from tests.helpers import assert_same, spark_rows


def _as_messages(encoded):
    return encoded.select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "value")


def test_daily_totals_file_table_reads_back(spark, data_dir):
    lines = queries.daily_totals_file_lines(spark, f"{data_dir}/odd")
    first = lines.orderBy("value").first().value
    assert first.startswith('{"window_start":"') and '"total_count":' in first
    assert all(len(r.value.split('"window_start":"')[1].split('"')[0]) == 19 for r in lines.collect())
    typed = lines.select(F.from_json("value", "window_start string, window_end string, total_amount decimal(38,2), total_count bigint").alias("r")).select(
        F.to_timestamp_ntz("r.window_start").alias("window_start"),
        F.to_timestamp_ntz("r.window_end").alias("window_end"), "r.total_amount", "r.total_count")
    assert_same(spark_rows(typed), spark_rows(queries.daily_totals(spark, f"{data_dir}/odd")))


def test_json_table_reader_uses_declared_schema(spark, data_dir, tmp_path):
    totals = queries.daily_totals(spark, f"{data_dir}/odd")
    files.append_json_table(totals, str(tmp_path / "t"))
    back = files.read_json_table(spark, str(tmp_path / "t"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in totals.schema]
    assert_same(spark_rows(back), spark_rows(totals))


def test_daily_totals_file_lines_are_exact(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    expected = set()
    for r in queries.daily_totals(spark, tables_dir).collect():
        amount = "null" if r.total_amount is None else f"{r.total_amount:.2f}"
        expected.add(f'{{"window_start":"{r.window_start:%Y-%m-%d %H:%M:%S}",'
                     f'"window_end":"{r.window_end:%Y-%m-%d %H:%M:%S}",'
                     f'"total_amount":{amount},"total_count":{r.total_count}}}')
    assert {r.value for r in queries.daily_totals_file_lines(spark, tables_dir).collect()} == expected
