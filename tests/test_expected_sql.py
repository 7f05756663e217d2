"""Each typed-table query equals the SQL statement of its result, run by DuckDB."""

from __future__ import annotations

import pytest

from ledgerlake.plans import queries
from tests.helpers import assert_same, duckdb_rows, spark_rows

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(queries.EXPECTED_SQL))
def test_query_matches_expected_sql(spark, data_dir, name, scale):
    tables_dir = f"{data_dir}/{scale}"
    df = getattr(queries, name)(spark, tables_dir)
    columns, expected = duckdb_rows(queries.EXPECTED_SQL[name], tables_dir)
    assert df.columns == columns
    assert_same(spark_rows(df), expected)


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/London", "Asia/Kolkata"])
def test_daily_totals_in_other_zones(spark, data_dir, zone):
    # America/New_York falls back on 2026-11-01, inside the tables' time span.
    tables_dir = f"{data_dir}/sf0.001"
    df = queries.daily_totals_in_zone(spark, tables_dir, zone=zone)
    sql = queries.DAILY_TOTALS_TOKYO_SQL.replace("Asia/Tokyo", zone)
    columns, expected = duckdb_rows(sql, tables_dir)
    assert df.columns == columns
    assert_same(spark_rows(df), expected)


@pytest.mark.parametrize("name", ["payments_volume", "daily_totals", "daily_totals_in_zone",
                                  "trailing_week_totals", "daily_totals_file_lines"])
def test_results_do_not_depend_on_the_session_zone(spark, data_dir, name):
    tables_dir = f"{data_dir}/sf0.001"
    expected = spark_rows(getattr(queries, name)(spark, tables_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        actual = spark_rows(getattr(queries, name)(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(actual, expected)
