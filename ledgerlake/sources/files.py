"""The daily-totals file table: JSON-lines files in a folder.

Rows are appended as JSON lines with keys in column order, explicit nulls and
wall-clock times written as ``yyyy-MM-dd HH:mm:ss``. Reading back with
:data:`ledgerlake.schemas.DAILY_TOTAL` gives the typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.json_encode import FILE_TIMESTAMP_FORMAT
from ledgerlake.schemas import DAILY_TOTAL

FILE_TABLE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": FILE_TIMESTAMP_FORMAT,
    "timestampFormat": FILE_TIMESTAMP_FORMAT,
}


def append_json_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the JSON-lines folder table at ``path``."""
    df.write.mode("append").options(**FILE_TABLE_OPTIONS).json(path)


def read_json_table(spark: SparkSession, path: str, schema=DAILY_TOTAL) -> DataFrame:
    """Read a JSON-lines folder table with its declared schema."""
    return spark.read.schema(schema).options(**FILE_TABLE_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines of a JSON-lines folder table, one ``value`` per line."""
    return spark.read.text(path)
