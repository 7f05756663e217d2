"""Reading the payment and transaction tables.

Each table is read with its declared columns selected explicitly, so Spark's
Parquet reader prunes everything else and later filters reach the scan as
pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import PAYMENT_COLUMNS, TOPIC_MESSAGE, TRANSACTION_COLUMNS

PAYMENT_LOG = "payment_log"
TRANSACTION_LOG = "txn_log"
PAYMENT_FEED = "payment_feed"
TRANSACTION_FEED = "txn_feed"

_COLUMNS = {
    PAYMENT_LOG: PAYMENT_COLUMNS,
    TRANSACTION_LOG: TRANSACTION_COLUMNS,
    PAYMENT_FEED: [f.name for f in TOPIC_MESSAGE.fields],
    TRANSACTION_FEED: [f.name for f in TOPIC_MESSAGE.fields],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, declared columns only."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(c) for c in _COLUMNS[name]])


def payment_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payments: paymentId, amount, customerId, status, settledAt."""
    return read_table(spark, tables_dir, PAYMENT_LOG)


def transaction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions: id, status, createdAt, settledAt, customerId, currency, amount."""
    return read_table(spark, tables_dir, TRANSACTION_LOG)


def payment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured payment messages: partition, offset, record_ts, key, value."""
    return read_table(spark, tables_dir, PAYMENT_FEED)


def transaction_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured transaction messages: partition, offset, record_ts, key, value."""
    return read_table(spark, tables_dir, TRANSACTION_FEED)
