"""Scans and row filters.

Status values are compared exactly: ``'settled'``, ``'SETTLED'`` and
``'Settled '`` are different statuses, and a null status matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import TRANSACTION_COLUMNS

SETTLED = "Settled"
PENDING = "Pending"
FAILED = "Failed"


def has_status(status: str, column: str = "status") -> Column:
    return F.col(column) == F.lit(status)


def settled(df: DataFrame, column: str = "status") -> DataFrame:
    """Rows whose status is exactly ``Settled``; all columns unchanged."""
    return df.where(has_status(SETTLED, column))


def settled_advancing_time(df: DataFrame, time_col: str, column: str = "status") -> DataFrame:
    """The settled filter for a watermarked stream.

    Written so that the predicate also reads the event-time column; the
    optimizer then keeps it above the watermark node, and rows of every status
    still move event time forward, as they do in the payment job.
    """
    return df.where(F.when(F.col(time_col).isNotNull(), F.col(column)) == F.lit(SETTLED))


def scan_transactions(transactions: DataFrame) -> DataFrame:
    """Every transaction row with its declared columns, in declared order."""
    return transactions.select(*TRANSACTION_COLUMNS)
