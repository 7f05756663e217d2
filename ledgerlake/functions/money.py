"""Exact money arithmetic.

Totals are ``decimal(38,2)``. Amounts are widened to 28 digits first, because Spark
gives a sum ten digits more than its input, so that a total has the full 38.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import TOTAL_AMOUNT


def to_cents(amount: Column, scale: int = 2) -> Column:
    """Whole minor units of a decimal with ``scale`` decimals (null stays null)."""
    return (amount * F.lit(10 ** scale)).cast("bigint")


def from_cents(cents: Column, scale: int = 2) -> Column:
    """Back from minor units to ``decimal(38, scale)`` (null stays null)."""
    return (cents.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")


def wide(amount: Column) -> Column:
    """The amount with room for ten more digits in a sum."""
    return amount.cast("decimal(28,2)")


def sum_amount(amount: Column) -> Column:
    """Signed sum of non-null amounts as ``decimal(38,2)``; null if all are null."""
    return F.sum(wide(amount)).cast(TOTAL_AMOUNT)


def sum_abs_amount(amount: Column) -> Column:
    """Sum of absolute non-null amounts as ``decimal(38,2)``; null if all are null."""
    return F.sum(wide(F.abs(amount))).cast(TOTAL_AMOUNT)
