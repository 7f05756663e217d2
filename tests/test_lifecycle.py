"""Lifecycle expansion and the seeded transaction generator."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.lifecycle import generate_transactions
from tests.helpers import spark_rows

AS_OF = "2026-12-01T00:00:00Z"


def test_generator_properties(spark):
    df = generate_transactions(spark, 2000, seed=7, as_of=AS_OF)
    rows = df.collect()
    assert len(rows) == 4000
    as_of = dt.datetime(2026, 12, 1)
    pending = [r for r in rows if r.status == "Pending"]
    settled = {r.id: r for r in rows if r.status == "Settled"}
    assert len(pending) == len(settled) == 2000
    customers = {r.customerId for r in rows}
    assert customers <= {f"customer-{i}" for i in range(1, 26)} and len(customers) == 25
    for p in pending:
        s = settled[p.id]
        assert p.settledAt is None
        assert (p.customerId, p.amount, p.currency, p.createdAt) == (s.customerId, s.amount, s.currency, s.createdAt)
        assert Decimal("2.50") <= s.amount <= Decimal("500.00")
        assert dt.timedelta(days=1) <= as_of - s.createdAt < dt.timedelta(days=30)
        assert dt.timedelta(seconds=60) <= s.settledAt - s.createdAt < dt.timedelta(seconds=3600)
        assert s.currency == "GBP"
    keys = [(r.createdAt, r.id, r.status) for r in rows]
    assert keys == sorted(keys)


def test_generator_is_reproducible_for_any_partition_count(spark):
    one = generate_transactions(spark, 500, seed=3, as_of=AS_OF, partitions=1)
    many = generate_transactions(spark, 500, seed=3, as_of=AS_OF, partitions=13)
    assert one.collect() == many.collect()
    other_seed = generate_transactions(spark, 500, seed=4, as_of=AS_OF)
    assert spark_rows(other_seed) != spark_rows(one)


def test_lifecycle_rows_pair_up(spark, data_dir):
    from ledgerlake.plans import queries
    df = queries.lifecycle_rows(spark, f"{data_dir}/odd")
    settled = queries.settled_transactions(spark, f"{data_dir}/odd")
    assert df.count() == 2 * settled.count()
    assert df.where(F.col("status") == "Pending").where(F.col("settledAt").isNotNull()).count() == 0
