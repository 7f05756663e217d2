"""Shape of the physical plans: what runs where, and how often."""

from __future__ import annotations

import re

import pytest

from ledgerlake.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_volume_pushes_filters_and_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(queries.payments_volume(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Settled), IsNotNull(settledAt)]" in plan
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning(customerId")
    assert "ReadSchema: struct<amount:decimal(18,2),customerId:string,status:string,settledAt:timestamp>" in plan
