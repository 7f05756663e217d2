"""Hard negatives against multiplying everything out, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def plainly(rows, every=10):
    """The same result from all products."""
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), l) for i, v, l in rows]
    found = []
    for a, x, label in usable:
        if a % every:
            continue
        scored = sorted((-int(x @ y), i, l) for i, y, l in usable if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            hard = [(n, i) for n, i, l in scored if l != label and 80 * -s <= 100 * -n <= 100 * -s][:5]
            found += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 7, 40])
def test_hard_negatives_equal_all_products(spark, size, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 16)
    draw = np.random.default_rng(size)
    centres = draw.normal(size=(6, size))
    rows = [(i, (centres[i % 6] + draw.normal(size=size) * 0.7).tolist(), int(draw.integers(4))) for i in range(600)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(40)]  # ties
    odd = [(2000, None, 1), (2010, [1.0] * size, None), (2020, [float("nan")] * size, 1), (2030, [None] * size, 1), (None, [1.0] * size, 1), (2040, [], 1), (2050, [float("inf")] * size, 2)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA)
    found = negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 100 and sorted(map(tuple, found)) == plainly(rows)


def test_tables_without_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    assert negatives.mine(table, F.lit(False)).count() == 0
    assert negatives.mine(table, F.lit(True)).count() == 0
    assert negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_segments_bound_every_product():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(size=(50, 21)) * 100)
    summaries, products, width = negatives.summarize(vectors), vectors @ vectors.T, 0
    for count in negatives.SEGMENTS:
        means, deviations = (summaries[:, width + i * count : width + (i + 1) * count] for i in range(2))
        assert (np.abs(products - means @ means.T) <= deviations @ deviations.T + 1e-6).all()
        width += 2 * count
