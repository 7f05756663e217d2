"""Publishing to a stored topic and reading it back."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import queries
from ledgerlake.sources.stored_topic import StoredTopic


def test_offsets_have_no_gaps_and_follow_the_order(spark, tmp_path):
    records = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("k"), F.col("id") % 7)).alias("key"), F.col("id").cast("string").alias("value"),
        F.when(F.col("id") % 11 > 0, F.col("id") * 7919 % 3000).alias("at"))
    topic = StoredTopic(spark, str(tmp_path / "topic"), partitions=4)
    topic.publish(records.where("id < 2000"), order="at")
    first = {(r.partition, r.offset): r.value for r in topic.read().collect()}
    topic.publish(records.where("id >= 2000"), order="at")
    topic.publish(records.limit(0))
    read = topic.read().collect()
    assert len(read) == 3000 and first.items() <= {(r.partition, r.offset): r.value for r in read}.items()
    offsets, partitions, times = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in sorted(read, key=lambda r: r.offset):
        offsets[r.partition].append(r.offset)
        partitions[r.key].add(r.partition)
        at = int(r.value) * 7919 % 3000 if int(r.value) % 11 else -1
        times[r.key, int(r.value) >= 2000].append(at)
    assert all(found == list(range(len(found))) for found in offsets.values())
    assert all(len(p) == 1 for p in partitions.values()) and len(partitions) == 8
    assert all(t == sorted(t) for t in times.values())
