"""The list of fields that messages hold."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.topic_fields import fields_seen
from ledgerlake.plans import queries
from tests.brute_force import _Pairs, parse
from tests.helpers import assert_same, normalise, spark_rows

COLUMNS = ["topic", "field", "jsonType", "messageCount", "firstSeen", "lastSeen"]


def json_type(value) -> str:
    if value is None:
        return "null"
    names = {bool: "boolean", str: "string", Decimal: "number", _Pairs: "object", list: "array"}
    return names[type(value)]


def expected(messages):
    seen = {}
    for topic, at, value in messages:
        members = parse(value)
        if isinstance(members, _Pairs):
            for field in {(name, json_type(member)) for name, member in members}:
                seen.setdefault((topic, *field), []).append(at)
    return normalise((*field, len(times), min(times), max(times)) for field, times in seen.items())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_fields_of_both_topics(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    messages = [(topic, r.record_ts, r.value) for topic, name in (("payments", "payment_feed"), ("transactions", "txn_feed"))
                for r in spark.read.parquet(f"{tables_dir}/{name}.parquet").select("record_ts", "value").collect()]
    found = queries.topic_fields(spark, tables_dir)
    assert found.columns == COLUMNS
    assert_same(spark_rows(found), expected(messages))


def test_odd_objects(spark):
    """Made-up messages: repeated, escaped and empty names, nested values, and texts that are no object."""
    values = ['{"a":1,"a":"x","a":2.50,"b":null,"c":[1],"d":{"e":1},"f":true}', '{"d":{"e":1,"e":2},"g":"1"}', '{"\\u0061":1e3,"A":1,"a ":"","":0}',
              '{}', '{"a":1', '{"a":1} x', "null", "[]", "", " ", None, '"a"', ' {"a" : -0.0 } ']
    messages = spark.createDataFrame([("t", i, v) for i, v in enumerate(values)], "topic string, at int, value string")
    rows = messages.select("topic", F.timestamp_seconds("at").alias("record_ts"), "value")
    assert_same(spark_rows(fields_seen(rows)), expected([tuple(r) for r in rows.collect()]))
    assert fields_seen(rows.limit(0)).count() == 0
