"""Which fields the messages of a topic hold, in which JSON types, and since when.

Producers change their messages without notice. This list shows a new field, or a field
whose type has changed, with the time it was first seen, and what a table over the topic
could declare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.json_decode import object_members


def fields_seen(messages: DataFrame) -> DataFrame:
    """One row for each topic, field and JSON type: how many messages hold it, the first and the last of them.

    ``messages`` have a ``topic``, an arrival time ``record_ts`` and a ``value``. A message counts
    once for each type, however often it repeats the field.
    """
    members = object_members(messages, keep=["topic", "record_ts"])
    return members.groupBy("topic", "field", "jsonType").agg(
        F.count(F.lit(1)).alias("messageCount"), F.min("record_ts").alias("firstSeen"), F.max("record_ts").alias("lastSeen"))
