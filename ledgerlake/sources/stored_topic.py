"""Topics kept as files: numbered messages, published and read back without a broker.

A stored topic has what a broker's topic has: a fixed number of partitions, one for each key,
and in each partition offsets from 0 on without a gap. What one call publishes appears at
once. It serves for replays, for handing a topic to other jobs as a table, and for trying out
publishers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.schemas import TOPIC_MESSAGE
from ledgerlake.session import materialize
from ledgerlake.streaming.result_table import ResultTable


class StoredTopic:
    """A topic of ``partitions`` partitions under ``path``, which one job at a time publishes to."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = 8):
        self.partitions = partitions
        self._table = ResultTable(spark, path, TOPIC_MESSAGE)

    def publish(self, records: DataFrame, order: str | None = None) -> None:
        """Adds a message for each row of ``key`` and ``value``, those of a partition by the ``order`` column.

        Rows without a key share a partition; those without an order come first. Messages
        already there keep their place before the new ones.
        """
        partition = F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(self.partitions)).cast("int")
        placed = records.select(partition.alias("partition"), F.col("key").cast("string"), F.col("value").cast("string"),
                                *([F.col(order).alias("_order")] if order else []))
        last = self.read().groupBy("partition").agg((F.max("offset") + 1).alias("_start"))
        numbered = with_offsets(placed, last, ["_order"] if order else [])
        self._table.upsert(numbered.withColumn("record_ts", F.current_timestamp()), self._table.version())

    def read(self) -> DataFrame:
        """All messages from the earliest offsets on."""
        return self._table.read()


def with_offsets(messages: DataFrame, starts: DataFrame, order: list[str]) -> DataFrame:
    """Adds gapless ``offset`` numbers in each ``partition``, in the order of the given columns.

    The rows are range-sorted, so a busy partition is spread over many tasks; each task numbers
    its own, and a table with a row for each task and partition says where its numbers begin.
    ``starts`` holds each partition's first free offset (``_start``), if that is not 0.
    """
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["partition", *order, "key", "value"]
    # The number holds the task in its upper bits and the row's place in the task in its lower ones.
    ordered = materialize(messages.repartitionByRange(tasks, *columns).sortWithinPartitions(*columns)
                          .withColumn("_place", F.monotonically_increasing_id())
                          .withColumn("_task", F.shiftright("_place", 33)))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (ordered.groupBy("partition", "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .join(starts, "partition", "left"))
    offset = F.coalesce("_start", F.lit(0)) + F.col("_before") + F.col("_place") - F.col("_first")
    return ordered.join(F.broadcast(firsts), ["partition", "_task"]).select(*messages.columns, offset.alias("offset"))
