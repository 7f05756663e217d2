"""Incremental versions of the aggregates over streaming DataFrames.

Event time is declared with ``withWatermark``. Windowed aggregates run in
``append`` mode: a window is emitted once, when the watermark passes its end,
and rows arriving for a closed window are dropped. The watermark follows the
largest event time seen across all input partitions, so with several topic
partitions the delay must also cover how far partitions drift apart.

At the end of a bounded run, the windows not yet emitted are exactly the ones
left in the query's state; :func:`state_windows` reads them with Spark's
state data source and finalises them, so a replay is flushed without feeding
the stream a fake row and without reading its input again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.json_decode import decode_payments
from ledgerlake.functions.timecols import utc_wall_clock
from ledgerlake.operators.aggregates import customer_id_counts, customer_row_counts, daily_totals, windowed_volume
from ledgerlake.operators.relational import settled, settled_advancing_time
from ledgerlake.schemas import PAYMENT, TOTAL_AMOUNT
from ledgerlake.streaming.result_table import ResultTable


def payment_volume_stream(payments: DataFrame, delay: str = "0 seconds", size: str = "10 minutes",
                          time_col: str = "settledAt") -> DataFrame:
    """Settled volume per customer and window, emitted once per window in append mode.

    Rows of every status move event time forward; only settled rows are summed.
    """
    marked = payments.withWatermark(time_col, delay)
    return windowed_volume(settled_advancing_time(marked, time_col), size=size, time_col=time_col)


def daily_totals_stream(transactions: DataFrame, delay: str = "0 seconds",
                        time_col: str = "createdAt") -> DataFrame:
    """Daily totals, each UTC day emitted once when it closes (append mode)."""
    return daily_totals(transactions.withWatermark(time_col, delay), time_col=time_col)


def settled_stream(transactions: DataFrame) -> DataFrame:
    """Settled rows passed straight through (append mode)."""
    return settled(transactions)


def id_count_updates(transactions: DataFrame) -> DataFrame:
    """Running non-null id count per customer; in ``update`` mode each batch emits
    the customers whose count changed, with the new count."""
    return customer_id_counts(transactions)


def row_count_updates(transactions: DataFrame) -> DataFrame:
    """Running row count per customer, emitted in ``update`` mode."""
    return customer_row_counts(transactions)


def payment_states(messages: DataFrame) -> DataFrame:
    """Decoded payment messages with what says which of a payment's states is the newest."""
    payments = decode_payments(messages, keep=["record_ts", "partition", "offset"]).where("paymentId is not null")
    return payments.withColumn("changedAt", F.coalesce("settledAt", "record_ts"))


def payment_status_table(spark: SparkSession, path: str, buckets: int = 8) -> ResultTable:
    """The table of every payment's current state that :func:`payment_states` keeps up to date.

    The latest event time counts, or the arrival time of a message without one; then the later
    arrival, the higher partition and the higher offset.
    """
    order = ["changedAt", "record_ts", "partition", "offset"]
    columns = [*PAYMENT.fields, *(T.StructField(n, t) for n, t in zip(order, (T.TimestampType(), T.TimestampType(), T.IntegerType(), T.LongType())))]
    return ResultTable(spark, path, T.StructType(columns), keys=["paymentId"], newest=order, buckets=buckets)


def payment_deliveries(messages: DataFrame) -> DataFrame:
    """Every decoded message with a payment id, as one delivery of its status change."""
    payments = decode_payments(messages, keep=["record_ts"]).where("paymentId is not null")
    return payments.select(*PAYMENT.names, utc_wall_clock(F.col("settledAt")).cast("date").alias("settledDay"),
                           F.col("record_ts").alias("firstArrivedAt"), F.lit(1).cast("long").alias("deliveryCount"))


def payment_history_table(spark: SparkSession, path: str) -> ResultTable:
    """The table of all status changes, filed by day, into which :func:`payment_deliveries` go.

    A status change is known by all its fields, and a delivery joins its row however late it comes.
    """
    columns = [*PAYMENT.fields, T.StructField("settledDay", T.DateType()), T.StructField("firstArrivedAt", T.TimestampType()),
               T.StructField("deliveryCount", T.LongType())]
    return ResultTable(spark, path, T.StructType(columns), keys=[*PAYMENT.names, "settledDay"], buckets=1,
                       combine={"firstArrivedAt": F.min, "deliveryCount": F.sum}, filed_by="settledDay")


def state_rows(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """The key/value rows of a stopped query's state, or None when the query never
    kept state. State that cannot be read is an error."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/state")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.format("statestore").load(checkpoint)


def state_windows(spark: SparkSession, checkpoint: str, kind: str) -> DataFrame | None:
    """The windows a stopped windowed aggregation has not emitted yet, finalised.

    ``kind`` is ``"volume"`` (key: customer and window; value: total and row
    count) or ``"daily"`` (key: window; value: total of absolute amounts and
    amount count). The aggregation buffers are read by position, in the order
    the aggregates are declared, and the window is the last grouping key.
    """
    rows = state_rows(spark, checkpoint)
    if rows is None:
        return None
    keys = rows.schema["key"].dataType.names
    buffers = rows.schema["value"].dataType.names
    # A decimal sum keeps the total and whether it has seen no amount yet.
    total = F.when(~F.col("value")[buffers[1]], F.col("value")[buffers[0]]).cast(TOTAL_AMOUNT)
    count = F.col("value")[buffers[2]]
    window = F.col("key")[keys[-1]]
    if kind == "volume":
        return rows.select(F.col("key")[keys[0]].alias("customerId"),
                           total.alias("totalAmount"),
                           count.alias("count"),
                           window["start"].alias("windowStart"), window["end"].alias("windowEnd"))
    if kind == "daily":
        return rows.select(utc_wall_clock(window["start"]).alias("window_start"),
                           utc_wall_clock(window["end"]).alias("window_end"),
                           total.alias("total_amount"),
                           count.alias("total_count"))
    raise ValueError(f"unknown window state kind: {kind!r}")
