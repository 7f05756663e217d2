"""A log of what each stretch of arrivals meant for the payment-volume job, kept while it runs.

The log is a query of its own beside the job, over the same messages. It adds a row for
each span of arrivals: messages read and skipped, the watermark the span met and the one it
left, and the settled payments that came too late for their window. Each micro-batch starts
from the watermark in the rows of the one before, so the log goes on after a stop, and a
batch that is run again replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.json_decode import decode_payments
from ledgerlake.functions.money import sum_amount
from ledgerlake.functions.timecols import bucket_of, bucket_start, duration_micros
from ledgerlake.schemas import PAYMENT_WINDOW, TOTAL_AMOUNT
from ledgerlake.streaming.sinks import FolderSink


class BatchLog(FolderSink):
    """Attach it to the stream of payment messages, whole ``span`` s of arrivals at a time."""

    def __init__(self, path: str, span: str = "6 hours", window: str = "10 minutes", delay: str = "0 seconds"):
        super().__init__(path)
        self.span, self.window, self.delay = (duration_micros(d) for d in (span, window, delay))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        reached = None
        if batch_id:
            before = batch.sparkSession.read.parquet(self.batch_path(batch_id - 1))
            reached = before.agg(F.unix_micros(F.max("reached"))).first()[0]
        # One row for each span and payment window in this batch; read for the watermarks, then for what they drop.
        sums = self._sums(batch).persist()
        try:
            super().write_batch(self._entries(batch, sums, reached), batch_id)
        finally:
            sums.unpersist()

    def _span(self) -> Column:
        return bucket_start(bucket_of(F.col("record_ts"), self.span), self.span).alias("batchStart")

    def _sums(self, messages: DataFrame) -> DataFrame:
        window_end = bucket_start(bucket_of(F.col("settledAt"), self.window) + 1, self.window)
        return decode_payments(messages, keep=["record_ts"]).groupBy(
            self._span(), F.when(F.col("status") == "Settled", window_end).alias("windowEnd")
        ).agg(F.count(F.lit(1)).alias("rows"), sum_amount(F.col("amount")).alias("amount"), F.max("settledAt").alias("latest"))

    def _entries(self, messages: DataFrame, sums: DataFrame, reached: int | None) -> DataFrame:
        spans = (messages.groupBy(self._span()).agg(F.count(F.lit(1)).alias("messageCount"))
                 .join(sums.groupBy("batchStart").agg(F.sum("rows").alias("decoded"), F.max("latest").alias("latest")), "batchStart", "left"))
        # Watermarks are whole milliseconds.
        latest = F.timestamp_millis(F.unix_millis("latest") - self.delay // 1000)
        so_far = Window.orderBy("batchStart")  # a row for each span
        start = F.timestamp_micros(F.lit(reached).cast("bigint"))
        met, left = (F.greatest(start, F.max(latest).over(so_far.rowsBetween(Window.unboundedPreceding, last))) for last in (-1, 0))
        spans = spans.select("batchStart", "messageCount", (F.col("messageCount") - F.coalesce("decoded", F.lit(0))).alias("skippedCount"),
                             met.alias("watermark"), left.alias("reached"))
        late = (sums.join(spans.select("batchStart", "watermark"), "batchStart").where("windowEnd <= watermark")
                .groupBy("batchStart").agg(F.sum("rows").alias("lateCount"), F.sum("amount").cast(TOTAL_AMOUNT).alias("lateAmount")))
        return spans.join(late, "batchStart", "left").select(
            *spans.columns, F.coalesce("lateCount", F.lit(0).cast("bigint")).alias("lateCount"),
            F.coalesce("lateAmount", F.lit(0).cast(TOTAL_AMOUNT)).alias("lateAmount"))

    def with_published(self, published: DataFrame) -> DataFrame:
        """The log so far, with the number of ``published`` records whose window each span closed.

        ``published`` holds the job's output messages, ``value`` being a window as JSON.
        """
        log = self.read(published.sparkSession)
        ends = published.select(F.from_json("value", PAYMENT_WINDOW)["windowEnd"].alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("n"))
        moves = log.where("reached > watermark or (watermark is null and reached is not null)")
        marks = moves.select(F.col("reached").alias("at"), F.lit(0).cast("bigint").alias("n"), "batchStart")
        # A row for each span and each window of time: the next mark at or after a window's end closed it.
        back_in_time = Window.orderBy(F.desc("at"), F.col("batchStart").isNull()).rowsBetween(Window.unboundedPreceding, 0)
        closed_by = F.last("batchStart", ignorenulls=True).over(back_in_time)
        closed = (ends.withColumn("batchStart", F.lit(None).cast("timestamp")).unionByName(marks)
                  .select("n", closed_by.alias("batchStart")).groupBy("batchStart").agg(F.sum("n").alias("publishedCount")))
        return log.join(closed, "batchStart", "left").select(
            "batchStart", "messageCount", "skippedCount", "watermark", "lateCount", "lateAmount",
            F.coalesce("publishedCount", F.lit(0).cast("bigint")).alias("publishedCount"))
