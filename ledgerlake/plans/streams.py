"""Named streaming queries over a folder of tables.

Each query replays its table as a stream (see :mod:`ledgerlake.sources.replay`):
the table is landed in ordered slices and the streaming query is run over each
slice until it has caught up, then stopped and restarted from its checkpoint
for the next one. Results go to a :class:`~ledgerlake.streaming.sinks.FolderSink`
or, where rows change later, a :class:`~ledgerlake.streaming.result_table.ResultTable`
under the session's checkpoint folder, and the query returns a batch DataFrame over it. Windowed queries are flushed at
the end of the bounded input: what the query still holds in its state (open
windows, rows waiting for the watermark) is read back with Spark's state data
source and finalised, so the input is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import json_decode as jd
from ledgerlake.functions import json_encode as je
from ledgerlake.operators.corrections import corrected_windows
from ledgerlake.operators.relational import settled
from ledgerlake.plans.live_sql import keep_result
from ledgerlake.plans.workflows import daily_totals_workflow, payment_volume_workflow
from ledgerlake.schemas import CUSTOMER_COUNT, DAILY_TOTAL, PAYMENT_COLUMNS, PAYMENT_WINDOW, TRAILING_TOTAL
from ledgerlake.session import fresh_dir, materialize, session_conf
from ledgerlake.sources import tables
from ledgerlake.sources.files import FILE_TABLE_OPTIONS
from ledgerlake.sources.replay import POSITION, Replay, arrival_order, with_position
from ledgerlake.sources.stored_topic import StoredTopic
from ledgerlake.streaming import incremental as inc
from ledgerlake.streaming.batch_log import BatchLog
from ledgerlake.streaming.result_table import ResultTable
from ledgerlake.streaming.sinks import FolderSink, run_available
from ledgerlake.streaming.trailing_state import trailing_totals_stream, waiting_rows_in_state

#: Slices a table is replayed in; each slice is one restart of the query.
TABLE_SLICES = 2
#: Slices a captured topic is replayed in, by broker arrival time, where no row can be late.
TOPIC_SLICES = 3
#: Arrival time that each micro-batch of a job with a watermark covers.
BATCH_SPAN = "1 day"
#: How often a query beside a running job looks for new messages.
BESIDE_PAUSE = "15 seconds"
#: Landed folders are listed before each micro-batch. Up to this many need no Spark job, which would
#: take longer than the listing itself, and ever longer with each folder.
LISTED_AT_ONCE = 10_000
#: Rows and absolute total of each status and currency.
STATUS_TOTALS_TEXT = """
SELECT status, currency, COUNT(*) AS totalCount, CAST(SUM(ABS(amount)) AS DECIMAL(38,2)) AS totalAmount
FROM transactions
GROUP BY status, currency
"""
#: Watermark delay of the typed-table streams: longer than any lateness in the
#: data, so every row counts and the result equals the batch query.
GENEROUS_DELAY = "10 days"


def _replay_table(spark: SparkSession, source: DataFrame, base: str, slices: int) -> Replay:
    return Replay(with_position(source), f"{base}/landing", POSITION, slices)


def _replay_topic(spark: SparkSession, source: DataFrame, base: str, slices: int = 1,
                  span: str | None = None) -> Replay:
    return Replay(source, f"{base}/landing", arrival_order(), slices, span)


def _run(replay: Replay, spark: SparkSession, start) -> object:
    """Land each slice and run ``start(stream)`` (a writer) until it has caught up.

    Replays run without Spark's extra no-data micro-batches: a window closed by
    the last watermark move of one slice is emitted with the next slice, and the
    end-of-input flush covers the windows still open after the last slice, so
    nothing is lost or repeated. Their state is kept in as many partitions as
    the cluster has cores. Both settings are captured when a query first
    starts, so continuously running jobs keep their own.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    query = None
    for index in range(replay.slices):
        replay.land(index)
        with session_conf(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false",
                          ("spark.sql.shuffle.partitions", cores)):
            query = run_available(start(replay.stream(spark)))
    return query


def _run_live(replay: Replay, spark: SparkSession, start, state_tasks: int | None = None, beside=None) -> None:
    """Feed the slices to a running query (see :func:`_feed`)."""
    # Unlike the settings of a query, this one is read anew for each micro-batch.
    with session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", str(LISTED_AT_ONCE)):
        _feed(replay, spark, start, state_tasks, beside)


def _feed(replay: Replay, spark: SparkSession, start, state_tasks: int | None, beside) -> None:
    """Feed the slices to a running query, each as one micro-batch, in order.

    ``start(stream, then)`` gives a writer that calls ``then`` after each batch; the next
    slice lands there, so that a batch never sees half of one. Half way the query is
    stopped and resumes from its checkpoint. Rows are late by the watermark that all
    batches before theirs have reached (with several stateful steps in one query, Spark
    would go by the one before). Once no slice is left, a batch without data emits what
    the last one closed. State is kept in ``state_tasks`` parts, one for each core by default.
    ``beside(stream)`` gives the writer of a second query over the same slices. It looks for
    new ones every ``BESIDE_PAUSE`` while the first runs, and takes up the rest after that.
    """
    parts = str(state_tasks or spark.sparkContext.defaultParallelism)
    left = list(range(replay.slices))
    for until in (len(left) // 2, 0):
        def land_next() -> None:
            while len(left) > until and not replay.land(left.pop(0)):
                pass  # no arrivals in that span

        land_next()
        with session_conf(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "true",
                          ("spark.sql.streaming.statefulOperator.allowMultiple", "false"),
                          ("spark.sql.shuffle.partitions", parts)):
            running = [start(replay.stream(spark), land_next).start()]
            if beside:
                running.append(beside(replay.stream(spark)).trigger(processingTime=BESIDE_PAUSE).start())
        try:
            running[0].processAllAvailable()
        finally:
            for query in running:
                query.stop()
    if beside:
        with session_conf(spark, "spark.sql.shuffle.partitions", parts):
            run_available(beside(replay.stream(spark)))


def _flush(sink: FolderSink, remaining: DataFrame | None) -> None:
    """Write what a bounded run still holds in its state as the last batch."""
    if remaining is not None:
        sink.write_batch(remaining, "end-of-input")


# --- typed tables -----------------------------------------------------------

def stream_payments_volume(spark: SparkSession, tables_dir: str, delay: str = GENEROUS_DELAY,
                           slices: int = TABLE_SLICES) -> DataFrame:
    """Settled 10-minute volume computed incrementally, each window emitted once."""
    base = fresh_dir(spark, "stream-payments-volume")
    replay = _replay_table(spark, tables.payment_log(spark, tables_dir), base, slices)
    sink = FolderSink(f"{base}/windows")
    _run(replay, spark, lambda s: sink.attach(inc.payment_volume_stream(s, delay), f"{base}/checkpoint"))
    _flush(sink, inc.state_windows(spark, f"{base}/checkpoint", "volume"))
    return sink.read(spark, PAYMENT_WINDOW)


def stream_settled_transactions(spark: SparkSession, tables_dir: str, slices: int = TABLE_SLICES) -> DataFrame:
    """Settled transaction rows passed through a stream, each exactly once."""
    base = fresh_dir(spark, "stream-settled")
    source = tables.transaction_log(spark, tables_dir)
    replay = _replay_table(spark, source, base, slices)
    sink = FolderSink(f"{base}/rows")
    _run(replay, spark, lambda s: sink.attach(inc.settled_stream(s), f"{base}/checkpoint"))
    return sink.read(spark, source.schema)


def stream_customer_id_counts(spark: SparkSession, tables_dir: str, slices: int = TABLE_SLICES) -> DataFrame:
    """Running non-null id count per customer, kept in a table that each batch brings up to date."""
    base = fresh_dir(spark, "stream-id-counts")
    replay = _replay_table(spark, tables.transaction_log(spark, tables_dir), base, slices)
    table = ResultTable(spark, f"{base}/counts", CUSTOMER_COUNT, keys=["customerId"])
    _run(replay, spark, lambda s: table.attach(inc.id_count_updates(s), f"{base}/checkpoint"))
    return table.read()


def stream_daily_totals(spark: SparkSession, tables_dir: str, delay: str = GENEROUS_DELAY,
                        slices: int = TABLE_SLICES) -> DataFrame:
    """Daily totals appended to a JSON-lines file table as each day closes; open
    days are flushed at the end of the input. Returns the table read back."""
    base = fresh_dir(spark, "stream-daily-totals")
    replay = _replay_table(spark, tables.transaction_log(spark, tables_dir), base, slices)
    sink = FolderSink(f"{base}/transactions_daily", fmt="json", options=FILE_TABLE_OPTIONS)
    _run(replay, spark, lambda s: sink.attach(inc.daily_totals_stream(s, delay), f"{base}/checkpoint"))
    _flush(sink, inc.state_windows(spark, f"{base}/checkpoint", "daily"))
    return sink.read(spark, DAILY_TOTAL)


def stream_trailing_week_totals(spark: SparkSession, tables_dir: str, delay: str = GENEROUS_DELAY,
                                slices: int = TABLE_SLICES) -> DataFrame:
    """Trailing seven-day totals per settled transaction, computed incrementally
    with per-customer state; rows still waiting at the end are flushed."""
    base = fresh_dir(spark, "stream-trailing-week")
    source = tables.transaction_log(spark, tables_dir)
    replay = _replay_table(spark, source, base, slices)
    sink = FolderSink(f"{base}/rows")
    _run(replay, spark, lambda s: sink.attach(trailing_totals_stream(settled(s), delay), f"{base}/checkpoint"))
    _flush(sink, waiting_rows_in_state(spark, f"{base}/checkpoint"))
    return sink.read(spark, TRAILING_TOTAL)


# --- captured topics ----------------------------------------------------------

def customer_counts_stream_job(spark: SparkSession, tables_dir: str, slices: int = TOPIC_SLICES) -> DataFrame:
    """Decoded transaction messages counted per customer from the earliest offset,
    upserted after each batch into a table keyed by customer, resuming from the
    checkpoint after every stop."""
    base = fresh_dir(spark, "customer-counts-job")
    replay = _replay_topic(spark, tables.read_table(spark, tables_dir, tables.TRANSACTION_FEED), base, slices)
    table = ResultTable(spark, f"{base}/counts", CUSTOMER_COUNT, keys=["customerId"])
    _run(replay, spark, lambda s: table.attach(
        inc.row_count_updates(jd.decode_transactions(s)), f"{base}/checkpoint"))
    return table.read()


def payment_status_table_job(spark: SparkSession, tables_dir: str, slices: int = TOPIC_SLICES) -> DataFrame:
    """A table of every payment's current state, brought up to date after each batch of
    status messages. The message with the latest event time counts, however late it comes."""
    base = fresh_dir(spark, "payment-status-job")
    replay = _replay_topic(spark, tables.payment_feed(spark, tables_dir), base, slices)
    table = inc.payment_status_table(spark, f"{base}/payments")
    _run(replay, spark, lambda s: table.attach(inc.payment_states(s), f"{base}/checkpoint", "append"))
    return table.read().select(*PAYMENT_COLUMNS)


def payment_history_job(spark: SparkSession, tables_dir: str, slices: int = TOPIC_SLICES) -> DataFrame:
    """A lasting table of every payment's status changes, filed by day. Each stands there once,
    with the number of its deliveries and the time of the first."""
    base = fresh_dir(spark, "payment-history-job")
    replay = _replay_topic(spark, tables.payment_feed(spark, tables_dir), base, slices)
    table = inc.payment_history_table(spark, f"{base}/history")
    _run(replay, spark, lambda s: table.attach(inc.payment_deliveries(s), f"{base}/checkpoint", "append"))
    return table.read()


def transactions_live_sql_job(spark: SparkSession, tables_dir: str, text: str = STATUS_TOTALS_TEXT,
                              slices: int = TOPIC_SLICES) -> DataFrame:
    """The result of a SQL text over the live transactions topic, up to date after each batch."""
    base = fresh_dir(spark, "live-sql-job")
    replay = _replay_topic(spark, tables.transaction_feed(spark, tables_dir), base, slices)
    results = []

    def start(stream: DataFrame):
        table, writer = keep_result(stream, text, f"{base}/result", f"{base}/checkpoint")
        results.append(table)
        return writer

    _run(replay, spark, start)
    return results[-1].read()


def payments_volume_stream_job(spark: SparkSession, tables_dir: str, span: str = BATCH_SPAN) -> DataFrame:
    """The payment-volume job on the payments topic replayed in arrival order:
    messages that break strict decoding go to a quarantine folder, the rest are
    totalled per customer and 10-minute window under a zero-delay watermark
    (late messages are dropped) and published as JSON when each window closes."""
    base = fresh_dir(spark, "payments-volume-job")
    source = tables.read_table(spark, tables_dir, tables.PAYMENT_FEED)
    replay = _replay_topic(spark, source, base, span=span)
    quarantine = FolderSink(f"{base}/quarantine")
    output = FolderSink(f"{base}/output")

    _run_live(replay, spark, lambda s, then: output.attach(
        payment_volume_workflow(s, on_violation="skip"), f"{base}/checkpoint", then=then))
    # The quarantine query is stateless; it catches up with every landed slice in one run.
    with session_conf(spark, "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)):
        run_available(quarantine.attach(jd.payment_violations(replay.stream(spark), keep=source.columns),
                                        f"{base}/quarantine-checkpoint"))
    remaining = inc.state_windows(spark, f"{base}/checkpoint", "volume")
    _flush(output, None if remaining is None else je.encode_payment_windows(remaining))
    return output.read(spark)


def daily_totals_stream_job(spark: SparkSession, tables_dir: str, span: str = BATCH_SPAN) -> DataFrame:
    """The daily-totals job on the transactions topic replayed in arrival order:
    lenient decoding, zero-delay watermark on createdAt (late messages dropped),
    each closed day appended to the JSON-lines file table."""
    base = fresh_dir(spark, "daily-totals-job")
    replay = _replay_topic(spark, tables.read_table(spark, tables_dir, tables.TRANSACTION_FEED), base, span=span)
    sink = FolderSink(f"{base}/transactions_daily", fmt="json", options=FILE_TABLE_OPTIONS)
    _run_live(replay, spark, lambda s, then: sink.attach(daily_totals_workflow(s), f"{base}/checkpoint", then=then), state_tasks=1)
    _flush(sink, inc.state_windows(spark, f"{base}/checkpoint", "daily"))
    return sink.read(spark, DAILY_TOTAL)


def payments_volume_stream_job_output(spark: SparkSession, tables_dir: str, span: str = "6 hours",
                                      delay: str = "0 seconds") -> DataFrame:
    """The records that the payment-volume job publishes if each ``span`` of arrivals is
    one micro-batch. Payments are decoded leniently; windows still open at the end of
    the topic are not published."""
    return _published_volume(spark, tables_dir, fresh_dir(spark, "payments-volume-output"), span, delay)


def _published_volume(spark: SparkSession, tables_dir: str, base: str, span: str, delay: str, beside=None) -> DataFrame:
    replay = _replay_topic(spark, tables.payment_feed(spark, tables_dir), base, span=span)
    sink = FolderSink(f"{base}/output")
    _run_live(replay, spark, lambda s, then: sink.attach(
        je.encode_payment_windows(inc.payment_volume_stream(jd.decode_payments(s), delay)), f"{base}/checkpoint", then=then), beside=beside)
    return sink.read(spark, "key string, value string")


def payments_volume_batch_log(spark: SparkSession, tables_dir: str, span: str = "6 hours",
                              delay: str = "0 seconds") -> DataFrame:
    """What each micro-batch of the payment-volume job read, skipped, dropped as late and
    published, logged while the job runs so that its losses show at once."""
    base = fresh_dir(spark, "payments-volume-log")
    log = BatchLog(f"{base}/log", span, delay=delay)
    published = _published_volume(spark, tables_dir, base, span, delay, beside=lambda s: log.attach(s, f"{base}/log-checkpoint"))
    return log.with_published(published)


def daily_totals_stream_job_output(spark: SparkSession, tables_dir: str, span: str = "6 hours",
                                   delay: str = "0 seconds") -> DataFrame:
    """The days that the daily-totals job appends to its file table if each ``span`` of
    arrivals is one micro-batch; days still open at the end of the topic are left out."""
    base = fresh_dir(spark, "daily-totals-output")
    replay = _replay_topic(spark, tables.transaction_feed(spark, tables_dir), base, span=span)
    sink = FolderSink(f"{base}/transactions_daily", fmt="json", options=FILE_TABLE_OPTIONS)
    _run_live(replay, spark, lambda s, then: sink.attach(daily_totals_workflow(s, delay), f"{base}/checkpoint", then=then), state_tasks=1)
    return sink.read(spark, DAILY_TOTAL)


def payments_volume_corrections_job(spark: SparkSession, tables_dir: str, span: str = "6 hours",
                                    delay: str = "0 seconds") -> DataFrame:
    """Corrected totals for every customer window that the payment-volume job published short,
    or not at all, because it dropped late payments. They are also published as messages, in
    the job's own form."""
    published = payments_volume_stream_job_output(spark, tables_dir, span, delay)
    payments = materialize(jd.decode_payments(tables.payment_feed(spark, tables_dir), keep=["record_ts"]))
    corrected = materialize(corrected_windows(payments, published, span, delay=delay))
    StoredTopic(spark, fresh_dir(spark, "corrections-topic")).publish(je.encode_payment_windows(corrected))
    return corrected
