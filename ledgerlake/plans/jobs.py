"""The jobs, wired to their topics and sinks.

* **payments-volume**: reads the payments topic from its latest offsets with a
  consumer group, decodes every message strictly (a bad message fails the job;
  with ``quarantine`` it is set aside instead), takes event time from
  ``settledAt`` under a zero-delay watermark, totals settled payments per
  customer and 10-minute window, and publishes each window once, when it
  closes, to the output topic (key and value are the window's JSON text).
* **daily-totals**: reads the transactions topic from its earliest offsets,
  decodes leniently (undecodable values are skipped), totals absolute amounts
  and counts amounts per UTC day of ``createdAt`` under a zero-delay
  watermark, and appends each closed day to a JSON-lines folder table through
  Spark's file sink, whose commit log keeps a restart from adding a day twice.
* **payment-status**: keeps a table of every payment's current state, brought up to
  date with each batch of messages from the payments topic.
* **live-sql**: keeps a table with the result of a SQL text over the transactions
  topic, read from its earliest offsets as the table ``transactions``.
* **publish-transactions**: sends a table of typed transactions to the transactions
  topic, each customer's in order of creation, and ends.

The others run on and resume from their checkpoint after a stop. Run from the command line::

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.0 \\
        --py-files ledgerlake.zip ledgerlake/plans/jobs.py payments-volume \\
        --servers host:9093 --checkpoint s3://bucket/checkpoints/payments-volume
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import json_decode as jd
from ledgerlake.functions.json_encode import encode_transactions
from ledgerlake.plans.live_sql import keep_result
from ledgerlake.plans.workflows import daily_totals_workflow, payment_volume_workflow
from ledgerlake.session import build_session
from ledgerlake.sources import kafka
from ledgerlake.sources.files import FILE_TABLE_OPTIONS
from ledgerlake.streaming import incremental as inc

PAYMENTS_TOPIC = "payments"
PAYMENT_VOLUME_TOPIC = "payments-volume"
PAYMENTS_GROUP = "payments-volume-job"
TRANSACTIONS_TOPIC = "transactions"
TRANSACTIONS_GROUP = "daily-totals-job"
STATUS_GROUP = "payment-status-job"
SQL_GROUP = "live-sql-job"


def start_payments_volume(spark: SparkSession, servers: str, checkpoint: str,
                          tls: kafka.PemTls | None = None, quarantine: str | None = None,
                          input_topic: str = PAYMENTS_TOPIC, output_topic: str = PAYMENT_VOLUME_TOPIC,
                          window: str = "10 minutes", delay: str = "0 seconds",
                          max_offsets_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the payment-volume job; returns its running queries."""
    stream = kafka.read_topic(spark, servers, input_topic, starting_offsets="latest",
                              group_id=PAYMENTS_GROUP, tls=tls,
                              max_offsets_per_trigger=max_offsets_per_trigger)
    queries = []
    if quarantine:
        # A group of its own: queries that share one may each get only a part of the topic.
        copy = kafka.read_topic(spark, servers, input_topic, starting_offsets="latest",
                                group_id=f"{PAYMENTS_GROUP}-quarantine", tls=tls,
                                max_offsets_per_trigger=max_offsets_per_trigger)
        bad = jd.payment_violations(copy, keep=copy.columns)
        queries.append(bad.writeStream.format("parquet").option("path", quarantine)
                       .option("checkpointLocation", f"{checkpoint}/quarantine").start())
    records = payment_volume_workflow(stream, window=window, delay=delay,
                                      on_violation="skip" if quarantine else "fail")
    writer = kafka.write_topic(records, servers, output_topic, f"{checkpoint}/output", tls=tls)
    queries.append(writer.start())
    return queries


def start_daily_totals(spark: SparkSession, servers: str, checkpoint: str, table_path: str,
                       tls: kafka.PemTls | None = None, input_topic: str = TRANSACTIONS_TOPIC,
                       delay: str = "0 seconds", max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Start the daily-totals job; returns its running query."""
    stream = kafka.read_topic(spark, servers, input_topic, starting_offsets="earliest",
                              group_id=TRANSACTIONS_GROUP, tls=tls,
                              max_offsets_per_trigger=max_offsets_per_trigger)
    totals = daily_totals_workflow(stream, delay=delay)
    return (totals.writeStream.format("json").options(**FILE_TABLE_OPTIONS)
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .outputMode("append").start())


def start_payment_status(spark: SparkSession, servers: str, checkpoint: str, table_path: str,
                         tls: kafka.PemTls | None = None, input_topic: str = PAYMENTS_TOPIC, buckets: int = 8,
                         max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the payment states under ``table_path``; returns the running query."""
    stream = kafka.read_topic(spark, servers, input_topic, starting_offsets="earliest", group_id=STATUS_GROUP, tls=tls,
                              max_offsets_per_trigger=max_offsets_per_trigger)
    table = inc.payment_status_table(spark, table_path, buckets)
    return table.attach(inc.payment_states(stream), checkpoint, "append").start()


def start_live_sql(spark: SparkSession, servers: str, checkpoint: str, table_path: str, text: str,
                   tls: kafka.PemTls | None = None, input_topic: str = TRANSACTIONS_TOPIC, delay: str = "0 seconds",
                   max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the result of a SQL text under ``table_path``; returns the running query."""
    stream = kafka.read_topic(spark, servers, input_topic, starting_offsets="earliest", group_id=SQL_GROUP, tls=tls,
                              max_offsets_per_trigger=max_offsets_per_trigger)
    return keep_result(stream, text, table_path, checkpoint, delay)[1].start()


def publish_transactions(spark: SparkSession, servers: str, table_path: str, tls: kafka.PemTls | None = None,
                         topic: str = TRANSACTIONS_TOPIC) -> None:
    """Send every row of a Parquet table of transactions to the topic, keyed by customer."""
    records = encode_transactions(spark.read.parquet(table_path), keep=["createdAt"])
    kafka.publish(records, servers, topic, tls=tls, order="createdAt")


def _tls_from_env() -> kafka.PemTls | None:
    """PEM material from the environment variables LEDGERLAKE_TLS_KEY,
    LEDGERLAKE_TLS_CHAIN and LEDGERLAKE_TLS_CA, when set."""
    names = ("LEDGERLAKE_TLS_KEY", "LEDGERLAKE_TLS_CHAIN", "LEDGERLAKE_TLS_CA")
    values = [os.environ.get(n, "") for n in names]
    if not any(values):
        return None
    return kafka.PemTls(*values)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["payments-volume", "daily-totals", "payment-status", "live-sql", "publish-transactions"])
    parser.add_argument("--servers", required=True, help="bootstrap servers")
    parser.add_argument("--checkpoint", help="checkpoint folder on shared storage (all but publish-transactions)")
    parser.add_argument("--table", help="folder of the job's table: its result, or the transactions to publish")
    parser.add_argument("--sql", help="the live-sql job's text")
    parser.add_argument("--quarantine", help="folder for messages that break strict decoding")
    parser.add_argument("--delay", default="0 seconds", help="how far event time may run behind, e.g. between partitions")
    parser.add_argument("--window", default="10 minutes", help="length of the payment windows")
    parser.add_argument("--input-topic", help="topic to read (or publish to) instead of the job's own")
    parser.add_argument("--max-offsets-per-trigger", type=int)
    args = parser.parse_args(argv)
    if args.job != "payments-volume" and not args.table:
        parser.error(f"{args.job} needs --table")
    if args.job != "publish-transactions" and not args.checkpoint:
        parser.error(f"{args.job} needs --checkpoint")
    if args.job == "live-sql" and not args.sql:
        parser.error("live-sql needs --sql")
    tls = _tls_from_env()
    spark = build_session(app_name=f"ledgerlake-{args.job}")
    own_topic = PAYMENTS_TOPIC if args.job in ("payments-volume", "payment-status") else TRANSACTIONS_TOPIC
    topic = args.input_topic or own_topic
    if args.job == "publish-transactions":
        publish_transactions(spark, args.servers, args.table, tls=tls, topic=topic)
        return
    common = {"tls": tls, "input_topic": topic, "max_offsets_per_trigger": args.max_offsets_per_trigger}
    if args.job == "payments-volume":
        start_payments_volume(spark, args.servers, args.checkpoint, quarantine=args.quarantine, window=args.window,
                              delay=args.delay, **common)
    elif args.job == "daily-totals":
        start_daily_totals(spark, args.servers, args.checkpoint, args.table, delay=args.delay, **common)
    elif args.job == "payment-status":
        start_payment_status(spark, args.servers, args.checkpoint, args.table, **common)
    else:
        start_live_sql(spark, args.servers, args.checkpoint, args.table, args.sql, delay=args.delay, **common)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
