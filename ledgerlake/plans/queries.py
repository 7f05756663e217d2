"""Named batch queries over a folder of tables.

Every function takes a session and the folder holding the Parquet tables
(``payment_log``, ``txn_log``, ``payment_feed``, ``txn_feed``) and returns a
DataFrame; none of them collects anything. Queries that must leave files
behind (file tables, quarantine tables) write them under the session's
checkpoint folder and return a DataFrame read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import json_decode as jd
from ledgerlake.operators import aggregates as agg
from ledgerlake.operators import settlement
from ledgerlake.operators.lateness import delay_losses, late_rows_report, late_transactions_report
from ledgerlake.operators.lifecycle import expand_lifecycle
from ledgerlake.operators.reconciliation import reconciled_days
from ledgerlake.operators.relational import scan_transactions, settled
from ledgerlake.operators.topic_fields import fields_seen
from ledgerlake.operators.trailing import trailing_totals
from ledgerlake.operators.trailing import trailing_week_totals as trailing_week
from ledgerlake.session import fresh_dir, materialize
from ledgerlake.sources import files, tables
from ledgerlake.sources.stored_topic import StoredTopic

TRANSACTIONS_VIEW = "transactions"


# --- typed transaction table ------------------------------------------------

def transactions_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction row with all its columns (``SELECT *``)."""
    return scan_transactions(tables.transaction_log(spark, tables_dir))


def settled_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows whose status is exactly ``Settled``."""
    return settled(tables.transaction_log(spark, tables_dir))


def customer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows per customer, all statuses."""
    return agg.customer_row_counts(tables.transaction_log(spark, tables_dir))


def customer_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null transaction ids per customer, not made distinct."""
    return agg.customer_id_counts(tables.transaction_log(spark, tables_dir))


def trailing_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per settled transaction, the customer's trailing seven-day count and absolute sum."""
    return trailing_week(settled(tables.transaction_log(spark, tables_dir)))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute-amount total and amount count per UTC day of creation, all rows."""
    return agg.daily_totals(tables.transaction_log(spark, tables_dir))


def settled_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals over settled rows only, so each transaction counts once."""
    return agg.daily_totals(settled(tables.transaction_log(spark, tables_dir)))


def daily_totals_in_zone(spark: SparkSession, tables_dir: str, zone: str = "Asia/Tokyo") -> DataFrame:
    """Daily totals with days cut at local midnight of ``zone``."""
    return agg.daily_totals(tables.transaction_log(spark, tables_dir), zone=zone)


def lifecycle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``Pending`` and ``Settled`` rows of every settled transaction."""
    return expand_lifecycle(tables.transaction_log(spark, tables_dir))


def daily_totals_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals appended to a JSON-lines file table, returned as its lines."""
    totals = agg.daily_totals(tables.transaction_log(spark, tables_dir))
    path = fresh_dir(spark, "daily-totals")
    files.append_json_table(totals, path)
    return files.read_json_lines(spark, path)


# --- typed payment table ----------------------------------------------------

def payments_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled volume per customer per 10-minute window."""
    return agg.windowed_volume(settled(tables.payment_log(spark, tables_dir)))


def customer_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled volume per customer per UTC day."""
    return agg.windowed_volume(settled(tables.payment_log(spark, tables_dir)), size="1 day")


def payment_trailing_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per settled payment, the customer's count and signed total of settled
    payments over the seven days of ``settledAt`` up to and including it."""
    kept = settled(tables.payment_log(spark, tables_dir)).select("paymentId", "customerId", "settledAt", "amount")
    totals = trailing_totals(kept, time_col="settledAt", absolute=False,
                             count_name="one_week_count", amount_name="one_week_amount")
    return totals.select("paymentId", "customerId", "settledAt", "amount", "one_week_count", "one_week_amount")


# --- transaction topic ------------------------------------------------------

def decoded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions topic decoded leniently, with partition and offset."""
    return jd.decode_transactions(tables.transaction_feed(spark, tables_dir))


def settled_transactions_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded transaction messages whose status is exactly ``Settled``."""
    return settled(decoded_transactions(spark, tables_dir))


def customer_row_counts_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded transaction messages per customer, all statuses."""
    return agg.customer_row_counts(decoded_transactions(spark, tables_dir))


def customer_id_counts_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded transaction messages with an id, per customer."""
    return agg.customer_id_counts(decoded_transactions(spark, tables_dir))


def trailing_week_totals_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day totals per settled transaction message. The decoded
    settled messages are materialised once, since the operator reads them twice."""
    return trailing_week(materialize(settled(decoded_transactions(spark, tables_dir))))


def transaction_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction messages lenient decoding skips or partly loses, with the reason."""
    return jd.transaction_rejects(tables.transaction_feed(spark, tables_dir))


# --- payment topic ----------------------------------------------------------

def decoded_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments topic decoded leniently, with partition, offset and arrival time."""
    return jd.decode_payments(tables.payment_feed(spark, tables_dir),
                              keep=["partition", "offset", "record_ts"])


def payment_decode_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages decoded leniently."""
    return decoded_payments(spark, tables_dir).drop("record_ts")


def payment_decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages decoded strictly; evaluating it fails on a bad message."""
    return jd.decode_payments_strict(tables.payment_feed(spark, tables_dir))


def payment_strict_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that would stop the payment-volume job, kept unchanged in a
    quarantine table; returns their positions read back from it."""
    violations = jd.payment_violations(tables.payment_feed(spark, tables_dir),
                                       keep=["partition", "offset", "record_ts", "key"])
    path = fresh_dir(spark, "payment-quarantine")
    violations.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("partition", "offset")


def payment_violations_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the payments topic that break strict decoding, counted per
    reason (the first broken rule of each message)."""
    violations = jd.payment_violations(tables.payment_feed(spark, tables_dir))
    return violations.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def payments_volume_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled 10-minute volume straight from the topic, decoded leniently."""
    return agg.windowed_volume(settled(decoded_payments(spark, tables_dir)))


def payments_volume_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled 10-minute volume timed by broker arrival instead of ``settledAt``."""
    return agg.windowed_volume(settled(decoded_payments(spark, tables_dir)), time_col="record_ts")


def payments_volume_time_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled 10-minute volume timed by ``settledAt``, or by arrival when it is unreadable."""
    decoded = decoded_payments(spark, tables_dir)
    timed = decoded.withColumn("_event_time", F.coalesce(F.col("settledAt"), F.col("record_ts")))
    return agg.windowed_volume(settled(timed), time_col="_event_time")


def late_transaction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction messages a zero-delay watermark on ``createdAt`` drops from the
    daily totals, per UTC day, replaying the topic in arrival order."""
    decoded = jd.decode_transactions(tables.transaction_feed(spark, tables_dir),
                                     keep=["partition", "offset", "record_ts"])
    return late_transactions_report(decoded)


def late_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled payments a zero-delay watermark drops as late, per customer and window."""
    return late_rows_report(decoded_payments(spark, tables_dir))


def watermark_delay_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the payment-volume job would lose as late, for delays from none to a week."""
    return delay_losses(decoded_payments(spark, tables_dir), [0, 60, 600, 3_600, 21_600, 86_400, 604_800])


def payments_reconciliation_job(spark: SparkSession, tables_dir: str, span: str = "6 hours", delay: str = "0 seconds") -> DataFrame:
    """Per customer and day, what the continuous payment-volume job published and what was really
    settled, with the late, still open and repeated payments between the two."""
    return reconciled_days(materialize(decoded_payments(spark, tables_dir)), span, delay=delay)


def topic_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that producers send on the two topics, its JSON types and when each was seen."""
    topics = {"payments": tables.payment_feed, "transactions": tables.transaction_feed}
    payments, transactions = (read(spark, tables_dir).select(F.lit(topic).alias("topic"), "record_ts", "value") for topic, read in topics.items())
    return fields_seen(payments.union(transactions))


def settlement_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th percentile and longest time to settle, per UTC day of creation."""
    return settlement.settlement_times(tables.transaction_log(spark, tables_dir))


# --- expected results in SQL ----------------------------------------------------------
# Independent statements of what the typed-table queries return, written for
# DuckDB over the same Parquet tables registered as views under their names.
# Window bounds are computed from epoch microseconds so that they do not depend
# on the session time zone. The tests compare each query with its statement.

SETTLED_VOLUME_10_MINUTES_SQL = """
SELECT customerId,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS totalAmount,
       COUNT(*) AS "count",
       to_timestamp(w * 600) AS windowStart,
       to_timestamp((w + 1) * 600) AS windowEnd
FROM (SELECT customerId, amount, CAST(floor(epoch_us(settledAt) / 600000000) AS BIGINT) AS w
      FROM payment_log WHERE status = 'Settled' AND settledAt IS NOT NULL) AS kept
GROUP BY customerId, w
"""

SETTLED_VOLUME_PER_DAY_SQL = """
SELECT customerId,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS totalAmount,
       COUNT(*) AS "count",
       to_timestamp(d * 86400) AS windowStart,
       to_timestamp((d + 1) * 86400) AS windowEnd
FROM (SELECT customerId, amount, CAST(floor(epoch_us(settledAt) / 86400000000) AS BIGINT) AS d
      FROM payment_log WHERE status = 'Settled' AND settledAt IS NOT NULL) AS kept
GROUP BY customerId, d
"""

DAILY_TOTALS_SQL = """
SELECT make_timestamp(d * 86400000000) AS window_start,
       make_timestamp((d + 1) * 86400000000) AS window_end,
       CAST(SUM(ABS(amount)) AS DECIMAL(38,2)) AS total_amount,
       COUNT(amount) AS total_count
FROM (SELECT amount, CAST(floor(epoch_us(createdAt) / 86400000000) AS BIGINT) AS d
      FROM txn_log WHERE createdAt IS NOT NULL) AS kept
GROUP BY d
"""

SETTLED_DAILY_TOTALS_SQL = """
SELECT make_timestamp(d * 86400000000) AS window_start,
       make_timestamp((d + 1) * 86400000000) AS window_end,
       CAST(SUM(ABS(amount)) AS DECIMAL(38,2)) AS total_amount,
       COUNT(amount) AS total_count
FROM (SELECT amount, CAST(floor(epoch_us(createdAt) / 86400000000) AS BIGINT) AS d
      FROM txn_log WHERE createdAt IS NOT NULL AND status = 'Settled') AS kept
GROUP BY d
"""

DAILY_TOTALS_TOKYO_SQL = """
SELECT day AS window_start,
       day + INTERVAL 1 DAY AS window_end,
       CAST(SUM(ABS(amount)) AS DECIMAL(38,2)) AS total_amount,
       COUNT(amount) AS total_count
FROM (SELECT amount, date_trunc('day', timezone('Asia/Tokyo', createdAt)) AS day
      FROM txn_log WHERE createdAt IS NOT NULL) AS kept
GROUP BY day
"""

ALL_TRANSACTIONS_SQL = """
SELECT id, status, createdAt, settledAt, customerId, currency, amount FROM txn_log
"""

SETTLED_TRANSACTIONS_SQL = """
SELECT id, status, createdAt, settledAt, customerId, currency, amount FROM txn_log
WHERE status = 'Settled'
"""

ROWS_PER_CUSTOMER_SQL = """
SELECT customerId, COUNT(*) AS totalCount FROM txn_log GROUP BY customerId
"""

IDS_PER_CUSTOMER_SQL = """
SELECT customerId, COUNT(id) AS totalCount FROM txn_log GROUP BY customerId
"""

TRAILING_WEEK_SQL = """
SELECT id, customerId, createdAt, ABS(amount) AS abs_amount,
       COUNT(amount) OVER w AS one_week_total_count,
       CAST(SUM(ABS(amount)) OVER w AS DECIMAL(38,2)) AS one_week_total_amount
FROM txn_log
WHERE status = 'Settled'
WINDOW w AS (PARTITION BY customerId ORDER BY epoch_us(createdAt)
             RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW)
"""

PAYMENT_TRAILING_WEEK_SQL = """
SELECT paymentId, customerId, settledAt, amount,
       COUNT(amount) OVER w AS one_week_count,
       CAST(SUM(amount) OVER w AS DECIMAL(38,2)) AS one_week_amount
FROM payment_log
WHERE status = 'Settled'
WINDOW w AS (PARTITION BY customerId ORDER BY epoch_us(settledAt)
             RANGE BETWEEN 604800000000 PRECEDING AND CURRENT ROW)
"""

LIFECYCLE_ROWS_SQL = """
SELECT id, 'Pending' AS status, createdAt, CAST(NULL AS TIMESTAMPTZ) AS settledAt,
       customerId, currency, amount
FROM txn_log WHERE status = 'Settled'
UNION ALL
SELECT id, status, createdAt, settledAt, customerId, currency, amount
FROM txn_log WHERE status = 'Settled'
"""

SETTLEMENT_TIMES_SQL = """
SELECT make_timestamp(d * 86400000000) AS window_start,
       make_timestamp((d + 1) * 86400000000) AS window_end,
       CAST(MAX(total) AS BIGINT) AS settled_count,
       MIN(ms) FILTER (WHERE place * 100 >= total * 50) AS median_ms,
       MIN(ms) FILTER (WHERE place * 100 >= total * 95) AS p95_ms,
       MAX(ms) AS max_ms
FROM (SELECT d, ms, ROW_NUMBER() OVER (PARTITION BY d ORDER BY ms) AS place, COUNT(*) OVER (PARTITION BY d) AS total
      FROM (SELECT CAST(floor(epoch_us(createdAt) / 86400000000) AS BIGINT) AS d,
                   CAST(floor(epoch_us(settledAt) / 1000) - floor(epoch_us(createdAt) / 1000) AS BIGINT) AS ms
            FROM txn_log WHERE status = 'Settled' AND createdAt IS NOT NULL AND settledAt IS NOT NULL) AS timed) AS placed
GROUP BY d
"""

#: Query name -> the SQL stating its result.
EXPECTED_SQL = {
    "payments_volume": SETTLED_VOLUME_10_MINUTES_SQL,
    "customer_daily_volume": SETTLED_VOLUME_PER_DAY_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "settled_daily_totals": SETTLED_DAILY_TOTALS_SQL,
    "daily_totals_in_zone": DAILY_TOTALS_TOKYO_SQL,
    "transactions_scan": ALL_TRANSACTIONS_SQL,
    "settled_transactions": SETTLED_TRANSACTIONS_SQL,
    "customer_row_counts": ROWS_PER_CUSTOMER_SQL,
    "customer_id_counts": IDS_PER_CUSTOMER_SQL,
    "trailing_week_totals": TRAILING_WEEK_SQL,
    "lifecycle_rows": LIFECYCLE_ROWS_SQL,
    "settlement_times": SETTLEMENT_TIMES_SQL,
    "payment_trailing_week_totals": PAYMENT_TRAILING_WEEK_SQL,
}
