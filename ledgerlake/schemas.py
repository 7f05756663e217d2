"""Record layouts.

Payments and transactions are flat records with declared schemas; nothing is
inferred. Amounts are exact decimals, times are instants (``timestamp``), and
the file table of daily totals carries UTC wall-clock times
(``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENT_AMOUNT = T.DecimalType(18, 2)
TRANSACTION_AMOUNT = T.DecimalType(10, 2)
TOTAL_AMOUNT = T.DecimalType(38, 2)

#: One payment status change, as decoded from a payment message.
PAYMENT = T.StructType([
    T.StructField("paymentId", T.StringType()),
    T.StructField("amount", PAYMENT_AMOUNT),
    T.StructField("customerId", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("settledAt", T.TimestampType()),
])

#: Settled volume of one customer in one event-time window.
PAYMENT_WINDOW = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("totalAmount", TOTAL_AMOUNT),
    T.StructField("count", T.LongType()),
    T.StructField("windowStart", T.TimestampType()),
    T.StructField("windowEnd", T.TimestampType()),
])

#: One transaction status row, as the declared transactions table presents it.
TRANSACTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("settledAt", T.TimestampType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", TRANSACTION_AMOUNT),
])

#: Field order of a transaction message as the producer writes it.
TRANSACTION_MESSAGE_FIELDS = ["id", "customerId", "amount", "currency", "status",
                              "createdAt", "settledAt"]

#: Totals of one day (or other tumbling window) of transactions.
DAILY_TOTAL = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("total_amount", TOTAL_AMOUNT),
    T.StructField("total_count", T.LongType()),
])

#: A message as a broker reader hands it over, with the value as text.
TOPIC_MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

#: Count per customer, as the running-count queries produce it.
CUSTOMER_COUNT = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("totalCount", T.LongType()),
])

#: One settled transaction with its trailing-week totals.
TRAILING_TOTAL = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("abs_amount", TRANSACTION_AMOUNT),
    T.StructField("one_week_total_count", T.LongType()),
    T.StructField("one_week_total_amount", TOTAL_AMOUNT),
])

PAYMENT_COLUMNS = [f.name for f in PAYMENT.fields]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]
PAYMENT_WINDOW_COLUMNS = [f.name for f in PAYMENT_WINDOW.fields]
DAILY_TOTAL_COLUMNS = [f.name for f in DAILY_TOTAL.fields]
