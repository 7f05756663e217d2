"""Reading and writing broker topics with Spark's Kafka connector.

The connector (``spark-sql-kafka``) must be on the classpath of the cluster.
Message values are text; :func:`messages` turns the connector's columns into
the layout every decoder here expects: ``partition``, ``offset``,
``record_ts`` (the broker timestamp), ``key`` and ``value`` as strings.

Mutual TLS with PEM material is optional. When any of the three PEM values is
given, all three are required; they are passed to the client and never logged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class PemTls:
    """Client key, client certificate chain and trusted certificates, as PEM text."""

    private_key: str
    certificate_chain: str
    trusted_certificates: str

    def __post_init__(self):
        if not (self.private_key and self.certificate_chain and self.trusted_certificates):
            raise ValueError("PEM TLS needs a private key, a certificate chain and trusted certificates")

    def options(self) -> dict[str, str]:
        return {
            "kafka.security.protocol": "SSL",
            "kafka.ssl.keystore.type": "PEM",
            "kafka.ssl.truststore.type": "PEM",
            "kafka.ssl.keystore.key": self.private_key,
            "kafka.ssl.keystore.certificate.chain": self.certificate_chain,
            "kafka.ssl.truststore.certificates": self.trusted_certificates,
        }

    def __repr__(self) -> str:
        return "PemTls(<redacted>)"


def source_options(servers: str, topic: str, starting_offsets: str = "latest",
                   group_id: str | None = None, tls: PemTls | None = None,
                   max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a topic source: ``latest`` or ``earliest`` start, optional
    consumer group and TLS, and an optional bound on records per micro-batch."""
    if starting_offsets not in ("latest", "earliest"):
        raise ValueError("starting_offsets must be 'latest' or 'earliest'")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if tls is not None:
        options.update(tls.options())
    return options


def sink_options(servers: str, topic: str, tls: PemTls | None = None) -> dict[str, str]:
    """Options of a topic sink (at-least-once delivery)."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    if tls is not None:
        options.update(tls.options())
    return options


def messages(raw: DataFrame) -> DataFrame:
    """The connector's rows as partition, offset, record_ts, key and value text."""
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """A topic as a stream of messages (see :func:`source_options`)."""
    raw = spark.readStream.format("kafka").options(**source_options(servers, topic, **kwargs)).load()
    return messages(raw)


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str,
                tls: PemTls | None = None, output_mode: str = "append") -> DataStreamWriter:
    """A writer publishing ``key`` and ``value`` columns to ``topic``."""
    return (records.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .writeStream.format("kafka").outputMode(output_mode)
            .options(**sink_options(servers, topic, tls))
            .option("checkpointLocation", checkpoint))


def publish(records: DataFrame, servers: str, topic: str, tls: PemTls | None = None, order: str | None = None) -> None:
    """Publish a batch of ``key``/``value`` rows to ``topic``; those of one key by the ``order`` column, if given."""
    if order:  # a topic keeps the order in which one task sends
        records = records.repartition("key").sortWithinPartitions("key", order)
    (records.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").options(**sink_options(servers, topic, tls)).save())
