"""Topic connector options, checked without a broker."""

from __future__ import annotations

import pytest

from ledgerlake.sources import kafka

# Made-up PEM placeholders for the tests, not real key material.
TLS = kafka.PemTls("-----KEY-----", "-----CHAIN-----", "-----CA-----")


def test_source_options_latest_with_group_and_tls():
    options = kafka.source_options("broker:9093", "payments", "latest", group_id="payments-volume", tls=TLS)
    assert options["subscribe"] == "payments" and options["startingOffsets"] == "latest"
    assert options["kafka.group.id"] == "payments-volume"
    assert options["kafka.security.protocol"] == "SSL"
    assert options["kafka.ssl.keystore.type"] == options["kafka.ssl.truststore.type"] == "PEM"
    assert options["kafka.ssl.keystore.key"] == "-----KEY-----"


def test_source_options_earliest_without_tls():
    options = kafka.source_options("broker:9092", "transactions", "earliest")
    assert options["startingOffsets"] == "earliest"
    assert not any(k.startswith("kafka.ssl") for k in options)


def test_incomplete_tls_is_refused_and_not_printed():
    with pytest.raises(ValueError):
        kafka.PemTls("key", "", "ca")
    assert "KEY" not in repr(TLS)


def test_messages_layout(spark):
    raw = spark.createDataFrame(
        [(b"k", b'{"a":1}', "t", 3, 42, None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    out = kafka.messages(raw)
    assert out.columns == ["partition", "offset", "record_ts", "key", "value"]
    assert out.first().value == '{"a":1}'


def test_jobs_are_wired_to_the_kafka_connector(spark, tmp_path):
    from ledgerlake.plans import jobs
    # Without the connector on the classpath the reader names the missing source.
    with pytest.raises(Exception, match="(?i)kafka"):
        jobs.start_payments_volume(spark, "broker:9092", str(tmp_path / "ck"))
    with pytest.raises(Exception, match="(?i)kafka"):
        jobs.start_daily_totals(spark, "broker:9092", str(tmp_path / "ck2"), str(tmp_path / "table"))


def test_daily_totals_job_needs_a_table_folder():
    from ledgerlake.plans import jobs
    with pytest.raises(SystemExit):
        jobs.main(["daily-totals", "--servers", "broker:9092", "--checkpoint", "/nowhere"])
