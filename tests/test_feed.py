"""Tests for the sales producer and the topics it publishes to."""

import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    FileStreamSource,
    at,
    copy_uncommitted_checkpoint,
    make_envelope,
    collect_sorted_rows,
    make_sale_json,
    till_records,
    write_tables,
)
from tillflow.functions.wire import SALE_COLUMNS, decode_sales
from tillflow.jobs import feed
from tillflow.jobs.transport import find_offset_gaps
from tillflow.plans.feed.queries import live_broker_totals
from tillflow.sources.tables import RECORD_DRAFTS, SHOP_MESSAGES
from tillflow.sources.topics import FolderTopic, KafkaTopic, open_topic
from tillflow.streaming.feed import check_delivery, publish_drafts
from tillflow.streaming.run import StreamRun


def test_drafts_are_published_or_quarantined_exactly_once_after_crash(spark, tmp_path):
    drafts = FileStreamSource(spark, tmp_path / "drafts", RECORD_DRAFTS)
    topic = FolderTopic(f"{tmp_path}/topic")
    data_dir = write_tables(
        tmp_path / "data",
        shop_weights=[(1, 0.5, None), (2, 0.5, None)],
        shop_product_weights=[(1, 1, 0.3), (1, 2, 0.7), (2, 1, 0.8), (2, 4, 0.2)],
        amount_weights=[(1, 0.6), (2, 0.4)],
        product_prices=[(1, 3.49), (2, 8.0), (4, 12.0)],
    )

    def publish(checkpoint):
        with StreamRun(checkpoint) as run:
            config = feed.FeedTables.read(spark, data_dir)
            return publish_drafts(
                run, drafts.stream(), config, topic, f"{tmp_path}/quarantine"
            )

    drafts.add(
        [(1, at("09:00"), True, 0.5, 0.3, 0.8), (2, at("09:00"), None, 0.1, 1.5, 0.1)]
    )
    publish(f"{tmp_path}/progress")
    drafts.add([(3, at("09:01"), False, 0.51, 0.9, 0.0)])
    quarantine = publish(copy_uncommitted_checkpoint(tmp_path / "progress"))

    messages = topic.read(spark)
    assert collect_sorted_rows(
        decode_sales(messages), "source_id", "msg_key", *SALE_COLUMNS
    ) == [
        (1, None, at("08:55"), 1, 1, 2, 6.98),
        (3, None, at("09:01"), 2, 4, 1, 12.0),
    ]
    assert len(set(collect_sorted_rows(messages, "partition_id", "msg_offset"))) == 2
    assert collect_sorted_rows(quarantine.read(), "draft_id", "problem") == [
        (2, "no_product")
    ]


def test_partition_offsets_are_contiguous_across_sends(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    columns = (
        "id AS source_id",
        "timestamp_ntz'2024-10-21' AS sent_at",
        "'{}' AS msg_value",
    )
    for label, n_partitions in enumerate([2, 1, 3]):
        topic.send(
            spark.range(6, numPartitions=n_partitions).selectExpr(*columns), str(label)
        )
    expected = [
        (partition, offset)
        for partition, n in enumerate([11, 5, 2])
        for offset in range(n)
    ]
    assert (
        collect_sorted_rows(topic.read(spark), "partition_id", "msg_offset") == expected
    )
    assert find_offset_gaps(topic.read(spark)).isEmpty()


def test_live_broker_totals_prints_each_stored_batch(spark, tmp_path, capsys):
    messages = [
        make_envelope(shop, make_sale_json(at("09:00"), shop, 2.5), at("09:00"))
        for shop in range(120)
    ]
    totals = live_broker_totals(spark, write_tables(tmp_path, shop_messages=messages))
    stdout = capsys.readouterr().out
    assert (
        "Batch 0: 120 rows" in stdout
        and "|2024-10-21 09:00:00|2024-10-21 09:01:00|" in stdout
    )
    assert totals.count() == 120


def test_lost_message_fails_delivery_check(spark):
    with pytest.raises(RuntimeError, match="3 messages were published, but 2"):
        check_delivery(spark.range(3), spark.range(2).selectExpr("1 AS n_sales"))


def mock_kafka_connector(
    monkeypatch, builder_cls, terminal_method, return_value=None
) -> dict:
    """Patch a reader or writer class to capture its settings instead of connecting to Kafka."""
    captured = {}

    def capture(**settings):
        return lambda self: captured.update(settings) or self

    monkeypatch.setattr(
        builder_cls, "format", lambda self, name: capture(format=name)(self)
    )
    monkeypatch.setattr(
        builder_cls, "options", lambda self, **options: capture(**options)(self)
    )
    monkeypatch.setattr(
        builder_cls,
        terminal_method,
        lambda self, **_: captured.update(builder=self) or return_value,
    )
    return captured


def test_kafka_subscription_returns_standard_envelope_schema(spark, monkeypatch):
    records = spark.sql(
        "SELECT CAST(NULL AS binary) AS key, X'7B7D' AS value, 'sales' AS topic, 3 AS partition,"
        " 7L AS offset, timestamp'2024-10-21 09:00:00Z' AS timestamp, 1 AS timestampType"
    )
    captured = mock_kafka_connector(monkeypatch, DataStreamReader, "load", records)
    envelopes = open_topic("kafka://one:9092,two:9092", "sales").subscribe(
        spark, "unused"
    )
    assert collect_sorted_rows(SHOP_MESSAGES.check(envelopes)) == [
        (7, "sales", 3, None, b"{}", at("09:00"), 1)
    ]
    assert (captured["format"], captured["kafka.bootstrap.servers"]) == (
        "kafka",
        "one:9092,two:9092",
    )
    assert (captured["subscribe"], captured["startingOffsets"]) == ("sales", "latest")


def test_kafka_messages_are_sent_with_null_key(spark, monkeypatch):
    captured = mock_kafka_connector(monkeypatch, DataFrameWriter, "save")
    sales = till_records(spark, [(at("09:00"), at("09:00"), 1, 2, 3, 4.0)])
    KafkaTopic("one:9092").send(
        feed.build_outgoing_messages(sales, "record_id", "received_at"), "first"
    )
    [(topic, key, value)] = collect_sorted_rows(
        captured["builder"]._df, "topic", "key", "value"
    )
    assert (captured["format"], captured["kafka.bootstrap.servers"]) == (
        "kafka",
        "one:9092",
    )
    assert (topic, key, json.loads(value)["totalCost"]) == ("shops_records", None, 4.0)
