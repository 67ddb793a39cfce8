"""Producer-side queries, per stage and end to end. A scratch folder stands in for the broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.columns import expand_struct_once
from tillflow.functions.json_text import parse_strict_json
from tillflow.functions.money import cast_decimals_to_double
from tillflow.functions.wire import TIMESTAMP_FIELD, message_text
from tillflow.jobs import feed
from tillflow.plans.inputs import new_run, output_path, sales_topic
from tillflow.scratch import create_scratch_folder
from tillflow.sources import tables
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.feed import check_delivery, publish_drafts, relay_messages
from tillflow.streaming.totals import consume_topic

# Producer-side message schema: the timestamp is a string, and ids may be wider than 32 bits.
_WIRE_SCHEMA = f"{TIMESTAMP_FIELD} string, shopId long, productId long, amount long, totalCost double"


def expand_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each tick into its record slots, backdating late slots and formatting timestamps."""
    return feed.expand_ticks(tables.FEED_TICKS.read(spark, data_dir))


def weighted_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each draft a shop and item count by weighted sampling from its stored draws."""
    config = feed.FeedTables.read(spark, data_dir)
    drafts = feed.assign_shop(tables.RECORD_DRAFTS.read(spark, data_dir), config.shops)
    return feed.assign_amount(drafts, config.amounts).select(
        "draft_id", "shop_id", "amount"
    )


def weighted_assign_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each draft a product using its shop's weights, or report why none was assigned."""
    config = feed.FeedTables.read(spark, data_dir)
    drafts = tables.RECORD_DRAFTS.read(spark, data_dir)
    return feed.explain_product_choice(drafts, config.shops, config.products)


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize and publish the stored till records to replay history into a topic."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    sales = tables.TILL_RECORDS.read(spark, data_dir)
    topic.send(
        feed.build_outgoing_messages(sales, "record_id", "received_at"), "history"
    )
    return topic.read(spark).select(
        F.col("source_id").alias("record_id"),
        "topic",
        message_text().alias("msg_value"),
    )


def _publish_drafts_to_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    drafts = tables.RECORD_DRAFTS.stream(spark, data_dir)
    config = feed.FeedTables.read(spark, data_dir)
    with new_run(spark) as run:
        publish_drafts(run, drafts, config, topic, output_path(spark, "quarantine"))
    return topic


def _read_published_messages(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    payload_fields = expand_struct_once(parse_strict_json(message_text(), _WIRE_SCHEMA))
    return topic.read(spark).select(
        F.col("source_id").alias("draft_id"),
        "topic",
        payload_fields.alias(
            "time_text", "shop_id", "product_id", "amount", "total_cost"
        ),
        message_text().alias("msg_value"),
    )


def publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish drafts as priced, timestamped sales and return the messages read back from the topic."""
    return _read_published_messages(spark, _publish_drafts_to_topic(spark, data_dir))


def feed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed, then consume it and aggregate the messages per shop and minute."""
    topic = _publish_drafts_to_topic(spark, data_dir)
    destination = output_path(spark, "totals")
    with new_run(spark) as run:
        totals = consume_topic(run, spark, topic, destination, start="earliest")
    check_delivery(topic.read(spark), totals.read())
    return cast_decimals_to_double(totals.read())


def live_broker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a producer and the minute-totals job concurrently as unbounded streams on one topic.

    The consumer subscribes at the end of an empty topic, and both prints and stores each batch. The
    producer relays the captured messages. Both are stopped once the consumer has caught up, so that a
    result can be returned. ``python -m tillflow live`` runs a producer and consumer until interrupted.
    """
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    with new_run(spark, until_stopped=True) as run:
        totals = consume_topic(run, spark, topic)
        relay_messages(run, sales_topic(data_dir).follow(spark), topic)
        for query in reversed(run.queries):
            query.processAllAvailable()
        run.stop()
    return cast_decimals_to_double(totals.read())
