"""Payload and transport queries on ``shop_messages``, limited to the sales topic unless noted."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.money import cast_decimals_to_double
from tillflow.functions.times import SECOND
from tillflow.functions.wire import SALE_COLUMNS, decode_sales
from tillflow.jobs import backlog, payloads, transport
from tillflow.plans.inputs import output_path, read_sales_messages, sales_topic
from tillflow.sources.tables import SENDER_LOG, SHOP_MESSAGES


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed sale columns, with null for malformed values."""
    sales = decode_sales(read_sales_messages(spark, data_dir))
    return sales.select("partition_id", "msg_offset", *SALE_COLUMNS)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages excluded from the totals for lack of an event time, with the reason."""
    return payloads.find_rejected(read_sales_messages(spark, data_dir))


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each sale field is valid, missing, null or of the wrong type, per day."""
    return payloads.count_field_states(read_sales_messages(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all payload fields, including added or renamed ones that decoding ignores."""
    return payloads.profile_fields(read_sales_messages(spark, data_dir))


def salvage_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales from messages rejected only for bundled payloads or wrongly cased field names."""
    destination = output_path(spark, "salvaged")
    quarantine = output_path(spark, "quarantine")
    return payloads.salvage(
        read_sales_messages(spark, data_dir), destination, quarantine
    )


def partition_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far event times are out of order within each partition, per day."""
    return transport.measure_event_time_lag(read_sales_messages(spark, data_dir))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-for-byte duplicates of earlier messages, which inflate the totals."""
    return transport.find_duplicate_messages(sales_topic(data_dir).read(spark))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges across all captured topics."""
    return transport.find_offset_gaps(SHOP_MESSAGES.read(spark, data_dir))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each partition's consumer lag for candidate limits on messages per five-second batch."""
    return backlog.simulate_consumer_backlog(
        read_sales_messages(spark, data_dir), 5 * SECOND
    )


def log_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals per minute and shop against the sender log, and return the mismatches."""
    sender_log = SENDER_LOG.read(spark, data_dir)
    messages = read_sales_messages(spark, data_dir)
    return cast_decimals_to_double(transport.reconcile_with_log(sender_log, messages))


def undelivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged sales that never reached the topic intact, ready to be resent."""
    sender_log = SENDER_LOG.read(spark, data_dir)
    messages = read_sales_messages(spark, data_dir)
    return cast_decimals_to_double(transport.find_undelivered(sender_log, messages))
