"""Broker delivery checks: offset gaps, out-of-order events, duplicates and message loss."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import cents, from_cents, money_sum
from tillflow.functions.send_log import parse_logged_sales
from tillflow.functions.times import MILLISECOND, MINUTE, millis_between
from tillflow.functions.wire import SALE_COLUMNS, decode_sales, message_digest
from tillflow.operators.preceding import (
    assign_balanced_blocks,
    with_preceding_aggregates,
)
from tillflow.operators.records import filter_not_null, offset_block
from tillflow.operators.skew import with_group_aggregates
from tillflow.operators.windows import LATENESS, assign_windows
from tillflow.scratch import materialize


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    with_previous = with_preceding_aggregates(
        messages.select("topic", "partition_id", "msg_offset", "msg_ts"),
        ["topic", "partition_id"],
        ["msg_offset"],
        offset_block(),
        {"previous": (F.max, F.struct("msg_offset", "msg_ts"))},
    )
    return with_previous.filter(offset - 1 > previous_offset).select(
        "topic",
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - previous_offset).alias("n_missing"),
        F.col("previous.msg_ts").alias("before_ts"),
        F.col("msg_ts").alias("after_ts"),
    )


def measure_event_time_lag(
    messages: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Measure lag behind the maximum event time at lower offsets, per partition and arrival date."""
    records = filter_not_null(decode_sales(messages), "transaction_ts").select(
        "partition_id",
        "msg_offset",
        F.to_date("msg_ts").alias("arrival_date"),
        "transaction_ts",
    )
    with_running_max = with_preceding_aggregates(
        materialize(records, "event-times"),
        ["partition_id"],
        ["msg_offset"],
        offset_block(),
        {"greatest": (F.max, F.col("transaction_ts"))},
    )
    return (
        with_running_max.withColumn(
            "lag", F.greatest(millis_between("transaction_ts", "greatest"), F.lit(0))
        )
        .groupBy("partition_id", "arrival_date")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("lag") > 0).alias("n_behind"),
            F.count_if(F.col("lag") > lateness // MILLISECOND).alias("n_over_limit"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Return each message that duplicates an earlier payload, with its original and copy number.

    Counting 8-byte hashes first filters out most messages cheaply. The remaining candidates are
    compared by SHA-256 and numbered in balanced blocks, so that the duplicates from a sender that
    keeps resending one message are spread over many tasks.
    """
    hashed = messages.filter(F.octet_length("msg_value") > 0).select(
        "msg_ts",
        "partition_id",
        "msg_offset",
        F.xxhash64("msg_value").alias("hash"),
        message_digest().alias("digest"),
    )
    candidates = with_group_aggregates(
        hashed, "hash", "msg_offset", F.col("n") > 1, n=F.count("*")
    )

    order_by = ["msg_ts", "partition_id", "msg_offset"]
    numbered = with_preceding_aggregates(
        assign_balanced_blocks(
            materialize(candidates, "suspected-copies"), ["digest", *order_by]
        ),
        ["digest"],
        order_by,
        F.col("block"),
        {"n_before": (F.sum, F.lit(1)), "original": (F.min, F.struct(*order_by))},
    )
    return filter_not_null(numbered, "n_before").select(
        "partition_id",
        "msg_offset",
        F.col("original.partition_id").alias("first_partition_id"),
        F.col("original.msg_offset").alias("first_offset"),
        (F.col("n_before") + 1).alias("copy_no"),
        millis_between("original.msg_ts", "msg_ts").alias("gap_ms"),
    )


def _union_logged_and_received(send_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the logged and received sales. Received rows have a null ``line_id``.

    Grouping the union compares both sides in one shuffle, with duplicates combined map-side.
    """
    received = decode_sales(messages).select(*SALE_COLUMNS)
    return parse_logged_sales(send_log).unionByName(received, allowMissingColumns=True)


def reconcile_with_log(
    send_log: DataFrame, messages: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Return the windows and shops where the send log and the topic differ in count or revenue."""
    is_logged = F.col("line_id").isNotNull()
    cost = F.col("total_cost")
    return (
        assign_windows(_union_logged_and_received(send_log, messages), window_size)
        .groupBy("window_start", "shop_id")
        .agg(
            F.count_if(is_logged).alias("n_logged"),
            F.count_if(~is_logged).alias("n_counted"),
            F.zeroifnull(money_sum(F.when(is_logged, cost))).alias("logged_cost"),
            F.zeroifnull(money_sum(F.when(~is_logged, cost))).alias("counted_cost"),
        )
        .filter("n_logged != n_counted OR logged_cost != counted_cost")
    )


def find_undelivered(send_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the distinct logged sales that no message matches on all five fields (cost in cents)."""
    key_columns = ["transaction_ts", "shop_id", "product_id", "amount"]
    is_delivery = F.col("line_id").isNull() & F.col("cents").isNotNull()
    return (
        _union_logged_and_received(send_log, messages)
        .withColumn("cents", cents("total_cost"))
        .groupBy(*key_columns, "cents")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("sender_id", "line_id").alias("sender_id"),
            F.min_by("logged_at", "line_id").alias("logged_at"),
            F.count("line_id").alias("n_lines"),
            F.bool_or(is_delivery).alias("delivered"),
        )
        .filter("n_lines > 0 AND NOT delivered")
        .withColumn("total_cost", from_cents("cents"))
        .select(
            "line_id", "sender_id", "logged_at", *key_columns, "total_cost", "n_lines"
        )
    )
