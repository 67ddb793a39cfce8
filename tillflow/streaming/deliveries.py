"""Match the send log to the topic's messages with a stream-stream join.

The join key includes the arrival time slot, which spreads a sale that repeats all day across many
tasks and avoids comparing copies from different hours. Hot keys within a single slot are salted:
each row goes to one of several tasks, and the other side's rows are replicated to all of them.

The streams are joined in bundles, one per batch, slot and hash bucket. The number of state entries
that the join stores and evicts therefore scales with elapsed time rather than with sales volume.
"""

import json
from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.send_log import parse_logged_sales
from tillflow.functions.times import MINUTE, floor_time, millis_between
from tillflow.functions.wire import decode_sales
from tillflow.operators.records import filter_not_null
from tillflow.sinks.folders import Folder
from tillflow.streaming.bundles import bundle_rows, split_by_key
from tillflow.streaming.run import StreamRun
from tillflow.streaming.windowing import with_watermark

MAX_TRANSIT_TIME = 5 * MINUTE

_SALE_KEY = ["transaction_ts", "shop_id", "product_id", "amount"]
_JOIN_KEY = [*_SALE_KEY, "slot"]
_SALTED_SALE_KEY = [*_SALE_KEY, "line_salt", "message_salt"]

# A slot spans N times the maximum transit time, so one in N log lines is buffered in two slots.
_TRANSITS_PER_SLOT = 6

# Hash buckets per slot. Changing this breaks existing checkpoints.
_BUCKETS = 512

# Minimum row count of a hot key. No key outside the top 1,000 can hold 0.1% of all rows.
_HOT_KEY_ROWS = 10_000
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01

# A hot key is spread across one task per sampled row, up to this limit.
_MAX_HOT_KEY_TASKS = 512

# Salt buckets for hot message keys that were not detected in advance.
LIVE_SALT_BUCKETS = 8


class HotKeys(NamedTuple):
    """Salt bucket counts for skewed log line and message keys, indexed by hash of sale and slot.

    These only affect how work is distributed, never the result.
    """

    lines: Mapping[int, int]
    messages: Mapping[int, int]


NO_HOT_KEYS = HotKeys({}, {})


def _parse_sent_sales(send_log: DataFrame, max_transit: timedelta) -> DataFrame:
    arrival_bounds = F.col("logged_at"), F.col("logged_at") + max_transit
    slots = F.array(
        *(
            floor_time(bound, max_transit * _TRANSITS_PER_SLOT)
            for bound in arrival_bounds
        )
    )
    slot = F.explode(F.array_distinct(slots)).alias("slot")
    return parse_logged_sales(send_log).select(*_SALE_KEY, slot, "line_id", "logged_at")


def _parse_received_sales(messages: DataFrame, max_transit: timedelta) -> DataFrame:
    slot = floor_time("msg_ts", max_transit * _TRANSITS_PER_SLOT).alias("slot")
    sales = filter_not_null(decode_sales(messages), *_SALE_KEY)
    return sales.select(*_SALE_KEY, slot, "partition_id", "msg_offset", "msg_ts")


def find_hot_keys(
    send_log: DataFrame, messages: DataFrame, max_transit: timedelta = MAX_TRANSIT_TIME
) -> HotKeys:
    """Sample a stored backlog to estimate its hot keys before a stream processes it."""
    sent = _parse_sent_sales(send_log.sample(_SAMPLE_FRACTION, seed=0), max_transit)
    received = _parse_received_sales(
        messages.sample(_SAMPLE_FRACTION, seed=0), max_transit
    )
    top_keys = (
        sent.unionByName(received, allowMissingColumns=True)
        .groupBy(
            F.col("line_id").isNotNull().alias("logged"),
            F.xxhash64(*_JOIN_KEY).alias("key"),
        )
        .count()
        .filter(F.col("count") >= _HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(F.desc("count"), "key")
        .withColumn("tasks", F.least("count", F.lit(_MAX_HOT_KEY_TASKS)))
        .take(_MAX_HOT_KEYS)
    )
    return HotKeys(
        lines={row.key: row.tasks for row in top_keys if row.logged},
        messages={row.key: row.tasks for row in top_keys if not row.logged},
    )


def _tasks(floods: Mapping[int, int], default: int) -> Column:
    """Return the salt bucket count for a row's key. A set check lets most rows skip the map lookup."""
    key = F.xxhash64(*_JOIN_KEY)
    salt_counts = F.from_json(F.lit(json.dumps(floods)), "map<string,int>")
    return F.when(key.isin(list(floods)), salt_counts[key.cast("string")]).otherwise(
        default
    )


def _bundle_with_watermark(
    df: DataFrame, bundle_col: str, time_col: str, watermark_delay: timedelta
) -> DataFrame:
    """Bundle rows, add their ``first`` and ``last`` times, and watermark on the last as ``arrived``."""
    bucket = F.pmod(F.hash(*_SALTED_SALE_KEY), F.lit(_BUCKETS))
    min_ts = F.array_min(f"{bundle_col}.{time_col}")
    max_ts = F.array_max(f"{bundle_col}.{time_col}")
    bundles = bundle_rows(df.withColumn("bucket", bucket), "slot", "bucket", bundle_col)
    with_bounds = bundles.withColumns(
        {"first": min_ts, "last": max_ts, "arrived": max_ts}
    )
    return with_watermark(with_bounds, watermark_delay, "arrived")


def _bundle_join_conditions(max_transit: timedelta) -> list[Column]:
    """Return join conditions for bundles that may match. The ``arrived`` bound lets Spark evict state."""
    max_gap = max_transit * (_TRANSITS_PER_SLOT + 1)
    overlap_start = F.greatest("sent.first", "received.first")
    overlap_end = F.least(F.col("sent.last") + max_transit, "received.last")
    return [
        *(
            F.col(f"sent.{name}") == F.col(f"received.{name}")
            for name in ("slot", "bucket")
        ),
        F.col("received.arrived").between(
            F.col("sent.arrived") - max_gap, F.col("sent.arrived") + max_gap
        ),
        overlap_start <= overlap_end,
    ]


def match_deliveries(
    run: StreamRun,
    send_log: DataFrame,
    messages: DataFrame,
    destination: str,
    max_transit: timedelta = MAX_TRANSIT_TIME,
    watermark_delay: timedelta = 5 * MINUTE,
    floods: HotKeys = NO_HOT_KEYS,
    salts: int = LIVE_SALT_BUCKETS,
) -> Folder:
    """Join send log lines to messages for the same sale and append each pair with its ``transit_ms``.

    The message must arrive within ``max_transit`` after the line was logged. Each stream may be out
    of order by ``watermark_delay``; rows that can no longer match are evicted with their bundle.

    The known hot keys in ``floods`` are salted at almost no cost. To guard against future message
    skew, all other sales use ``salts`` buckets, at the cost of storing each line that many times.
    Both settings must stay the same for the lifetime of a checkpoint.
    """
    n_line_salts = _tasks(floods.lines, 1)
    n_message_salts = _tasks(floods.messages, salts)
    sent = (
        _parse_sent_sales(send_log, max_transit)
        .withColumn("line_salt", F.pmod(F.hash("line_id"), n_line_salts))
        .withColumn(
            "message_salt", F.explode(F.sequence(F.lit(0), n_message_salts - 1))
        )
    )
    received = (
        _parse_received_sales(messages, max_transit)
        .withColumn(
            "message_salt",
            F.pmod(F.hash("partition_id", "msg_offset"), n_message_salts),
        )
        .withColumn("line_salt", F.explode(F.sequence(F.lit(0), n_line_salts - 1)))
    )

    sent_bundles = _bundle_with_watermark(
        sent, "lines", "logged_at", watermark_delay
    ).alias("sent")
    received_bundles = _bundle_with_watermark(
        received, "messages", "msg_ts", watermark_delay
    ).alias("received")
    bundle_pairs = sent_bundles.join(
        received_bundles, _bundle_join_conditions(max_transit)
    ).select("lines", "messages")
    deliveries = (
        split_by_key(bundle_pairs, _SALTED_SALE_KEY)
        .select("shop_id", "messages", F.inline("lines"))
        .select("shop_id", "line_id", "logged_at", F.inline("messages"))
        .filter(
            F.col("msg_ts").between(
                F.col("logged_at"), F.col("logged_at") + max_transit
            )
        )
        .select(
            "line_id",
            "partition_id",
            "msg_offset",
            "shop_id",
            millis_between("logged_at", "msg_ts").alias("transit_ms"),
        )
    )
    return run.to_folder("deliveries", deliveries, destination)
