"""Simulate consumer lag under a per-partition limit on the number of messages in each batch.

This uses a closed form instead of iterating over a queue. If ``ready(j)`` is the first batch after message
j arrives and L is the limit, message i is consumed in batch ``max over j <= i of ready(j) + (i - j) div L``.
That equals ``(i + max over j <= i of (L * ready(j) - j)) div L``, a running maximum in offset order.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import floor_div
from tillflow.functions.times import (
    MICROSECOND,
    MILLISECOND,
    epoch_micros,
    from_epoch_micros,
)
from tillflow.operators.preceding import with_preceding_aggregates
from tillflow.operators.records import offset_block
from tillflow.operators.windows import LATENESS
from tillflow.scratch import materialize

CANDIDATE_BATCH_LIMITS = (1, 2, 5, 10, 100)


def simulate_consumer_backlog(
    messages_df: DataFrame,
    batch_interval: timedelta,
    batch_limits: Sequence[int] = CANDIDATE_BATCH_LIMITS,
    wait_threshold: timedelta = LATENESS,
) -> DataFrame:
    """Compute the peak backlog, wait times and drain time per ``batch_limit`` and partition.

    A batch runs every ``batch_interval`` and consumes messages in offset order, up to the limit or the first
    message that did not arrive before it. ``n_over_limit`` counts waits longer than ``wait_threshold``.
    """
    interval_micros = batch_interval // MICROSECOND
    wait_ms = floor_div(
        F.col("taken") * interval_micros - F.col("arrived"), MILLISECOND // MICROSECOND
    )
    backlog_events = F.array(
        F.struct(
            F.col("ready").alias("batch"),
            F.lit(1).alias("change"),
            F.lit(None).alias("wait"),
        ),
        F.struct(
            F.col("taken").alias("batch"),
            F.lit(-1).alias("change"),
            wait_ms.alias("wait"),
        ),
    )
    group_keys = ["batch_limit", "partition_id"]
    batches_df = (
        _assign_batches(messages_df, interval_micros, batch_limits)
        .select(*group_keys, F.inline(backlog_events))
        .groupBy(*group_keys, "batch")
        .agg(
            F.sum("change").alias("change"),
            F.count("wait").alias("n_taken"),
            F.max("wait").alias("wait"),
            F.count_if(F.col("wait") > wait_threshold // MILLISECOND).alias(
                "n_over_limit"
            ),
        )
    )
    preceding_aggs = {"backlog": (F.sum, F.col("change"))}
    return (
        with_preceding_aggregates(
            materialize(batches_df, "batches"),
            group_keys,
            ["batch"],
            offset_block("batch"),
            preceding_aggs,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n_taken").alias("n_messages"),
            F.max(F.zeroifnull("backlog") + F.col("change")).alias("peak_backlog"),
            F.max("wait").alias("max_wait_ms"),
            F.sum("n_over_limit").alias("n_over_limit"),
            from_epoch_micros(F.max("batch") * interval_micros).alias("drained_at"),
        )
    )


def _assign_batches(
    messages_df: DataFrame, interval_micros: int, batch_limits: Sequence[int]
) -> DataFrame:
    """Compute each message's first eligible batch (``ready``) and consuming batch (``taken``) per limit."""
    window_args = (["partition_id"], ["msg_offset"], offset_block())
    arrivals_df = messages_df.select(
        "partition_id", "msg_offset", epoch_micros("msg_ts").alias("arrived")
    )
    counts_df = with_preceding_aggregates(
        arrivals_df, *window_args, {"rank": (F.sum, F.lit(1))}
    )
    ranked_df = materialize(counts_df.fillna({"rank": 0}), "ranks").withColumn(
        "ready", floor_div(F.col("arrived"), interval_micros) + 1
    )

    def compute_bound(limit: int) -> Column:
        return limit * F.col("ready") - F.col("rank")

    def build_assignment(limit: int) -> Column:
        assigned_batch = floor_div(
            F.col("rank") + F.greatest(f"bound_{limit}", compute_bound(limit)), limit
        )
        return F.struct(
            F.lit(limit).alias("batch_limit"), assigned_batch.alias("taken")
        )

    bounds_df = with_preceding_aggregates(
        ranked_df,
        *window_args,
        {f"bound_{n}": (F.max, compute_bound(n)) for n in batch_limits},
    )
    return bounds_df.select(
        "partition_id",
        "arrived",
        "ready",
        F.inline(F.array(*map(build_assignment, batch_limits))),
    )
