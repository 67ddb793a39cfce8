"""Watermark tuning: dropped data and state size per lateness limit, and the impact of clock skew.

Each job replays stored till records in batches of ``batch_interval`` by ``received_at``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import money_sum
from tillflow.functions.times import MINUTE, floor_time, millis_between
from tillflow.operators.lateness import (
    greatest_before,
    with_batch_start,
    with_high_water_mark,
)
from tillflow.operators.lookup import lookup_join
from tillflow.operators.preceding import with_preceding_aggregates
from tillflow.operators.windows import (
    LATENESS,
    TOTALS_KEY,
    assign_windows,
    sales_measures,
    rollup_measures,
)
from tillflow.scratch import materialize

CANDIDATE_LATENESS_MINUTES = (0, 1, 5, 15, 60, 360, 1440)


def sweep_lateness_limits(
    sales: DataFrame,
    batch_interval: timedelta,
    limits: Sequence[int] = CANDIDATE_LATENESS_MINUTES,
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Report a streaming job's dropped sales, dropped revenue and affected windows per lateness limit.

    ``limits`` are in minutes. All are evaluated in one pass, by tagging each sale with the largest
    limit that drops it.
    """
    with_high_water = with_high_water_mark(sales, "received_at", batch_interval)
    max_dropping_limit = F.coalesce(
        *(
            F.when(F.col("overdue") >= limit * MINUTE, limit)
            for limit in sorted(limits, reverse=True)
        )
    )
    totals_by_limit = (
        assign_windows(with_high_water, window_size)
        .withColumn("overdue", F.col("high_water") - F.col("window_end"))
        .groupBy(*TOTALS_KEY, max_dropping_limit.alias("longest"))
        .agg(*sales_measures())
        .withColumn("worst", F.max("longest").over(Window.partitionBy(*TOTALS_KEY)))
        .groupBy("longest")
        .agg(
            *rollup_measures(),
            F.count_if(F.col("longest") == F.col("worst")).alias("n_windows")
        )
    )

    def summarize(limit: int) -> Column:
        def sum_dropped(measure: str) -> Column:
            return F.zeroifnull(
                F.sum(F.when(F.col("longest") >= limit, F.col(measure)))
            )

        return F.struct(
            F.lit(limit).alias("limit_minutes"),
            F.zeroifnull(F.sum("n_sales")).alias("n_sales"),
            sum_dropped("n_sales").alias("n_dropped"),
            sum_dropped("total_cost").alias("dropped_cost"),
            sum_dropped("n_windows").alias("n_windows_hit"),
        )

    return totals_by_limit.agg(
        F.array(*map(summarize, limits)).alias("outcomes")
    ).select(F.inline("outcomes"))


def sweep_state_sizes(
    sales: DataFrame,
    batch_interval: timedelta,
    limits: Sequence[int] = CANDIDATE_LATENESS_MINUTES,
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Count the window totals a streaming job would keep in state, per lateness limit in minutes.

    ``n_windows`` counts totals retained across batches. ``peak_open`` is the peak state size, first
    reached after the batch at ``peak_at``. A window opens with its first record and closes when the
    maximum event time of earlier batches reaches its end plus the limit. That time never decreases,
    so state size is a running sum over the sorted open and close events.
    """
    batched = with_batch_start(sales, "received_at", batch_interval)
    high_water_marks = greatest_before(batched, 1, {"clock": F.col("transaction_ts")})
    first_batches = (
        assign_windows(batched, window_size)
        .groupBy("window_end", "shop_id")
        .agg(F.min("batch_start").alias("batch_start"))
    )
    is_open_event = F.col("opens")
    delta = F.col("change")
    state_changes = (
        lookup_join(first_batches, high_water_marks, ["batch_start"])
        .withColumn("limit_minutes", F.explode(F.lit(list(limits))))
        .withColumn(
            "closes_at", F.col("window_end") + F.lit(MINUTE) * F.col("limit_minutes")
        )
        .filter("clock IS NULL OR clock < closes_at")
        .withColumn("opens", F.explode(F.lit([True, False])))
        .groupBy(
            "limit_minutes",
            F.when(is_open_event, F.col("clock"))
            .otherwise(F.col("closes_at"))
            .alias("clock"),
            F.when(is_open_event, F.col("batch_start")).alias("batch_start"),
        )
        .agg(F.sum(F.when(is_open_event, 1).otherwise(-1)).alias("change"))
    )
    running_totals = with_preceding_aggregates(
        materialize(state_changes, "state-changes"),
        ["limit_minutes"],
        ["clock", "batch_start"],
        F.to_date("clock"),
        {"before": (F.sum, delta)},
    )
    peak_sort_key = F.struct(
        (-F.zeroifnull("before") - delta).alias("negated"), "batch_start"
    )
    return (
        running_totals.filter(delta > 0)
        .groupBy("limit_minutes")
        .agg(F.sum(delta).alias("n_windows"), F.min(peak_sort_key).alias("peak"))
        .select(
            "limit_minutes",
            "n_windows",
            (-F.col("peak.negated")).alias("peak_open"),
            F.col("peak.batch_start").alias("peak_at"),
        )
    )


def attribute_drops_to_clock_skew(
    sales: DataFrame,
    batch_interval: timedelta,
    window_size: timedelta = MINUTE,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """For each shop with a fast clock, report the sales it would cause to be dropped across all shops.

    A drop is due to clock skew if the sale would be kept with every event time capped at its arrival
    time. It is attributed to the shop whose record set the high-water mark, with ties going to the
    highest id. ``max_lead_ms`` is the maximum lead of that mark over the capped high-water mark.
    """
    event_time = F.col("transaction_ts")
    batched = with_batch_start(sales, "received_at", batch_interval)
    candidates = {
        "leader": F.when(event_time.isNotNull(), F.struct(event_time, "shop_id")),
        "honest": F.when(event_time.isNotNull(), F.least(event_time, "received_at")),
    }
    high_water = F.col("leader.transaction_ts")
    capped_high_water = F.col("honest")
    affected_batches = (
        greatest_before(batched, 2, candidates)
        .filter(high_water > capped_high_water)
        .select(
            "batch_start",
            F.col("leader.shop_id").alias("blamed"),
            millis_between(capped_high_water, high_water).alias("lead_ms"),
            floor_time(capped_high_water - lateness, window_size).alias("lost_from"),
            floor_time(high_water - lateness, window_size).alias("lost_until"),
        )
    )
    dropped_by_skew = (event_time >= F.col("lost_from")) & (
        event_time < F.col("lost_until")
    )
    return (
        lookup_join(
            batched, affected_batches, ["batch_start"], "inner", dropped_by_skew
        )
        .groupBy("blamed")
        .agg(
            F.count("*").alias("n_dropped"),
            F.zeroifnull(money_sum("total_cost")).alias("dropped_cost"),
            F.max("lead_ms").alias("max_lead_ms"),
            F.min("batch_start").alias("first_batch"),
            F.max("batch_start").alias("last_batch"),
        )
        .withColumnRenamed("blamed", "shop_id")
    )
