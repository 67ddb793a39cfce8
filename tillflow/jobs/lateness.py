"""Measure arrival delays and their effect on totals, and recover records dropped as late."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import plus
from tillflow.functions.money import money_sum
from tillflow.functions.times import MILLISECOND, MINUTE, millis_between
from tillflow.operators.quantiles import exact_percentiles
from tillflow.operators.records import filter_not_null
from tillflow.operators.windows import (
    LATENESS,
    TOTALS_KEY,
    assign_windows,
    window_totals,
)
from tillflow.sinks.keyed_table import KeyedTable

CANDIDATE_WAIT_MINUTES = (0, 1, 5, 15, 60, 1440)


def find_revised_windows(
    sales: DataFrame,
    window_size: timedelta = MINUTE,
    grace_period: timedelta = LATENESS,
) -> DataFrame:
    """Return the on-time and final totals of windows that received a sale after they ended."""
    received_at = F.col("received_at")
    window_end = F.col("window_end")
    return (
        assign_windows(sales, window_size)
        .groupBy(*TOTALS_KEY)
        .agg(
            F.count_if(received_at < window_end).alias("n_on_time"),
            F.count_if(
                (received_at >= window_end) & (received_at < window_end + grace_period)
            ).alias("n_grace"),
            F.count_if(received_at >= window_end + grace_period).alias("n_after"),
            money_sum(F.when(received_at < window_end, F.col("total_cost"))).alias(
                "first_cost"
            ),
            money_sum("total_cost").alias("final_cost"),
            F.max(received_at).alias("settled_at"),
        )
        .filter(F.col("n_grace") + F.col("n_after") > 0)
    )


def compute_delay_distribution(
    sales: DataFrame, allowed_lateness: timedelta = LATENESS
) -> DataFrame:
    """Compute the exact arrival delay distribution per shop. Negative delays indicate clock skew."""
    delays = filter_not_null(sales, "transaction_ts").select(
        "shop_id", millis_between("transaction_ts", "received_at").alias("delay")
    )
    delay = F.col("delay")
    delay_stats = exact_percentiles(
        delays,
        ["shop_id"],
        "delay",
        {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99},
        extra={
            "n_ahead": (F.sum, (delay < 0).cast("long")),
            "n_over_limit": (
                F.sum,
                (delay > allowed_lateness // MILLISECOND).cast("long"),
            ),
            "min_ms": (F.min, delay),
            "max_ms": (F.max, delay),
        },
    )
    return delay_stats.withColumnRenamed("n_rows", "n_sales").select(
        *("shop_id", "n_sales", "n_ahead", "n_over_limit"),
        *("min_ms", "p50_ms", "p95_ms", "p99_ms", "max_ms"),
    )


def compute_completeness_by_wait(
    sales: DataFrame,
    wait_minutes: Sequence[int] = CANDIDATE_WAIT_MINUTES,
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Count arrived sales and complete windows per event date and minutes waited after window end."""
    arrival_counts = [
        F.struct(
            F.lit(wait).alias("wait_minutes"),
            F.count_if(F.col("after_end") < wait * MINUTE).alias("n_arrived"),
        )
        for wait in wait_minutes
    ]
    return (
        assign_windows(sales, window_size)
        .withColumn("after_end", F.col("received_at") - F.col("window_end"))
        .groupBy(*TOTALS_KEY)
        .agg(F.count("*").alias("n_sales"), F.array(*arrival_counts).alias("arrived"))
        .select(
            F.to_date("window_start").alias("event_date"),
            "n_sales",
            F.inline("arrived"),
        )
        .groupBy("event_date", "wait_minutes")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("n_arrived").alias("n_arrived"),
            F.count("*").alias("n_windows"),
            F.count_if(F.col("n_arrived") == F.col("n_sales")).alias("n_complete"),
        )
        .withColumn("complete_share", F.col("n_complete") / F.col("n_windows"))
    )


def open_totals(sales: DataFrame, path: str) -> KeyedTable:
    """Open the per-shop window totals table, deriving its schema from ``sales``. A new table is empty."""
    return KeyedTable.like(window_totals(sales), path, TOTALS_KEY)


def add_to_totals(
    totals: KeyedTable, sales: DataFrame, label: str, window_size: timedelta = MINUTE
) -> bool:
    """Merge sales into stored window totals unless ``label`` was already applied. Return True if merged."""
    return totals.merge(
        window_totals(sales, window_size), label, {"total_cost": plus, "n_sales": plus}
    )


def repair_totals(
    totals: KeyedTable,
    dropped_sales: DataFrame,
    label: str,
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Merge sales that a stream dropped as too late into its stored totals, and report each change.

    The stream never updates a closed window, so it cannot overwrite a repair. Run this while the
    stream is stopped. Rerunning with the same label is idempotent and returns the same report.
    """
    add_to_totals(totals, dropped_sales, label, window_size)
    added_counts = window_totals(dropped_sales, window_size).select(
        *TOTALS_KEY, F.col("n_sales").alias("n_added")
    )
    repair_kind = F.when(F.col("n_sales") > F.col("n_added"), "update").otherwise(
        "insert"
    )
    return (
        totals.written_by(label)
        .unionByName(added_counts, allowMissingColumns=True)
        .groupBy(*TOTALS_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("n_added", "total_cost", "n_sales"))
        )
        .select(
            *TOTALS_KEY,
            repair_kind.alias("repair_kind"),
            "n_added",
            "total_cost",
            "n_sales",
        )
    )
