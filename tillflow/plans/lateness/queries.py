"""Measure arrival delays, find the records the five-minute watermark drops, and backfill them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import cast_decimals_to_double
from tillflow.functions.times import DAY, SECOND
from tillflow.functions.wire import decode_sales
from tillflow.jobs import clocks, lateness, watermarks
from tillflow.operators.lateness import classify_lateness
from tillflow.plans.inputs import output_path, read_sales_messages
from tillflow.scratch import materialize
from tillflow.sources.tables import TILL_RECORDS

_LIVE_BATCH_INTERVAL = 5 * SECOND


def late_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each till record by whether a live job with five-second batches would have dropped it."""
    classified = classify_lateness(
        TILL_RECORDS.read(spark, data_dir), "received_at", _LIVE_BATCH_INTERVAL
    )
    return classified.select("record_id", "batch_start", "late_limit", "status")


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minute totals that changed after their window ended, and by how much."""
    return cast_decimals_to_double(
        lateness.find_revised_windows(TILL_RECORDS.read(spark, data_dir))
    )


def watermark_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate lateness limits by the sales and revenue each would drop."""
    return cast_decimals_to_double(
        watermarks.sweep_lateness_limits(
            TILL_RECORDS.read(spark, data_dir), _LIVE_BATCH_INTERVAL
        )
    )


def watermark_state_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate lateness limits by peak state size, measured in open minute totals."""
    return watermarks.sweep_state_sizes(
        TILL_RECORDS.read(spark, data_dir), _LIVE_BATCH_INTERVAL
    )


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute dropped sales across the chain to the shops whose fast clocks advanced the watermark."""
    return cast_decimals_to_double(
        watermarks.attribute_drops_to_clock_skew(
            TILL_RECORDS.read(spark, data_dir), _LIVE_BATCH_INTERVAL
        )
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shop's arrival delay distribution and whether its clock runs ahead."""
    return lateness.compute_delay_distribution(TILL_RECORDS.read(spark, data_dir))


def correct_shop_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each record's event time for its shop's systematic clock skew."""
    output_paths = output_path(spark, "clock-errors"), output_path(spark, "corrected")
    corrected = clocks.correct_clocks(TILL_RECORDS.read(spark, data_dir), *output_paths)
    return corrected.select(
        "record_id", "shop_id", "clock_error_ms", "corrected_ts", "moved"
    )


def completeness_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of minute totals as a function of wait time."""
    return lateness.compute_completeness_by_wait(TILL_RECORDS.read(spark, data_dir))


def repair_dropped_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored totals with the late messages that daily batches drop.

    The table is first seeded with the sales that the update-mode job would have kept.
    """
    decoded = decode_sales(read_sales_messages(spark, data_dir))
    sales = materialize(
        decoded.select("msg_ts", "transaction_ts", "shop_id", "total_cost"), "sales"
    )
    classified = classify_lateness(sales, "msg_ts", DAY)
    is_dropped = F.col("status") == "dropped"
    totals = lateness.open_totals(sales, output_path(spark, "totals"))
    lateness.add_to_totals(totals, classified.filter(~is_dropped), "kept")
    return cast_decimals_to_double(
        lateness.repair_totals(totals, classified.filter(is_dropped), "repair")
    )
