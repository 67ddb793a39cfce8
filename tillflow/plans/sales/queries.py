"""Totals, trends and estimates over ``till_records``. Duplicates are counted unless otherwise noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import cast_decimals_to_double
from tillflow.functions.times import HOUR, MINUTE
from tillflow.jobs import compaction, loads, peaks, sketches, totals, trends
from tillflow.operators.windows import assign_windows, window_totals
from tillflow.plans.inputs import output_path
from tillflow.sources.history import DatePartitionedFiles
from tillflow.sources.tables import SHOP_WEIGHTS, TILL_RECORDS


def tumbling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill revenue and sales counts per shop and minute, using the streaming job's logic."""
    totals_df = totals.backfill_totals(
        spark, TILL_RECORDS.path(data_dir), output_path(spark, "backfill")
    )
    return cast_decimals_to_double(totals_df.drop("window_date"))


def assign_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each timestamped sale to a one-minute window, so totals can be traced to source rows."""
    return assign_windows(TILL_RECORDS.read(spark, data_dir)).select(
        "record_id", "shop_id", "transaction_ts", "window_start", "window_end"
    )


def shop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per shop, including records that cannot be assigned to a window."""
    return cast_decimals_to_double(
        totals.compute_control_totals(TILL_RECORDS.read(spark, data_dir))
    )


def sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per shop over one-hour windows that slide every 15 minutes."""
    sales = TILL_RECORDS.read(spark, data_dir)
    return cast_decimals_to_double(
        totals.compute_sliding_totals(sales, HOUR, 15 * MINUTE)
    )


def product_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly revenue, sales counts and item counts per shop and product."""
    sales = TILL_RECORDS.read(spark, data_dir)
    item_count = F.sum("amount").alias("n_items")
    return cast_decimals_to_double(
        window_totals(sales, HOUR, keys=["shop_id", "product_id"], extra=[item_count])
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by minute, hour and day, per shop and chain-wide, for dashboard drill-downs."""
    sales = TILL_RECORDS.read(spark, data_dir)
    return cast_decimals_to_double(
        totals.store_rollup(sales, output_path(spark, "rollup"))
    )


def running_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's cumulative daily revenue by minute."""
    return cast_decimals_to_double(
        totals.compute_daily_running_totals(TILL_RECORDS.read(spark, data_dir))
    )


def local_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by each shop's local date, accounting for time zones and daylight saving time."""
    sales = TILL_RECORDS.read(spark, data_dir)
    shops = SHOP_WEIGHTS.read(spark, data_dir)
    return cast_decimals_to_double(totals.compute_totals_by_local_date(sales, shops))


def merge_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated hourly totals incrementally, with one load per arrival date.

    The last load is applied twice to simulate a retry after a crash.
    """
    sales = TILL_RECORDS.read(spark, data_dir).drop("product_id", "amount")
    table = loads.open_hourly_totals(sales, output_path(spark, "hourly-totals"))
    with DatePartitionedFiles(sales, "received_at") as partitions:
        for day in partitions.dates + partitions.dates[-1:]:
            loads.apply_load(table, partitions.read(day), day)
    return cast_decimals_to_double(table.read())


def compact_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily loads partitioned by event date, compact the table, and summarize each date."""
    table_path = output_path(spark, "sales")
    compaction.append_loads(TILL_RECORDS.read(spark, data_dir), table_path)
    return cast_decimals_to_double(
        compaction.compact_sales(spark, table_path).drop("files_before", "files_after")
    )


def dense_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled series of 15-minute totals for each shop and date with sales."""
    return cast_decimals_to_double(
        trends.build_dense_series(TILL_RECORDS.read(spark, data_dir))
    )


def top_shops_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five shops by revenue per hour, with their share of chain-wide revenue."""
    return cast_decimals_to_double(
        trends.rank_shops(TILL_RECORDS.read(spark, data_dir))
    )


def busiest_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shop's daily five-minute peak, which may span a tumbling window boundary."""
    return cast_decimals_to_double(
        peaks.find_daily_peaks(TILL_RECORDS.read(spark, data_dir))
    )


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's hourly totals with the previous day's, including hours that dropped to zero."""
    return cast_decimals_to_double(
        trends.compare_with_prior_period(TILL_RECORDS.read(spark, data_dir))
    )


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a shop's sales are far above or below its baseline for that time of day."""
    return trends.find_anomalous_hours(TILL_RECORDS.read(spark, data_dir))


def smoothed_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average of hourly sales counts per shop."""
    return trends.smooth_hourly_counts(TILL_RECORDS.read(spark, data_dir))


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sales and products from stored sketches, per shop and day and at coarser grains."""
    sales = TILL_RECORDS.read(spark, data_dir)
    sketches_df = sketches.store_distinct_sketches(
        sales, output_path(spark, "sketches")
    )
    return sketches.estimate_distinct(sketches_df)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost quantiles per shop and day, since sums and counts do not show the distribution."""
    return sketches.estimate_cost_quantiles(TILL_RECORDS.read(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent (shop, product) pairs per day without counting every pair."""
    return sketches.estimate_best_sellers(TILL_RECORDS.read(spark, data_dir))
