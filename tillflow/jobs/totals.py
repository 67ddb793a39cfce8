"""Aggregate revenue and sales counts over stored records by window, shop and calendar period."""

from datetime import datetime, timedelta
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import DAY, HOUR, MINUTE, floor_time, time_literal
from tillflow.operators.lookup import lookup_join
from tillflow.operators.records import filter_not_null
from tillflow.operators.windows import (
    count_sales_with_cost,
    event_window,
    flatten_window,
    sales_measures,
    rollup_measures,
    window_totals,
)
from tillflow.sinks.folders import overwrite_date_partitions, overwrite_partitions
from tillflow.sources.tables import TILL_RECORDS

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Since this date, every time zone's UTC offset has been a whole number of minutes.
_WHOLE_MINUTE_OFFSETS_SINCE = datetime(1973, 1, 1)


def backfill_totals(
    spark: SparkSession, source: str, destination: str, window_size: timedelta = MINUTE
) -> DataFrame:
    """Aggregate the till records at ``source`` per window and shop into a table partitioned by date.

    A rerun overwrites only the date partitions that its input covers, so the input must contain
    all records for those dates. Returns the table.
    """
    sales = TILL_RECORDS.check(
        spark.read.parquet(source), ["transaction_ts", "shop_id", "total_cost"]
    )
    totals = window_totals(sales, window_size).withColumn(
        "window_date", F.to_date("window_start")
    )
    return overwrite_date_partitions(totals, destination, "window_date")


def compute_control_totals(sales: DataFrame) -> DataFrame:
    """Aggregate all records per shop, counting those with a cost and those missing an event time."""
    missing_time_count = F.count_if(F.col("transaction_ts").isNull()).alias("n_untimed")
    return sales.groupBy("shop_id").agg(
        *sales_measures(), count_sales_with_cost(), missing_time_count
    )


def compute_sliding_totals(
    sales: DataFrame, window_size: timedelta, slide: timedelta
) -> DataFrame:
    """Compute totals per shop over sliding windows. ``window_size`` must be a multiple of ``slide``.

    Sales are pre-aggregated per slide interval, and only those totals are replicated across windows.
    """
    if window_size % slide:
        raise ValueError(
            f"the length {window_size} is not a multiple of the slide {slide}"
        )
    slide_totals = window_totals(sales, slide).withColumnRenamed(
        "window_start", "transaction_ts"
    )
    grouped = slide_totals.groupBy(event_window(window_size, slide), "shop_id")
    return flatten_window(grouped.agg(*rollup_measures()))


def store_rollup(sales: DataFrame, destination: str) -> DataFrame:
    """Write minute, hour and day totals, per shop and chain-wide, partitioned by grain.

    Sales are scanned once; all coarser aggregates are rolled up from the minute totals.
    """
    grains = [
        F.struct(
            F.lit(name).alias("grain"),
            floor_time("window_start", window_size).alias("window_start"),
        )
        for name, window_size in GRAINS.items()
    ]
    rollup = (
        window_totals(sales, extra=[count_sales_with_cost()])
        .select(
            F.inline(F.array(*grains)), "shop_id", "total_cost", "n_sales", "n_costed"
        )
        .groupingSets(
            [["grain", "window_start", "shop_id"], ["grain", "window_start"]],
            "grain",
            "window_start",
            "shop_id",
        )
        .agg(
            F.when(F.grouping("shop_id") == 1, "chain")
            .otherwise("shop")
            .alias("group_kind"),
            *rollup_measures(),
            F.try_divide(F.sum("total_cost").cast("double"), F.sum("n_costed")).alias(
                "mean_cost"
            ),
        )
        .select(
            "grain",
            "group_kind",
            "window_start",
            "shop_id",
            "total_cost",
            "n_sales",
            "mean_cost",
        )
    )
    return overwrite_partitions(rollup, destination, "grain")


def compute_daily_running_totals(sales: DataFrame) -> DataFrame:
    """Compute minute totals per shop, with running totals that reset at midnight."""
    shop_day_window = Window.partitionBy("shop_id", F.to_date("window_start")).orderBy(
        "window_start"
    )
    return window_totals(sales).select(
        "shop_id",
        "window_start",
        "n_sales",
        "total_cost",
        F.sum("n_sales").over(shop_day_window).alias("day_sales"),
        F.sum("total_cost").over(shop_day_window).alias("day_cost"),
    )


def _is_valid_time_zone(zone_name: Column) -> Column:
    """Check that a name exactly matches an IANA time zone and is also recognized by Spark.

    Spark alone would also accept offsets and ambiguous abbreviations such as ``+01:00`` and ``IST``.
    """
    iana_names = F.split(F.lit(",".join(sorted(available_timezones()))), ",")
    sample_ts_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return (
        F.array_contains(iana_names, zone_name)
        & F.try_make_timestamp(*sample_ts_parts, zone_name).isNotNull()
    )


def compute_totals_by_local_date(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute totals per shop and local date, falling back to UTC without a valid IANA ``time_zone``.

    A minute falls within one local date, so time zones are applied to minute totals, not to each sale.
    """
    shop_zones = shops.filter(_is_valid_time_zone(F.col("time_zone"))).select(
        "shop_id", "time_zone"
    )
    event_time = F.col("transaction_ts")
    minute_start = F.when(
        event_time >= time_literal(_WHOLE_MINUTE_OFFSETS_SINCE),
        floor_time(event_time, MINUTE),
    )
    partial_totals = (
        filter_not_null(sales, "transaction_ts")
        .groupBy("shop_id", minute_start.otherwise(event_time).alias("moment"))
        .agg(*sales_measures())
    )
    time_zone = F.coalesce("time_zone", F.lit("UTC"))
    local_date = F.to_date(F.convert_timezone(F.lit("UTC"), time_zone, "moment"))
    return (
        lookup_join(partial_totals, shop_zones, ["shop_id"], max_rows=shops.count())
        .groupBy(
            "shop_id", local_date.alias("local_date"), time_zone.alias("zone_used")
        )
        .agg(*rollup_measures())
    )
