"""Helpers for the calendar of a sales table, defined as its distinct arrival dates.

Arrival times come from one trusted clock, whereas a till's event timestamps can be off by years.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import ColumnOrName, as_column
from tillflow.functions.times import HOUR
from tillflow.operators.records import filter_not_null

HOURS_PER_DAY = 24


def arrival_dates(sales: DataFrame) -> list[date]:
    """Return the sorted arrival dates. Collects one value per day, regardless of sales volume."""
    return sorted(
        row[0] for row in sales.select(F.to_date("received_at")).distinct().collect()
    )


def last_arrival_date(sales: DataFrame) -> Column:
    """Return the latest arrival date as a literal, so it is not recomputed on each use."""
    return F.lit(sales.agg(F.to_date(F.max("received_at"))).first()[0]).cast("date")


def hour_start(day: ColumnOrName, hour: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz") + F.lit(HOUR) * as_column(hour)


def build_daily_profiles(sales: DataFrame, calendar: list[date]) -> DataFrame:
    """Return 24 hourly ``counts`` per calendar ``event_date`` for each shop with a timestamped sale.

    Hours without sales are filled with 0. Sales outside the calendar are not counted, but their shop
    is still included.
    """
    dates = F.lit(calendar).cast("array<date>")
    event_date = F.to_date("transaction_ts")
    hourly_counts = (
        filter_not_null(sales, "transaction_ts", "shop_id")
        .groupBy(
            "shop_id",
            event_date.alias("event_date"),
            F.hour("transaction_ts").alias("hour"),
        )
        .count()
        .groupBy("shop_id", "event_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("hours")
        )
    )
    calendar_entry = F.when(
        F.array_contains(dates, F.col("event_date")), F.struct("event_date", "hours")
    )
    counts = F.array(
        *(F.expr(f"coalesce(hours[{hour}], 0)") for hour in range(HOURS_PER_DAY))
    )
    return (
        hourly_counts.groupBy("shop_id")
        .agg(F.map_from_entries(F.collect_list(calendar_entry)).alias("days"))
        .withColumn("event_date", F.explode(dates))
        .withColumn("hours", F.col("days")[F.col("event_date")])
        .select("shop_id", "event_date", counts.alias("counts"))
    )
