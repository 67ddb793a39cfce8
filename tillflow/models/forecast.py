"""Day-ahead forecasts and end-of-hour nowcasts of hourly sales counts per shop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import HOUR
from tillflow.operators.calendar import (
    arrival_dates,
    build_daily_profiles,
    hour_start,
    last_arrival_date,
)
from tillflow.operators.records import filter_not_null
from tillflow.operators.windows import assign_windows


def forecast_last_day(sales: DataFrame, max_deviation: float = 0.2) -> DataFrame:
    """Forecast hourly sales for the last arrival date from earlier dates, alongside the actual counts.

    The forecast is the shop's median count for that hour of the day, which is robust to spikes and
    closures. It is clamped to within a fraction ``max_deviation`` of the mean, because low-volume hours
    have a median of 0, which would badly underestimate the daily total. Training uses only sales that
    were both made and received on the earlier dates.
    """
    dates = arrival_dates(sales)
    target_date = F.lit(dates[-1] if dates else None).cast("date")
    is_known_or_actual = (F.to_date("received_at") < target_date) | (
        F.to_date("transaction_ts") == target_date
    )
    training_count = F.when(F.col("event_date") < target_date, F.col("count"))
    mean = F.avg(training_count)
    forecast = F.greatest(
        mean * (1 - max_deviation),
        F.least(F.median(training_count), mean * (1 + max_deviation)),
    )
    return (
        build_daily_profiles(sales.filter(is_known_or_actual), dates)
        .select("shop_id", "event_date", F.posexplode("counts").alias("hour", "count"))
        .withColumn(
            "n_training", F.sum(training_count).over(Window.partitionBy("shop_id"))
        )
        .filter(F.col("n_training") > 0)
        .groupBy("shop_id", hour_start(target_date, "hour").alias("window_start"))
        .agg(
            F.max_by("count", "event_date").alias("n_sales"), forecast.alias("forecast")
        )
    )


def nowcast_last_day(sales: DataFrame) -> DataFrame:
    """Estimate hourly sales for the last arrival date from those received before each hour ended.

    The on-time count is multiplied by the shop's uplift: the ratio of total to on-time sales
    received on earlier dates, with add-one smoothing so that a new shop has an uplift of 1.
    """
    target_date = last_arrival_date(sales)
    is_on_time = F.col("received_at") < F.col("window_end")
    is_training = F.to_date("received_at") < target_date
    target_hour = F.when(
        F.to_date("window_start") == target_date, F.col("window_start")
    )
    shop_window = Window.partitionBy("shop_id")
    uplift = (F.sum("n_training").over(shop_window) + 1) / (
        F.sum("n_prompt_training").over(shop_window) + 1
    )
    return (
        assign_windows(filter_not_null(sales, "shop_id"), HOUR)
        .groupBy("shop_id", target_hour.alias("window_start"))
        .agg(
            F.count("*").alias("n_sales"),
            F.count_if(is_on_time).alias("n_prompt"),
            F.count_if(is_training).alias("n_training"),
            F.count_if(is_training & is_on_time).alias("n_prompt_training"),
        )
        .withColumn("uplift", uplift)
        .withColumn("estimate", F.col("n_prompt") * F.col("uplift"))
        .filter(F.col("window_start").isNotNull())
        .select("shop_id", "window_start", "n_prompt", "uplift", "estimate", "n_sales")
    )
