"""Sales trends: time series, rankings and period-over-period comparisons.

Window functions here run over aggregates, whose row count scales with the date range, not sales volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import DAY, HOUR, MINUTE
from tillflow.operators.calendar import arrival_dates, build_daily_profiles, hour_start
from tillflow.operators.records import filter_not_null
from tillflow.operators.windows import window_totals
from tillflow.scratch import materialize


def build_dense_series(sales: DataFrame, step: timedelta = 15 * MINUTE) -> DataFrame:
    """Build a zero-filled series for each date a shop had sales, forward-filling the last sale time."""
    if DAY % step:
        raise ValueError(f"the step {step} does not divide a day")
    totals = window_totals(
        filter_not_null(sales, "shop_id"),
        step,
        extra=[F.max("transaction_ts").alias("last_sale_at")],
    )
    map_entry = F.struct(
        "window_start", F.struct("n_sales", "total_cost", "last_sale_at")
    )
    step_index = F.explode(F.sequence(F.lit(0), F.lit(DAY // step - 1)))
    start = F.col("event_date").cast("timestamp_ntz") + F.lit(step) * F.col("position")
    running_window = Window.partitionBy("shop_id").orderBy("window_start")
    return (
        totals.groupBy("shop_id", F.to_date("window_start").alias("event_date"))
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("steps"))
        .withColumn("position", step_index)
        .select(
            "shop_id", start.alias("window_start"), F.col("steps")[start].alias("sold")
        )
        .select(
            "shop_id",
            "window_start",
            F.zeroifnull(F.col("sold.n_sales")).alias("n_sales"),
            F.zeroifnull(F.col("sold.total_cost")).alias("total_cost"),
            F.max("sold.last_sale_at").over(running_window).alias("last_sale_at"),
        )
    )


def rank_shops(
    sales: DataFrame, top_n: int = 5, window_size: timedelta = HOUR
) -> DataFrame:
    """Return the ``top_n`` shops by revenue in each window, with their share of total revenue."""
    window = Window.partitionBy("window_start")
    total_revenue = F.sum("total_cost").over(window).cast("double")
    return (
        filter_not_null(
            window_totals(filter_not_null(sales, "shop_id"), window_size), "total_cost"
        )
        .select(
            "window_start",
            F.row_number()
            .over(window.orderBy(F.desc("total_cost"), "shop_id"))
            .alias("place"),
            "shop_id",
            "total_cost",
            "n_sales",
            F.try_divide(F.col("total_cost").cast("double"), total_revenue).alias(
                "cost_share"
            ),
        )
        .filter(F.col("place") <= top_n)
    )


def compare_with_prior_period(
    sales: DataFrame, window_size: timedelta = HOUR, lookback: timedelta = DAY
) -> DataFrame:
    """Compare each shop's windows with those ``lookback`` earlier, including any that fell to zero.

    Windows that start after the last sale are treated as future windows and excluded.
    """
    if lookback % window_size:
        raise ValueError(
            f"{lookback} is not a whole number of windows of {window_size}"
        )
    totals = materialize(
        window_totals(filter_not_null(sales, "shop_id"), window_size), "totals"
    )
    last_window = totals.agg(F.max("window_start")).scalar()
    is_prior = F.col("prior")
    start = F.when(is_prior, F.col("window_start") + lookback).otherwise(
        F.col("window_start")
    )
    change = (F.col("total_cost") - F.col("prior_cost")).cast("double")
    return (
        totals.withColumn("prior", F.explode(F.lit([False, True])))
        .groupBy("shop_id", start.alias("window_start"))
        .agg(
            F.zeroifnull(F.sum(F.when(~is_prior, F.col("n_sales")))).alias("n_sales"),
            F.zeroifnull(F.sum(F.when(is_prior, F.col("n_sales")))).alias(
                "prior_sales"
            ),
            F.zeroifnull(F.sum(F.when(~is_prior, F.col("total_cost")))).alias(
                "total_cost"
            ),
            F.zeroifnull(F.sum(F.when(is_prior, F.col("total_cost")))).alias(
                "prior_cost"
            ),
        )
        .filter(F.col("window_start") <= last_window)
        .withColumn(
            "cost_change", F.when(F.col("prior_cost") > 0, change / F.col("prior_cost"))
        )
    )


def find_anomalous_hours(sales: DataFrame, mad_threshold: float = 5.0) -> DataFrame:
    """Return hours whose sales count is more than ``mad_threshold`` MADs from the shop's baseline.

    The baseline is the median for that hour of day across calendar dates. The median absolute
    deviation (MAD) is floored at 1. Both are robust to outliers such as a sales spike or a closure.
    """
    shop_hour_window = Window.partitionBy("shop_id", "hour")
    deviation = F.col("n_sales") - F.col("usual_sales")
    return (
        build_daily_profiles(sales, arrival_dates(sales))
        .select(
            "shop_id", "event_date", F.posexplode("counts").alias("hour", "n_sales")
        )
        .withColumn("usual_sales", F.median("n_sales").over(shop_hour_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(shop_hour_window))
        .filter(F.abs(deviation) > mad_threshold * F.greatest("spread", F.lit(1.0)))
        .select(
            "shop_id",
            hour_start("event_date", "hour").alias("window_start"),
            "n_sales",
            "usual_sales",
            "spread",
            F.when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )


def smooth_hourly_counts(sales: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Return each shop's hourly counts with their exponentially weighted moving average (EWMA).

    ``alpha`` is the weight of the latest hour. The recurrence is linear, so each date's contribution
    to later dates is a scalar. The EWMA at each midnight is aggregated from those scalars over the
    full history, and seeds that date's hourly values.
    """

    def compute_ewma(counts: Column, initial: Column) -> Column:
        return F.aggregate(
            counts, initial, lambda acc, count: alpha * count + (1 - alpha) * acc
        )

    counts = F.col("counts")
    history_window = Window.partitionBy("shop_id").orderBy("event_date")
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    midnight_ewma = F.aggregate(
        "effects",
        "first_count",
        lambda acc, effect: effect + F.pow(1 - alpha, F.size(counts)) * acc,
    )
    return (
        build_daily_profiles(sales, arrival_dates(sales))
        .withColumn("effect", compute_ewma(counts, F.lit(0.0)))
        .withColumn("effects", F.collect_list("effect").over(preceding_window))
        .withColumn(
            "first_count", F.first(counts[0].cast("double")).over(history_window)
        )
        .withColumn("midnight", midnight_ewma)
        .select("*", F.posexplode(counts).alias("hour", "n_sales"))
        .select(
            "shop_id",
            hour_start("event_date", "hour").alias("window_start"),
            "n_sales",
            compute_ewma(
                F.slice(counts, 1, F.col("hour") + 1), F.col("midnight")
            ).alias("smoothed"),
        )
    )
