"""Event-time windows over sales, for both batch and streaming DataFrames."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.money import cents, money_sum
from tillflow.functions.times import MINUTE, interval_text

LATENESS = 5 * MINUTE
TOTALS_KEY = ("window_start", "shop_id")


def sales_measures() -> list[Column]:
    """Return aggregates for exact revenue and sale count. The count includes sales without a cost."""
    return [money_sum("total_cost").alias("total_cost"), F.count("*").alias("n_sales")]


def count_sales_with_cost() -> Column:
    """Return an aggregate that counts the sales contributing to revenue."""
    return F.count(cents("total_cost")).alias("n_costed")


def rollup_measures() -> list[Column]:
    """Return aggregates that roll up revenue and sale count from finer-grained totals."""
    return [F.sum("total_cost").alias("total_cost"), F.sum("n_sales").alias("n_sales")]


def event_window(window_duration: timedelta, slide: timedelta | None = None) -> Column:
    """Return a half-open, epoch-aligned window column. Selecting it drops sales with a null event time."""
    return F.window(
        "transaction_ts",
        interval_text(window_duration),
        interval_text(slide or window_duration),
    )


def flatten_window(
    df: DataFrame, get_bound: Callable[[str], Column] = F.col
) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    start = get_bound("window.start")
    end = get_bound("window.end")
    return df.select(start.alias("window_start"), end.alias("window_end"), "*").drop(
        "window"
    )


def assign_windows(
    sales: DataFrame,
    window_duration: timedelta = MINUTE,
    slide: timedelta | None = None,
) -> DataFrame:
    """Return one row for each timestamped sale and each window that contains it."""
    return flatten_window(
        sales.withColumn("window", event_window(window_duration, slide))
    )


def window_totals(
    sales: DataFrame,
    window_duration: timedelta = MINUTE,
    slide: timedelta | None = None,
    keys: Sequence[str] = ("shop_id",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute revenue, sale count and any ``extra`` aggregates, grouped by window and ``keys``.

    Partial aggregation runs before the single shuffle, so even a high-volume shop shuffles only one
    row per window and task.
    """
    grouped = sales.groupBy(event_window(window_duration, slide), *keys)
    return flatten_window(grouped.agg(*sales_measures(), *extra))
