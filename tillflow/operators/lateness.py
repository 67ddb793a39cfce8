"""Simulate a watermark over stored records without running a stream.

Structured Streaming records a batch's maximum event time when the batch ends, uses it to close
windows in the next batch, and uses it to drop late records from the batch after that. Each record
is therefore compared with the maximum event time two or more batches earlier, the high-water mark.
It is dropped if its window ends at or before the high-water mark minus the lateness limit. A record
with an older event time is still kept as long as its window is open.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import floor_div
from tillflow.functions.times import (
    MICROSECOND,
    MINUTE,
    epoch_micros,
    floor_time,
    interval_text,
)
from tillflow.operators.lookup import lookup_join
from tillflow.operators.windows import LATENESS
from tillflow.scratch import materialize

# A page of _PAGE_BATCHES high-water marks uses about as much memory as _ROWS_PER_PAGE narrow lookup rows.
_PAGE_BATCHES = 64
_ROWS_PER_PAGE = 6


def with_batch_start(
    sales: DataFrame, arrival_col: str, batch_interval: timedelta
) -> DataFrame:
    """Add ``batch_start`` from a tumbling window over ``arrival_col``, which must not be null."""
    return sales.withColumn(
        "batch_start", F.window(arrival_col, interval_text(batch_interval))["start"]
    )


def greatest_before(
    batched: DataFrame, lag: int, values: Mapping[str, Column]
) -> DataFrame:
    """Return one row per non-empty batch, with the maximum values ``lag`` or more batches earlier.

    The running maximum is computed over per-batch aggregates rather than records, partitioned by day.
    Only the few batches at day boundaries are sorted globally, to propagate it across days.
    """
    batches = batched.groupBy("batch_start").agg(
        *(F.max(values[name]).alias(name) for name in values)
    )
    day = F.to_date("batch_start")
    day_window = Window.partitionBy(day).orderBy("batch_start")
    lagged_frame = (Window.unboundedPreceding, -lag)
    daily = batches.select(
        "batch_start",
        day.alias("day"),
        F.row_number().over(day_window).alias("place"),
        F.lead("batch_start", lag).over(day_window).isNull().alias("ends_day"),
        F.struct(*(F.max(name).over(day_window).alias(name) for name in values)).alias(
            "so_far"
        ),
        *(
            F.max(name).over(day_window.rowsBetween(*lagged_frame)).alias(name)
            for name in values
        ),
    )
    begins_day = F.col("place") <= lag
    global_window = Window.orderBy("batch_start").rowsBetween(*lagged_frame)
    prior_max = F.struct(
        *(F.max(f"so_far.{name}").over(global_window).alias(name) for name in values)
    )
    boundaries = daily.filter(begins_day | F.col("ends_day")).select(
        "day", "place", prior_max.alias("earlier")
    )
    keyed = daily.withColumn("place", F.least("place", F.lit(lag)))
    maxima = (F.greatest(name, f"earlier.{name}").alias(name) for name in values)
    return materialize(
        keyed.join(boundaries, ["day", "place"]).select("batch_start", *maxima),
        "batches",
    )


def with_high_water_mark(
    sales: DataFrame, arrival_col: str, batch_interval: timedelta
) -> DataFrame:
    """Add ``batch_start`` and that batch's ``high_water`` mark to every row.

    The marks of consecutive batches are packed into arrays. This keeps three years of five-second
    batches small enough to broadcast, so the join does not shuffle the sales.
    """
    batched = with_batch_start(sales, arrival_col, batch_interval)
    batch_index = floor_div(epoch_micros("batch_start"), batch_interval // MICROSECOND)
    page = floor_div(batch_index, _PAGE_BATCHES)
    page_offset = F.pmod(batch_index, F.lit(_PAGE_BATCHES)).cast("int")
    pages = (
        greatest_before(batched, 2, {"high_water": F.col("transaction_ts")})
        .groupBy(page.alias("_page"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(page_offset, "high_water"))
            ).alias("_marks")
        )
    )
    offsets = F.sequence(F.lit(0), F.lit(_PAGE_BATCHES - 1))
    page_arrays = pages.withColumn(
        "_marks", F.transform(offsets, lambda offset: F.col("_marks")[offset])
    )
    equivalent_rows = pages.count() * _ROWS_PER_PAGE
    joined = lookup_join(
        batched.withColumn("_page", page),
        page_arrays,
        ["_page"],
        max_rows=equivalent_rows,
    )
    return joined.withColumn("high_water", F.get("_marks", page_offset)).drop(
        "_page", "_marks"
    )


def late_limits(
    high_water_mark: Column, window_duration: timedelta, lateness: timedelta
) -> dict[str, Column]:
    """Return a batch's watermark (``late_limit``) and its oldest open window's start (``open_from``)."""
    watermark = high_water_mark - lateness
    return {
        "late_limit": watermark,
        "open_from": floor_time(watermark, window_duration),
    }


def lateness_status() -> Column:
    """Classify a row against its batch's ``late_limits`` as no_time, dropped, late_kept or on_time."""
    event_time = F.col("transaction_ts")
    return (
        F.when(event_time.isNull(), "no_time")
        .when(event_time < F.col("open_from"), "dropped")
        .when(event_time < F.col("late_limit"), "late_kept")
        .otherwise("on_time")
    )


def classify_lateness(
    sales: DataFrame,
    arrival_col: str,
    batch_interval: timedelta,
    window_duration: timedelta = MINUTE,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Add ``batch_start``, ``late_limit`` and ``status`` to every row."""
    with_marks = with_high_water_mark(sales, arrival_col, batch_interval)
    with_limits = with_marks.withColumns(
        late_limits(F.col("high_water"), window_duration, lateness)
    )
    return with_limits.withColumn("status", lateness_status()).drop(
        "high_water", "open_from"
    )
