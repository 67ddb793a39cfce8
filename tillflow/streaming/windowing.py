"""Watermarks and event-time windows.

Spark only supports watermarks on timezone-aware timestamps and initializes them to 1970-01-01. Sales
from a till whose clock was reset to that date would be dropped before the watermark first advanced.
Event times are therefore shifted forward by exactly 2,000 years within a stream, and back on output.
Spark's progress reports show the shifted times: a watermark of 4024-10-21 08:45 means 2024-10-21 08:45.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import ColumnOrName
from tillflow.functions.times import (
    MICROSECOND,
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    interval_text,
)
from tillflow.operators.windows import LATENESS, flatten_window, sales_measures

_EVENT_TIME_SHIFT = date(3970, 1, 1) - date(1970, 1, 1)


def with_watermark(
    df: DataFrame, lateness: timedelta, time_col: str = "transaction_ts"
) -> DataFrame:
    """Apply the event-time shift to ``time_col`` and watermark it with a delay of ``lateness``."""
    shifted_time = F.timestamp_micros(
        epoch_micros(time_col) + _EVENT_TIME_SHIFT // MICROSECOND
    )
    return df.withColumn(time_col, shifted_time).withWatermark(
        time_col, interval_text(lateness)
    )


def plain_time(shifted_time: ColumnOrName) -> Column:
    """Restore the original timestamp by reversing the shift applied by ``with_watermark``."""
    return from_epoch_micros(
        F.unix_micros(shifted_time) - _EVENT_TIME_SHIFT // MICROSECOND
    )


@dataclass(frozen=True)
class Windowing:
    """Event-time windows with duration ``length``, interval ``slide`` and watermark delay ``lateness``."""

    length: timedelta = MINUTE
    slide: timedelta | None = None
    lateness: timedelta = LATENESS

    def watermark(self, sales: DataFrame) -> DataFrame:
        return with_watermark(sales, self.lateness)

    def window(self, time_col: str = "transaction_ts") -> Column:
        """Return epoch-aligned windows over a watermarked timestamp, or a shorter window built on one."""
        slide = self.slide or self.length
        return F.window(
            time_col,
            *map(interval_text, (self.length, slide, _EVENT_TIME_SHIFT % slide))
        )

    def totals(self, watermarked_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate revenue, sales count and any ``extra_aggs`` per window and shop."""
        grouped = watermarked_sales.groupBy(self.window(), "shop_id")
        return flatten_window(grouped.agg(*sales_measures(), *extra_aggs), plain_time)


MINUTE_WINDOWS = Windowing()
