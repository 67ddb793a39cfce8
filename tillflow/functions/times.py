"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format``, ``timestampdiff`` and casts interpret these values in the session time
zone, shifting them by an hour in a DST gap. The functions here are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.columns import ColumnOrName, as_column, floor_div, trunc_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp format that senders use in messages and logs.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_OF_DAY_PATTERN = r"\d\d:\d\d:\d\d\.\d{3}"

_EPOCH = datetime(1970, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_text(length: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{length // MICROSECOND} microseconds"


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return trunc_div(as_column(timestamp) - time_literal(_EPOCH), MICROSECOND)


def from_epoch_micros(micros: Column) -> Column:
    return time_literal(_EPOCH) + F.lit(MICROSECOND) * micros


def floor_time(timestamp: ColumnOrName, length: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned window; unlike ``window``, this keeps nulls."""
    micros = epoch_micros(timestamp)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(length // MICROSECOND)))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded towards negative infinity."""
    micros = trunc_div(as_column(end) - as_column(start), MICROSECOND)
    return floor_div(micros, 1000)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def time_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp with the senders' ``TIME_FORMAT``, truncating to milliseconds."""
    timestamp = as_column(timestamp)
    return F.when(
        timestamp.isNotNull(),
        F.to_csv(F.struct(timestamp), {"timestampNTZFormat": TIME_FORMAT}),
    )
