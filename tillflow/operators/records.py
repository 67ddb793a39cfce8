"""Record filtering, deduplication and offset helpers shared by the jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import all_not_null


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(all_not_null(*columns))


def deduplicate_records(sales: DataFrame, *columns: str) -> DataFrame:
    """Select ``record_id`` and the given columns, and drop duplicate records.

    Duplicates are identical in every column, so this is a plain hash aggregate that removes most of
    them before the shuffle and carries only the columns the caller needs.
    """
    return sales.select("record_id", *columns).distinct()


def offset_block(offset_col: str = "msg_offset") -> Column:
    """Group offsets into blocks of 2**16 for sorting, since one partition may hold much of its topic."""
    return F.shiftright(offset_col, 16)
