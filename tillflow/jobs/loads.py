"""Maintain hourly totals incrementally from daily loads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import plus
from tillflow.functions.times import HOUR
from tillflow.operators.records import deduplicate_records
from tillflow.operators.windows import TOTALS_KEY, window_totals
from tillflow.sinks.keyed_table import KeyedTable

_MERGE_FUNCTIONS = {
    "total_cost": plus,
    "n_sales": plus,
    "n_loads": plus,
    "last_load": F.greatest,
}


def filter_by_load_date(sales: DataFrame, load_date: date) -> DataFrame:
    """Return the sales received on ``load_date``, as input files may also contain other dates."""
    return sales.filter(F.to_date("received_at") == F.lit(load_date))


def _aggregate_load(load: DataFrame, load_date: date | None) -> DataFrame:
    deduplicated = deduplicate_records(load, "transaction_ts", "shop_id", "total_cost")
    return (
        window_totals(deduplicated, HOUR)
        .drop("window_end")
        .withColumns(
            {
                "n_loads": F.lit(1).cast("long"),
                "last_load": F.lit(load_date).cast("date"),
            }
        )
    )


def open_hourly_totals(sales: DataFrame, path: str) -> KeyedTable:
    """Open the per-shop hourly totals table, deriving its schema from ``sales``. A new table is empty."""
    return KeyedTable.like(_aggregate_load(sales, None), path, TOTALS_KEY)


def apply_load(totals: KeyedTable, load: DataFrame, load_date: date) -> bool:
    """Merge one arrival date's records unless that load was already applied. Return True if merged.

    Only the hours affected by the load are written, regardless of their age. Duplicates have the same
    arrival time and therefore the same load, so deduplicating within each load is sufficient.
    """
    return totals.merge(
        _aggregate_load(load, load_date), f"load-{load_date}", _MERGE_FUNCTIONS
    )
