"""Apply the price list to sales, audit sales against it and keep it up to date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.money import cents, from_cents
from tillflow.functions.times import epoch_micros
from tillflow.operators.lookup import lookup_join, range_lookup_join
from tillflow.operators.records import filter_not_null, deduplicate_records
from tillflow.sinks.keyed_table import KeyedTable


def with_list_cost(
    df: DataFrame,
    prices: DataFrame,
    quantity_col: str = "amount",
    name: str = "line_cost",
) -> DataFrame:
    """Add ``unit_price`` and the unrounded cost for ``quantity_col``; both are null for unlisted products."""
    priced = lookup_join(df, prices.select("product_id", "unit_price"), ["product_id"])
    return priced.withColumn(name, F.col("unit_price") * F.col(quantity_col))


def with_effective_price(
    sales: DataFrame, prices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the ``unit_price`` as of each sale's event time; null if unlisted or withdrawn at that time.

    Sales are range-joined to validity periods built from the price list and its changes. For changes
    with the same effective time, the highest ``change_id`` applies because the others get empty periods.
    """
    price_history = changes.unionByName(prices, allowMissingColumns=True)
    history_window = Window.partitionBy("product_id").orderBy(
        "effective_at", "change_id"
    )
    validity_periods = (
        price_history.withColumn("above", epoch_micros("effective_at") - 1)
        .select(
            "product_id",
            "unit_price",
            "above",
            F.lead("above").over(history_window).alias("up_to"),
        )
        .filter("above IS NULL OR up_to IS NULL OR above < up_to")
    )
    return range_lookup_join(
        sales, validity_periods, epoch_micros("transaction_ts"), ["product_id"]
    )


def audit_costs(sales: DataFrame, prices: DataFrame, changes: DataFrame) -> DataFrame:
    """Return records whose cost does not match effective price times quantity, with the mismatch type.

    Deduplication runs on the few mismatches rather than on all sales.
    """
    auditable_sales = filter_not_null(sales, "transaction_ts", "product_id", "amount")
    priced = with_effective_price(auditable_sales, prices, changes)
    expected = cents(F.col("unit_price") * F.col("amount"))
    recorded = cents("total_cost")
    finding = (
        F.when(expected.isNull(), "no_price")
        .when(recorded.isNull(), "no_cost")
        .when(recorded > expected, "over")
        .when(recorded < expected, "under")
    )
    mismatches = priced.filter(~(recorded == expected).eqNullSafe(True))
    return deduplicate_records(
        mismatches, "product_id", "unit_price", "amount", "total_cost"
    ).select(
        "record_id",
        "product_id",
        "unit_price",
        from_cents(expected).alias("expected_cost"),
        from_cents(recorded).alias("recorded_cost"),
        finding.alias("finding"),
    )


def open_price_list(prices: DataFrame, path: str) -> KeyedTable:
    """Open the stored price list, initializing it from ``prices`` on first use."""
    initial_prices = prices.select(
        "product_id",
        "unit_price",
        F.col("unit_price").alias("old_price"),
        F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("effective_at"),
    )
    table = KeyedTable.like(initial_prices, path, ["product_id"])
    table.replace(initial_prices, "initial")
    return table


def apply_price_changes(price_list: KeyedTable, changes: DataFrame, label: str) -> None:
    """Upsert changes into the price list. Ordering, batching and duplicates do not affect the result.

    Each row tracks the change that set it, and a withdrawn product keeps a tombstone row with a null
    price, so a late-arriving older change never overwrites a newer one.
    """
    existing_prices = price_list.read_matching(changes.select("product_id").distinct())
    latest_prices = (
        existing_prices.unionByName(changes, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.max("old_price").alias("old_price"),
            F.max(F.struct("effective_at", "change_id", "unit_price")).alias("winner"),
        )
    )
    price_list.upsert(
        latest_prices.select("product_id", "old_price", "winner.*"), label
    )


def get_current_prices(price_list: KeyedTable) -> DataFrame:
    """Return the stored price list, excluding withdrawn products."""
    return filter_not_null(price_list.read(), "unit_price")
