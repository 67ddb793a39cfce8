"""Queries that price sales, audit recorded costs and update the price list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import cast_decimals_to_double
from tillflow.jobs import pricing
from tillflow.plans.inputs import output_path
from tillflow.sources.tables import PRICE_CHANGES, PRODUCT_PRICES, TILL_RECORDS


def line_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's cost from the price list and flag sales of unpriced products."""
    sales = TILL_RECORDS.read(spark, data_dir)
    prices = PRODUCT_PRICES.read(spark, data_dir)
    is_unpriced = F.col("unit_price").isNull().alias("unpriced")
    return pricing.with_list_cost(sales, prices).select(
        "record_id", "product_id", "amount", "unit_price", "line_cost", is_unpriced
    )


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose recorded cost differs from the effective unit price times the quantity."""
    input_dfs = (
        table.read(spark, data_dir)
        for table in (TILL_RECORDS, PRODUCT_PRICES, PRICE_CHANGES)
    )
    return cast_decimals_to_double(pricing.audit_costs(*input_dfs))


def merge_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored price list after merging a change feed with duplicate and out-of-order records."""
    prices = PRODUCT_PRICES.read(spark, data_dir)
    price_list = pricing.open_price_list(prices, output_path(spark, "price-list"))
    pricing.apply_price_changes(
        price_list, PRICE_CHANGES.read(spark, data_dir), "all-changes"
    )
    return pricing.get_current_prices(price_list)
