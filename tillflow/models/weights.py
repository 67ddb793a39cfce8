"""Measure drift between the feed's weight tables and observed sales, and refit or rebalance them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.records import filter_not_null, deduplicate_records
from tillflow.scratch import materialize
from tillflow.sources.tables import AMOUNT_WEIGHTS, SHOP_PRODUCT_WEIGHTS, SHOP_WEIGHTS

_CELL_KEY = ["shop_id", "product_id"]
_SWEEPS_PER_PLAN = 10


def count_product_sales(sales: DataFrame) -> DataFrame:
    """Return ``n_sold`` per shop and product. Output size depends on the assortment, not sales volume."""
    return (
        filter_not_null(sales, *_CELL_KEY)
        .groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("n_sold"))
    )


def measure_mix_drift(sales: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the total variation distance between observed and planned mix for each shop with sales."""
    shop_window = Window.partitionBy("shop_id")
    n_sold = F.zeroifnull("n_sold")
    weight = F.zeroifnull("weight")
    distance = F.sum(F.abs(n_sold / F.col("n_sales") - weight)) / 2
    return (
        count_product_sales(sales)
        .join(weights, _CELL_KEY, "full")
        .withColumn("n_sales", F.sum("n_sold").over(shop_window))
        .filter(F.col("n_sales") > 0)
        .groupBy("shop_id", "n_sales")
        .agg(
            F.when(F.count("weight") > 0, distance).alias("drift"),
            F.sum(F.when(weight > 0, 0).otherwise(n_sold)).alias("n_unplanned"),
            F.count_if((weight > 0) & (n_sold == 0)).alias("n_unsold"),
        )
    )


def fit_weights(sales: DataFrame) -> DataFrame:
    """Compute the observed shares of shops, of products within each shop, and of item counts.

    Cumulative weights are derived from cumulative counts, so the last one is exactly 1.
    """
    valid_sales = filter_not_null(sales, *_CELL_KEY).filter(F.col("amount") > 0)
    choices = F.expr(
        "stack(3, 'shop', NULL, shop_id, 'product', shop_id, product_id,"
        " 'amount', NULL, bigint(amount))"
    )
    distribution_window = Window.partitionBy("kind", "shop_id")
    total = F.sum("n_sales").over(distribution_window)
    return (
        deduplicate_records(valid_sales, *_CELL_KEY, "amount")
        .groupBy(*_CELL_KEY, "amount")
        .count()
        .select(choices.alias("kind", "shop_id", "choice"), "count")
        .groupBy("kind", "shop_id", "choice")
        .agg(F.sum("count").alias("n_sales"))
        .withColumn("weight", F.col("n_sales") / total)
        .withColumn(
            "running_weight",
            F.sum("n_sales").over(distribution_window.orderBy("choice")) / total,
        )
    )


def store_fitted_weights(sales: DataFrame, weights_dir: str) -> DataFrame:
    """Fit the weights, write them as three new feed tables, and return the fitted weights."""
    fitted = materialize(fit_weights(sales), "fitted-weights")
    table_specs = {
        "shop": (
            SHOP_WEIGHTS,
            ["choice AS shop_id", "weight", "string(NULL) AS time_zone"],
        ),
        "product": (
            SHOP_PRODUCT_WEIGHTS,
            ["shop_id", "choice AS product_id", "weight"],
        ),
        "amount": (AMOUNT_WEIGHTS, ["choice AS amount", "weight"]),
    }
    for kind, (table, columns) in table_specs.items():
        weights = fitted.filter(F.col("kind") == kind).selectExpr(*columns)
        table.check(weights).write.parquet(table.path(weights_dir))
    return fitted


def balance_weights(
    sales: DataFrame, weights: DataFrame, sweeps: int = 10
) -> DataFrame:
    """Rescale the planned weights towards the observed product and shop totals.

    Uses iterative proportional fitting: each sweep scales the shop-product cells to the product
    totals, then to the shop totals. Only cells with a positive weight are included, so each shop
    keeps its assortment. Sales are aggregated once, and the sweeps run only over the cells.
    """
    product_window = Window.partitionBy("product_id")
    shop_window = Window.partitionBy("shop_id")
    expected = F.col("expected_sales")
    cells = (
        weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
        .join(count_product_sales(sales), _CELL_KEY, "left")
        .withColumn("shop_target", F.sum(F.zeroifnull("n_sold")).over(shop_window))
        .withColumn(
            "product_target", F.sum(F.zeroifnull("n_sold")).over(product_window)
        )
        .select(
            *_CELL_KEY,
            "shop_target",
            "product_target",
            F.col("weight").alias("expected_sales")
        )
    )
    scaling_steps = [
        F.zeroifnull(
            F.try_divide(expected, F.sum(expected).over(window)) * F.col(target)
        )
        for window, target in (
            (product_window, "product_target"),
            (shop_window, "shop_target"),
        )
    ]
    for sweep in range(sweeps):
        if sweep and sweep % _SWEEPS_PER_PLAN == 0:
            cells = materialize(cells, "balanced-cells")
        for scaled in scaling_steps:
            cells = cells.withColumn("expected_sales", scaled)
    return cells.select(
        *_CELL_KEY, expected, F.try_divide(expected, "shop_target").alias("new_weight")
    )
