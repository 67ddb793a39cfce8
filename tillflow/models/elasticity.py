"""Estimate the price elasticity of each product's share of sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import trunc_div
from tillflow.functions.money import cents
from tillflow.operators.records import filter_not_null, deduplicate_records


def estimate_elasticity(sales: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit the least-squares slope of log share on log price for each product whose price varied.

    Each event date is one observation: the product's share of that date's records, and its median
    price, which is robust to discounts and mistyped costs. Sales are pre-aggregated by price in
    whole cents, so the median is computed over a few price points rather than individual sales.
    """
    priced_sales = (
        filter_not_null(sales, "transaction_ts", "product_id")
        .withColumn("event_date", F.to_date("transaction_ts"))
        .withColumn(
            "price",
            F.when(
                F.col("amount") > 0, trunc_div(cents("total_cost"), F.col("amount"))
            ),
        )
        .filter(F.col("price") > 0)
    )
    product_day_window = Window.partitionBy("product_id", "event_date")
    cumulative_count = F.sum("count").over(product_day_window.orderBy("price"))
    daily_stats = (
        deduplicate_records(priced_sales, "product_id", "event_date", "price")
        .groupBy("product_id", "event_date", "price")
        .count()
        .withColumn(
            "upper_half",
            2 * cumulative_count >= F.sum("count").over(product_day_window),
        )
        .groupBy("product_id", "event_date")
        .agg(
            F.sum("count").alias("n_sales"),
            F.min(F.when(F.col("upper_half"), F.col("price"))).alias("price"),
        )
        .withColumn(
            "share",
            F.col("n_sales") / F.sum("n_sales").over(Window.partitionBy("event_date")),
        )
    )
    return (
        daily_stats.groupBy("product_id")
        .agg(
            F.count("*").alias("n_days"),
            F.sum("n_sales").alias("n_sales"),
            F.regr_slope(F.log("share"), F.log("price")).alias("elasticity"),
            (F.min("price") < F.max("price")).alias("varied"),
        )
        .filter((F.col("n_days") >= min_days) & F.col("varied"))
        .drop("varied")
    )
