"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every sale."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.records import filter_not_null
from tillflow.sinks.folders import overwrite_date_partitions

# 2**13 hashes per sketch: exact below that many values, and a standard error of 1.1% above.
_SKETCH_LG_NOM_ENTRIES = 13

_COST_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-task frequency sketches are pre-merged in this many groups before one task merges a whole date.
_MERGE_GROUPS = 256


def store_distinct_sketches(sales: DataFrame, destination: str) -> DataFrame:
    """Write distinct-count sketches of records and products per event date and shop; return the table.

    Theta sketches depend only on the set of values, so row order and duplicates do not affect
    their content.
    """
    sketches = (
        filter_not_null(sales, "transaction_ts", "shop_id")
        .groupBy(F.to_date("transaction_ts").alias("event_date"), "shop_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("record_id", _SKETCH_LG_NOM_ENTRIES).alias("sales"),
            F.theta_sketch_agg("product_id", _SKETCH_LG_NOM_ENTRIES).alias("products"),
        )
    )
    return overwrite_date_partitions(sketches, destination, "event_date")


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sales and products over a date and shop cube. A null dimension means all values."""
    return sketches.cube("event_date", "shop_id").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.theta_sketch_estimate(
                F.theta_union_agg(name, _SKETCH_LG_NOM_ENTRIES)
            ).alias(f"distinct_{name}")
            for name in ("sales", "products")
        ),
    )


def estimate_cost_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of finite costs per event date and shop."""
    quantiles = F.percentile_approx(
        "total_cost", list(_COST_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_not_null(sales, "transaction_ts")
        .filter(F.abs("total_cost") < float("inf"))
        .groupBy(F.to_date("transaction_ts").alias("event_date"), "shop_id")
        .agg(F.count("*").alias("n_sales"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(_COST_QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_best_sellers(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all shop-product pairs with at least ``min_share`` of a date's sales, and none below half that.

    A frequent-items sketch with 16 / ``min_share`` counters has an error below a quarter of
    ``min_share``, so the reporting threshold is three quarters of ``min_share``.
    """
    n_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("pair"), F.lit(n_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), F.lit(n_counters)
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("summary"), F.lit(top_k)
    )
    ids = F.split("item", " ").cast("array<bigint>")
    return (
        filter_not_null(sales, "transaction_ts", "shop_id", "product_id")
        .select(
            F.to_date("transaction_ts").alias("event_date"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
            F.concat_ws(" ", "shop_id", "product_id").alias("pair"),
        )
        .groupBy("event_date", "merge_group")
        .agg(F.count("*").alias("day_sales"), partial_sketch.alias("summary"))
        .groupBy("event_date")
        .agg(F.sum("day_sales").alias("day_sales"), merged_sketch.alias("summary"))
        .select("event_date", "day_sales", F.inline(frequent_items))
        .filter(F.col("count") >= 0.75 * min_share * F.col("day_sales"))
        .select(
            "event_date",
            ids[0].alias("shop_id"),
            ids[1].alias("product_id"),
            "day_sales",
            F.col("count").alias("est_sales"),
        )
    )
