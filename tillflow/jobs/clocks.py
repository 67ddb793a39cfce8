"""Detect persistent clock skew in tills and correct the event times of their sales."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import trunc_div
from tillflow.functions.times import MILLISECOND, MINUTE, floor_time, millis_between
from tillflow.operators.lookup import lookup_join
from tillflow.operators.records import filter_not_null, deduplicate_records
from tillflow.sinks.keyed_table import KeyedTable


def estimate_clock_skew(
    sales_df: DataFrame, min_records: int = 20, min_skew: timedelta = MINUTE
) -> DataFrame:
    """Estimate ``clock_error_ms`` per shop; 0 unless both ``min_records`` and ``min_skew`` are reached.

    Delivery latency only makes a sale look older, so the daily maximum of event time minus arrival time
    approximates the skew. Taking the upper median across days ignores isolated outlier timestamps.
    """
    deduplicated_df = deduplicate_records(
        filter_not_null(sales_df, "shop_id", "transaction_ts"),
        "shop_id",
        "received_at",
        "transaction_ts",
    )
    daily_skew_df = deduplicated_df.groupBy("shop_id", F.to_date("received_at")).agg(
        F.max(millis_between("received_at", "transaction_ts")).alias("lead"),
        F.count("*").alias("n"),
    )
    median = F.sort_array(F.collect_list("lead"))[trunc_div(F.count("*"), 2)]
    shop_skew_df = daily_skew_df.groupBy("shop_id").agg(
        F.sum("n").alias("n_records"), median.alias("estimate_ms")
    )
    is_significant = (shop_skew_df.n_records >= min_records) & (
        F.abs("estimate_ms") >= min_skew // MILLISECOND
    )
    return shop_skew_df.withColumn(
        "clock_error_ms", F.when(is_significant, shop_skew_df.estimate_ms).otherwise(0)
    )


def correct_clocks(sales_df: DataFrame, skew_path: str, sales_path: str) -> DataFrame:
    """Overwrite the clock skew table and the table of deduplicated, corrected sales; return the latter.

    Each record keeps its original timestamp and gains ``clock_error_ms``, ``corrected_ts`` and a
    ``moved`` flag indicating whether the correction shifted it to a different minute.
    """
    skew_df = _overwrite_table(estimate_clock_skew(sales_df), skew_path, "shop_id")
    joined_df = lookup_join(
        sales_df.distinct(), skew_df.select("shop_id", "clock_error_ms"), ["shop_id"]
    )
    corrected_df = (
        joined_df.fillna({"clock_error_ms": 0})
        .withColumn(
            "corrected_ts",
            F.col("transaction_ts") - F.lit(MILLISECOND) * F.col("clock_error_ms"),
        )
        .withColumn(
            "moved",
            ~floor_time("corrected_ts", MINUTE).eqNullSafe(
                floor_time("transaction_ts", MINUTE)
            ),
        )
    )
    return _overwrite_table(corrected_df, sales_path, "record_id")


def _overwrite_table(df: DataFrame, path: str, key: str) -> DataFrame:
    table = KeyedTable.like(df, path, [key])
    table.replace(df, uuid.uuid4().hex)
    return table.read()
