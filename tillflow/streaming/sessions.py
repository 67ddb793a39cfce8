"""Sessionize each shop's sales into periods of continuous activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE, floor_time
from tillflow.operators.records import filter_not_null
from tillflow.operators.windows import sales_measures, rollup_measures
from tillflow.session import cached
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming.run import Batch, StreamRun


def _build_partial_sessions(sales: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each shop's sales into slots of length ``gap``, which cannot span two sessions."""
    return (
        filter_not_null(sales, "transaction_ts", "shop_id")
        .groupBy("shop_id", floor_time("transaction_ts", gap).alias("slot"))
        .agg(
            F.min("transaction_ts").alias("first_sale_at"),
            F.max("transaction_ts").alias("last_sale_at"),
            *sales_measures(),
        )
        .drop("slot")
    )


def _merge_affected_sessions(
    partial_sessions: DataFrame, stored_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return merged sessions with new sales; ``absorbed`` lists the stored start times they supersede."""
    existing = stored_sessions.withColumn("stored_start", F.col("first_sale_at"))
    shop_window = Window.partitionBy("shop_id").orderBy("first_sale_at")
    previous_end = F.max("last_sale_at").over(
        shop_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.unionByName(existing, allowMissingColumns=True)
        .withColumn("after_pause", F.col("first_sale_at") > previous_end + gap)
        .withColumn("session", F.count_if("after_pause").over(shop_window))
        .groupBy("shop_id", "session")
        .agg(
            F.min("first_sale_at").alias("first_sale_at"),
            F.max("last_sale_at").alias("last_sale_at"),
            *rollup_measures(),
            F.array_remove(
                F.collect_list("stored_start"), F.min("first_sale_at")
            ).alias("absorbed"),
            F.bool_or(F.col("stored_start").isNull()).alias("touched"),
        )
        .filter("touched")
    )


def keep_sessions(
    run: StreamRun, sales: DataFrame, destination: str, gap: timedelta = 15 * MINUTE
) -> KeyedTable:
    """Maintain a table of sessions: sequences of a shop's sales that are at most ``gap`` apart.

    Late data is never dropped, and a late sale can merge two sessions. Each batch upserts only the
    affected sessions and deletes those merged into them; the table is the only state. A shop has at
    most one session per ``gap`` of history, regardless of sales volume.
    """
    table = KeyedTable.like(
        _build_partial_sessions(sales, gap), destination, ["shop_id", "first_sale_at"]
    )

    def upsert_sessions(batch: Batch) -> None:
        with cached(_build_partial_sessions(batch.rows, gap)) as partial_sessions:
            stored_sessions = table.read_matching(
                partial_sessions.select("shop_id").distinct()
            )
            with cached(
                _merge_affected_sessions(partial_sessions, stored_sessions, gap)
            ) as sessions:
                superseded_keys = sessions.select(
                    "shop_id", F.explode("absorbed").alias("first_sale_at")
                )
                table.upsert(sessions, batch.label, deleting=superseded_keys)
        table.discard_superseded()

    run.each_batch(
        "sessions",
        sales.select("shop_id", "transaction_ts", "total_cost"),
        upsert_sessions,
    )
    return table
