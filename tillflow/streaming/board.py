"""A live leaderboard of each shop's top products per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.records import filter_not_null
from tillflow.operators.windows import sales_measures
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming.run import Batch, StreamRun

_LEADERBOARD_KEY = ["event_date", "shop_id"]


def _rank_top_products(totals: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy(*_LEADERBOARD_KEY).orderBy(
        F.desc("total_cost"), "product_id"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return (
        filter_not_null(totals, "total_cost")
        .select(*_LEADERBOARD_KEY, rank, "product_id", "total_cost", "n_sales")
        .filter(F.col("place") <= top_n)
    )


def keep_product_board(
    run: StreamRun, sales: DataFrame, destination: str, top_n: int = 3
) -> KeyedTable:
    """Maintain the top products by revenue per event date and shop. Late data is never dropped.

    Refunds can push a product off the leaderboard and later sales can bring it back, so totals for
    all products are stored under the run's checkpoint. Each batch re-ranks only the affected dates
    and shops. The leaderboard is keyed by rank, so an upsert replaces the product at that rank.
    """
    totals = (
        filter_not_null(sales, "transaction_ts", "shop_id", "product_id")
        .groupBy(
            F.to_date("transaction_ts").alias("event_date"), "shop_id", "product_id"
        )
        .agg(*sales_measures())
    )
    product_totals = KeyedTable.like(
        totals, f"{run.checkpoint}/products", [*_LEADERBOARD_KEY, "product_id"]
    )
    leaderboard = KeyedTable.like(
        _rank_top_products(product_totals.read(), top_n),
        destination,
        [*_LEADERBOARD_KEY, "place"],
    )

    def update_leaderboard(batch: Batch) -> None:
        if not product_totals.upsert(batch.rows, batch.label):
            batch.skip()
        affected_keys = (
            product_totals.written_by(batch.label).select(*_LEADERBOARD_KEY).distinct()
        )
        leaderboard.upsert(
            _rank_top_products(product_totals.read_matching(affected_keys), top_n),
            batch.label,
        )
        product_totals.discard_superseded()
        leaderboard.discard_superseded()

    run.each_batch("board", totals, update_leaderboard, "update")
    return leaderboard
