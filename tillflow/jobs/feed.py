"""Producer-side transformations from ticks and drafts to priced sales and outgoing messages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE, time_text
from tillflow.functions.wire import encode_sale
from tillflow.jobs.pricing import with_list_cost
from tillflow.operators.draws import weighted_choice
from tillflow.operators.lookup import lookup_join
from tillflow.sources import tables

# Producer rates: sales per tick in normal operation, and tick intervals in late-data test mode.
SALES_PER_TICK = 10
DRILL_LATE_EVERY = 42
DRILL_PAIR_EVERY = 6
BACKDATE_INTERVAL = 5 * MINUTE


class FeedTables(NamedTuple):
    """Reference tables that configure a feed: three weight tables and the price list."""

    shops: DataFrame
    products: DataFrame
    amounts: DataFrame
    prices: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, weights_dir: str | None = None
    ) -> FeedTables:
        """Read the tables from ``data_dir``; ``weights_dir`` can supply other weights, such as fitted ones."""
        weights_dir = weights_dir or data_dir
        return cls(
            tables.SHOP_WEIGHTS.read(spark, weights_dir),
            tables.SHOP_PRODUCT_WEIGHTS.read(spark, weights_dir),
            tables.AMOUNT_WEIGHTS.read(spark, weights_dir),
            tables.PRODUCT_PRICES.read(spark, data_dir),
        )


def _backdate_if_late(time_col: str) -> Column:
    return F.when(F.col("is_late"), F.col(time_col) - BACKDATE_INTERVAL).otherwise(
        F.col(time_col)
    )


def expand_ticks(ticks: DataFrame) -> DataFrame:
    """Explode each tick into one row per sale, with its event time.

    A normal tick produces ten sales. In late-data test mode every 42nd tick produces one backdated
    sale, any other 6th tick produces two on-time sales, and the rest produce none.
    """
    is_test_mode = F.coalesce("test_mode", F.lit(False))
    is_late = is_test_mode & (F.col("tick_no") % DRILL_LATE_EVERY == 0)
    n_slots = (
        F.when(~is_test_mode, SALES_PER_TICK)
        .when(is_late, 1)
        .when(F.col("tick_no") % DRILL_PAIR_EVERY == 0, 2)
    )
    return (
        ticks.withColumn("is_late", is_late)
        .withColumn("event_ts", _backdate_if_late("tick_at"))
        .withColumn("time_text", time_text("event_ts"))
        .withColumn("slot", F.explode(F.sequence(F.lit(1), n_slots)))
        .select("tick_id", "slot", "is_late", "event_ts", "time_text")
    )


def assign_shop(drafts: DataFrame, shop_weights: DataFrame) -> DataFrame:
    return weighted_choice(drafts, "shop_draw", shop_weights, "shop_id")


def assign_product(drafts: DataFrame, product_weights: DataFrame) -> DataFrame:
    """Sample a product for each draft using the weights of its already assigned shop."""
    return weighted_choice(
        drafts, "product_draw", product_weights, "product_id", within=["shop_id"]
    )


def assign_amount(drafts: DataFrame, amount_weights: DataFrame) -> DataFrame:
    return weighted_choice(drafts, "amount_draw", amount_weights, "amount")


def explain_product_choice(
    drafts: DataFrame, shop_weights: DataFrame, product_weights: DataFrame
) -> DataFrame:
    """Return each draft's shop, product and status: no_shop, no_weights, no_product or assigned."""
    shops_with_weights = product_weights.select(
        "shop_id", F.lit(True).alias("has_weights")
    ).distinct()
    status = (
        F.when(F.col("shop_id").isNull(), "no_shop")
        .when(F.col("has_weights").isNull(), "no_weights")
        .when(F.col("product_id").isNull(), "no_product")
        .otherwise("assigned")
    )
    assigned = assign_product(assign_shop(drafts, shop_weights), product_weights)
    return lookup_join(
        assigned, shops_with_weights, ["shop_id"], max_rows=product_weights.count()
    ).select("draft_id", "shop_id", "product_id", status.alias("status"))


def build_sales(drafts: DataFrame, feed: FeedTables) -> DataFrame:
    """Add the five sale columns and a ``problem`` column to batch or streaming drafts.

    ``problem`` is the first of no_shop, no_product, no_amount and no_price that applies, or null.
    """
    assigned = assign_shop(drafts, feed.shops)
    assigned = assign_amount(assign_product(assigned, feed.products), feed.amounts)
    problem = (
        F.when(F.col("shop_id").isNull(), "no_shop")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("amount").isNull(), "no_amount")
        .when(F.col("unit_price").isNull(), "no_price")
    )
    return with_list_cost(assigned, feed.prices, name="total_cost").withColumns(
        {"transaction_ts": _backdate_if_late("drafted_at"), "problem": problem}
    )


def build_outgoing_messages(
    sales: DataFrame, source_id_col: str, sent_at_col: str
) -> DataFrame:
    """Serialize sales as wire-format messages for a topic's ``send``."""
    return sales.select(
        F.col(source_id_col).alias("source_id"),
        F.col(sent_at_col).alias("sent_at"),
        encode_sale().alias("msg_value"),
    )
