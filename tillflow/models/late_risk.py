"""Estimate the probability that a sale exceeds the allowed lateness, by shop and time of day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import trunc_div
from tillflow.operators.calendar import last_arrival_date
from tillflow.operators.lookup import lookup_join
from tillflow.operators.records import filter_not_null, deduplicate_records
from tillflow.operators.windows import LATENESS
from tillflow.scratch import materialize

_HOURS_PER_PERIOD = 3

# Prior pseudo-counts that shrink a shop's rate towards the chain's, and a period's towards its shop's.
_SHOP_PRIOR = 30
_PERIOD_PRIOR = 50

# Cap the effective sample size per date, since a single outage makes all sales in a period late.
_EVIDENCE_PER_DATE = 10


def _period_of_day() -> Column:
    return trunc_div(F.hour("transaction_ts"), _HOURS_PER_PERIOD)


def _is_late(lateness: timedelta) -> Column:
    return F.col("received_at") > F.col("transaction_ts") + lateness


@dataclass(frozen=True)
class LateRiskModel:
    """Late-arrival rates at three levels, each shrunk towards the next: period of day, shop and chain."""

    chain_risk: float
    shop_risks: DataFrame
    period_risks: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame, lateness: timedelta = LATENESS) -> LateRiskModel:
        """Fit on deduplicated records with a non-null timestamp and shop. With none, every risk is 0.5."""
        features = {
            "period": _period_of_day(),
            "day": F.to_date("received_at"),
            "late": _is_late(lateness),
        }
        sales_with_features = filter_not_null(
            sales, "transaction_ts", "shop_id"
        ).withColumns(features)
        counts = materialize(
            deduplicate_records(sales_with_features, "shop_id", *features)
            .groupBy("shop_id", "period", "day")
            .agg(F.count("*").alias("n_sales"), F.count_if("late").alias("n_late")),
            "late-counts",
        )
        n_late, n_sales = counts.agg(F.sum("n_late"), F.sum("n_sales")).first()
        chain_risk = ((n_late or 0) + 0.5) / ((n_sales or 0) + 1)

        shop_window = Window.partitionBy("shop_id")
        shop_late_count = F.sum("n_late").over(shop_window) + _SHOP_PRIOR * chain_risk
        daily_stats = counts.withColumn(
            "shop_risk",
            shop_late_count / (F.sum("n_sales").over(shop_window) + _SHOP_PRIOR),
        )

        weight = 1 / (1 + F.col("n_sales") / _EVIDENCE_PER_DATE)
        period_late_count = F.sum(F.col("n_late") * weight) + _PERIOD_PRIOR * F.col(
            "shop_risk"
        )
        period_risk = period_late_count / (
            F.sum(F.col("n_sales") * weight) + _PERIOD_PRIOR
        )
        period_risks = daily_stats.groupBy("shop_id", "period", "shop_risk").agg(
            period_risk.alias("period_risk")
        )
        return cls(
            chain_risk,
            daily_stats.select("shop_id", "shop_risk").distinct(),
            period_risks.drop("shop_risk"),
        )

    def score(self, sales: DataFrame) -> DataFrame:
        """Add ``risk`` to batch or streaming sales, falling back from period to shop to chain level."""
        with_period_risk = lookup_join(
            sales.withColumn("period", _period_of_day()),
            self.period_risks,
            ["shop_id", "period"],
        )
        return (
            lookup_join(with_period_risk, self.shop_risks, ["shop_id"])
            .withColumn(
                "risk", F.coalesce("period_risk", "shop_risk", F.lit(self.chain_risk))
            )
            .drop("period", "period_risk", "shop_risk")
        )


def score_last_day(sales: DataFrame, lateness: timedelta = LATENESS) -> DataFrame:
    """Score each record of the last arrival date with a model fitted on earlier dates."""
    target_date = last_arrival_date(sales)
    model = LateRiskModel.fit(
        sales.filter(F.col("received_at") < target_date), lateness
    )
    last_day_sales = filter_not_null(sales, "transaction_ts", "shop_id").filter(
        F.col("received_at") >= target_date
    )
    scored = model.score(last_day_sales).withColumn("was_late", _is_late(lateness))
    return deduplicate_records(scored, "shop_id", "was_late", "risk")
