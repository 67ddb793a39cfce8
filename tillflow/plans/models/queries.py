"""Weight, segmentation, forecast, risk and elasticity models fitted to ``till_records``."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import elasticity, forecast, late_risk, segments, weights
from tillflow.plans.inputs import output_path
from tillflow.sources.tables import SHOP_PRODUCT_WEIGHTS, TILL_RECORDS


def product_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each shop's observed product mix and its configured weights."""
    planned_weights = SHOP_PRODUCT_WEIGHTS.read(spark, data_dir)
    return weights.measure_mix_drift(
        TILL_RECORDS.read(spark, data_dir), planned_weights
    )


def balance_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the configured product weights to the observed shop and product totals."""
    planned_weights = SHOP_PRODUCT_WEIGHTS.read(spark, data_dir)
    return weights.balance_weights(TILL_RECORDS.read(spark, data_dir), planned_weights)


def fit_feed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feed's three weight tables to the deduplicated sales."""
    sales = TILL_RECORDS.read(spark, data_dir)
    return weights.store_fitted_weights(sales, output_path(spark, "weights"))


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops by product mix into six segments, each of which could share one set of weights."""
    return segments.segment_shops(TILL_RECORDS.read(spark, data_dir))


def forecast_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's hourly sale count for the last day from the preceding days."""
    return forecast.forecast_last_day(TILL_RECORDS.read(spark, data_dir))


def nowcast_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final sale count for each hour of the last day, as of the end of that hour."""
    return forecast.nowcast_last_day(TILL_RECORDS.read(spark, data_dir))


def late_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record from the last day by its risk of exceeding the five-minute lateness limit."""
    return late_risk.score_last_day(TILL_RECORDS.read(spark, data_dir))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's share of sales."""
    return elasticity.estimate_elasticity(TILL_RECORDS.read(spark, data_dir))
