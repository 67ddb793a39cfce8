"""SparkSession creation and context managers for temporary configuration and caching."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Split even small inputs across cores. Use when processing cost far outweighs file open cost.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def get_session(app_name: str = "tillflow") -> SparkSession:
    """Get or create the session. The master, resources and shared folder come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def config_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``configured``, but values already set on the session take precedence."""
    return configured(
        spark, {key: spark.conf.get(key, None) or settings[key] for key in settings}
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block, allowing AQE to coalesce its partitions."""
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with config_defaults(df.sparkSession, {config_key: "true"}):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
