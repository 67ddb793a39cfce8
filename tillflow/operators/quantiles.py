"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import trunc_div
from tillflow.operators.lookup import lookup_join
from tillflow.operators.preceding import Measure, with_preceding_aggregates
from tillflow.scratch import materialize

# Buckets are about one percent wide, so all 64-bit integers fall into fewer than 9,000 of them.
_BUCKETS_PER_LOG_UNIT = 100

# High-magnitude buckets can hold many distinct values, so they are sorted in runs of 2**20.
_RUN_BITS = 20


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    extra: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Return ``n_rows``, a column for each of ``percentiles``, and any ``extra`` measures per group.

    The Nth percentile is the smallest value with at least N percent of the group's rows at or below
    it. Values must be non-null integers. Null keys form their own groups.

    Spark's ``percentile`` collects all distinct values of a group in one task. Instead, a first pass
    builds a logarithmic histogram to find the bucket containing each target rank, and a second pass
    counts individual values in only those buckets. Both passes aggregate before the shuffle.
    """
    measures = {"n_rows": (F.sum, F.lit(1)), **(extra or {})}
    magnitude = F.floor(
        F.log1p(F.abs(F.col(value_col).cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.withColumns(
        {
            "_group": F.struct(*keys),
            "_bucket": F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude),
        }
    )

    group_window = Window.partitionBy("_group")
    ranks = {
        name: trunc_div(F.col("n_rows") * percent + 99, 100)
        for name, percent in percentiles.items()
    }
    contains_target_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank - F.col("_below")).between(1, F.col("_size")),
    )
    target_buckets = (
        bucketed.groupBy("_group", "_bucket")
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in measures.items()
            )
        )
        .withColumn("_size", F.col("n_rows"))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy("_bucket")) - F.col("_size"),
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in measures.items()
            }
        )
        .filter(contains_target_rank)
    )

    bucket_key = ["_group", "_bucket"]
    value_counts = (
        lookup_join(
            bucketed.select(*bucket_key, value_col),
            materialize(target_buckets, "buckets"),
            bucket_key,
            "inner",
        )
        .groupBy(*bucket_key, "_below", *measures, value_col)
        .count()
    )
    running_counts = with_preceding_aggregates(
        materialize(value_counts, "values"),
        bucket_key,
        [value_col],
        F.shiftright(value_col, _RUN_BITS),
        {"_before": (F.sum, F.col("count"))},
    )
    return (
        running_counts.withColumn(
            "_reached", F.col("_below") + F.zeroifnull("_before") + F.col("count")
        )
        .groupBy("_group", *measures)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
        .select("_group.*", *measures, *percentiles)
    )
