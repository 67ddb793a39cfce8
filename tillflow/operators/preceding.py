"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add aggregates over all preceding rows in each row's group; null for the first row.

    A window over ``keys`` would sort a whole group in one task. Instead, groups are split by
    ``block``, which must be non-decreasing when sorted by ``order_by``. Each block is aggregated to
    one row, and running aggregates are computed over those rows. Each block is then sorted separately,
    with a leading seed row holding the aggregates of all earlier blocks. ``df`` is read twice, so
    materialize it if it is expensive to compute.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_real", *order_by)
        .rowsBetween(*preceding_frame)
    )
    aggregates = {name: agg_func(name) for name, (agg_func, _) in measures.items()}

    with_blocks = df.withColumns(
        {
            "_block": block,
            "_real": F.lit(True),
            **{name: measure[1] for name, measure in measures.items()},
        }
    )
    seed_rows = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in aggregates.items()}
        )
        .withColumn("_real", F.lit(False))
    )
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(preceding_rows) for name, expr in aggregates.items()}
        )
        .filter("_real")
        .drop("_block", "_real")
    )


def assign_balanced_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into evenly sized blocks and materialize them with a non-decreasing ``block``.

    Use this for sort orders with no natural block of bounded size. ``order_by`` should uniquely
    identify each row. ``df`` is read twice, first to sample the partition boundaries.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "block", F.spark_partition_id()
    )
    return materialize(partitioned, "blocks")
