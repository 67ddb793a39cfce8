"""Weighted sampling from stored uniform draws, so reruns are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.lookup import range_lookup_join


def cumulative_weight_ranges(
    weights: DataFrame, choice_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the range ``above < draw <= up_to`` that selects each entry of a weight table.

    Weights are summed sequentially in ascending order of ``choice_col``, so a draw exactly on a
    boundary always selects the same entry. An entry that does not increase the cumulative weight is
    never selected, unless it is the first.
    """
    window = Window.partitionBy(*within).orderBy(choice_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        weights.select(
            *within, choice_col, F.sum("weight").over(cumulative_window).alias("up_to")
        )
        .filter(~F.isnan("up_to"))
        .withColumn("above", F.max("up_to").over(preceding_window))
        .filter(F.col("above").isNull() | (F.col("above") < F.col("up_to")))
    )


def weighted_choice(
    df: DataFrame,
    draw_col: str,
    weights: DataFrame,
    choice_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``choice_col``: the first entry whose cumulative weight is at least the row's draw.

    With ``within``, only entries that match the row on those columns are considered. Weights are
    not normalized: a draw above every cumulative weight yields null, as does a null or NaN draw.
    """
    return range_lookup_join(
        df,
        cumulative_weight_ranges(weights, choice_col, within),
        F.col(draw_col),
        within,
    )
