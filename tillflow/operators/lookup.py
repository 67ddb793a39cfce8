"""Join a large DataFrame to a much smaller lookup table, by key or by range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.scratch import materialize

# Lookup tables have a few narrow columns, so this many rows take about 200 MB of memory at most.
BROADCAST_ROWS = 2_000_000

# Above the broadcast limit, hot keys are detected by sampling and get one task per _SAMPLED_ROWS_PER_TASK
# sampled rows. A key outside the top _MAX_HOT_KEYS can hold at most 1 / _MAX_HOT_KEYS of all rows.
_SAMPLE_FRACTION = 0.001
_SAMPLED_ROWS_PER_TASK = 100
_MAX_HOT_KEYS = 10_000

# A stream cannot be sampled in advance, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 32

_GRID_COLUMNS = ("_low", "_high", "_n_cells")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to the lookup ``table`` on ``keys`` and an optional ``condition``.

    The table is counted unless the caller guarantees an upper bound with ``max_rows``, so materialize
    it if it is expensive to compute. Up to ``BROADCAST_ROWS`` it is broadcast and ``df`` is not shuffled.
    Above that, the join is salted: entries for hot keys are replicated in proportion to key frequency,
    and each input partition joins to one replica. Adaptive query execution handles any remaining skew.
    """
    if (table.count() if max_rows is None else max_rows) <= BROADCAST_ROWS:
        return _join_on_keys(df, F.broadcast(table), keys, how, condition)
    df, table = _salt_join_inputs(df, table, keys)
    return _join_on_keys(
        df, table.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def _join_on_keys(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _salt_join_inputs(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides such that every row still joins to each matching entry exactly once."""
    if df.isStreaming:
        n_salts = F.lit(_STREAM_SALT_BUCKETS)
    else:
        sampled = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys)
        task_counts = sampled.agg(
            F.ceil(F.count("*") / _SAMPLED_ROWS_PER_TASK).alias("_tasks")
        )
        hot_keys = materialize(
            task_counts.filter("_tasks > 1")
            .orderBy(F.desc("_tasks"))
            .limit(_MAX_HOT_KEYS),
            "hot",
        )
        df, table = (
            _join_on_keys(side, F.broadcast(hot_keys), keys, "left")
            for side in (df, table)
        )
        n_salts = F.coalesce("_tasks", F.lit(1))
    return (
        df.withColumn("_salt", F.spark_partition_id() % n_salts).drop("_tasks"),
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))).drop(
            "_tasks"
        ),
    )


def _cell(value: Column) -> Column:
    return F.zeroifnull(F.width_bucket(value.cast("double"), *_GRID_COLUMNS))


def _explode_grid_cells(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each key's grid columns and explode each range into one row per ``_cell`` it overlaps."""
    upper_bound = F.col("up_to").cast("double")
    finite_bound = F.when(F.abs(upper_bound) < float("inf"), upper_bound)
    grid_aggs = (F.min(finite_bound), F.max(finite_bound), F.count("*"))
    grid = {
        name: value.over(Window.partitionBy(*keys))
        for name, value in zip(_GRID_COLUMNS, grid_aggs)
    }
    first_cell = _cell(F.coalesce("above", F.lit(float("-inf"))))
    last_cell = _cell(F.coalesce("up_to", F.lit(float("inf"))))
    return ranges.withColumns(grid).withColumn(
        "_cell", F.explode(F.sequence(first_cell, last_cell))
    )


def range_lookup_join(
    df: DataFrame, ranges: DataFrame, point: Column, keys: Sequence[str]
) -> DataFrame:
    """Left-join each row to the range that contains ``point``.

    A range is the numeric interval ``above < point <= up_to``, where a null bound means unbounded.
    Ranges with equal keys must not overlap. Joining on the keys alone would compare each row with
    every range for its key. Instead, each key's span is binned into as many equal-width cells as it
    has ranges, and the cell is added to the join key. Each row is then compared with about two ranges,
    and the table at most triples in size. For a stream, the cells are materialized to avoid
    recomputing them in every batch.
    """
    cells = _explode_grid_cells(ranges, keys)
    if df.isStreaming:
        cells = materialize(cells, "bands")
    n_rows, *first_grid = cells.agg(F.count("*"), *map(F.first, _GRID_COLUMNS)).first()
    if keys:
        with_grid = lookup_join(
            df, cells.select(*keys, *_GRID_COLUMNS).distinct(), keys, max_rows=n_rows
        )
    else:
        with_grid = df.withColumns(dict(zip(_GRID_COLUMNS, map(F.lit, first_grid))))
    binned = with_grid.withColumn("_point", point).withColumn(
        "_cell",
        F.when(
            F.col("_point").isNotNull() & ~F.isnan("_point"), _cell(F.col("_point"))
        ),
    )
    in_range = F.expr(
        "(above IS NULL OR above < _point) AND (up_to IS NULL OR _point <= up_to)"
    )
    joined = lookup_join(
        binned,
        cells.drop(*_GRID_COLUMNS),
        [*keys, "_cell"],
        condition=in_range,
        max_rows=n_rows,
    )
    return joined.drop(*_GRID_COLUMNS, "_point", "_cell", "above", "up_to")
