"""Find each shop's busiest time span per day. Spans can start at any sale and need not be clock-aligned.

Time is split into buckets that evenly divide the span. A bucket's "run" is the consecutive buckets
covering one span length from its start. A span starting at an offset in a bucket contains that run,
minus the bucket's sales before the offset, plus the sales before the same offset in the bucket after
the run. Bucket totals therefore give lower and upper bounds for every span, so individual sales are
needed only for the few candidate buckets left after pruning.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import trunc_div
from tillflow.functions.times import DAY, MICROSECOND, MINUTE, epoch_micros
from tillflow.operators.lookup import lookup_join
from tillflow.operators.preceding import with_preceding_aggregates
from tillflow.operators.records import filter_not_null
from tillflow.operators.windows import (
    assign_windows,
    count_sales_with_cost,
    sales_measures,
    window_totals,
)
from tillflow.scratch import materialize

_BUCKETS_PER_SPAN = 10

# Buckets can be heavily skewed, so each is sorted in blocks of 2**16 microseconds.
_BLOCK_BITS = 16

_MEASURES = ("n_sales", "n_costed", "total_cost")


def _find_candidate_buckets(sales: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Return the buckets in which a date's peak span could start, with the measures of their runs.

    Each date is evaluated independently, including the buckets just after its end.
    """
    bucket_start = F.col("window_start")
    dates = F.array_distinct(
        F.array(
            F.to_date(bucket_start),
            F.to_date(bucket_start - bucket_size * _BUCKETS_PER_SPAN),
        )
    )
    shop_day_window = Window.partitionBy("shop_id", "date")

    def rolling_sum(name: str, n_buckets: int) -> Column:
        def cumulative_sum(end_offset: int) -> Column:
            frame = shop_day_window.orderBy("number").rangeBetween(
                Window.unboundedPreceding, end_offset
            )
            return F.zeroifnull(F.sum(name).over(frame))

        return cumulative_sum(n_buckets - 1) - cumulative_sum(-1)

    return (
        window_totals(sales, bucket_size, extra=[count_sales_with_cost()])
        .withColumn(
            "number", trunc_div(epoch_micros(bucket_start), bucket_size // MICROSECOND)
        )
        .withColumn("date", F.explode(dates))
        .select(
            "shop_id",
            "date",
            bucket_start.alias("run_start"),
            rolling_sum("n_sales", _BUCKETS_PER_SPAN + 1).alias("at_most"),
            *(
                rolling_sum(name, _BUCKETS_PER_SPAN).alias(f"run_{name}")
                for name in _MEASURES
            ),
        )
        .filter(F.col("date") == F.to_date("run_start"))
        .withColumn("certain", F.max("run_n_sales").over(shop_day_window))
        .filter(F.col("at_most") >= F.col("certain"))
        .drop("date", "at_most", "certain")
    )


def _aggregate_candidate_spans(
    sales: DataFrame, candidates: DataFrame, bucket_size: timedelta
) -> DataFrame:
    """Compute the measures of every span that starts at a sale in a candidate bucket."""
    is_after_run = F.col("after_run")
    run_start = F.col("run_start")
    boundary_buckets = candidates.withColumn(
        "after_run", F.explode(F.lit([False, True]))
    ).withColumn(
        "window_start",
        F.when(is_after_run, run_start + bucket_size * _BUCKETS_PER_SPAN).otherwise(
            run_start
        ),
    )
    timestamp_totals = (
        lookup_join(
            assign_windows(sales, bucket_size),
            boundary_buckets,
            ["shop_id", "window_start"],
            "inner",
        )
        .groupBy(*boundary_buckets.columns, "transaction_ts")
        .agg(*sales_measures(), count_sales_with_cost())
        .withColumn(
            "offset",
            trunc_div(F.col("transaction_ts") - F.col("window_start"), MICROSECOND),
        )
    )
    deltas = {
        f"change_{name}": (
            F.sum,
            F.when(is_after_run, F.col(name)).otherwise(-F.col(name)),
        )
        for name in _MEASURES
    }
    block = F.shiftright("offset", _BLOCK_BITS)
    return (
        with_preceding_aggregates(
            timestamp_totals,
            ["shop_id", "run_start"],
            ["offset", "after_run"],
            block,
            deltas,
        )
        .filter(~is_after_run)
        .withColumns(
            {
                name: F.col(f"run_{name}") + F.zeroifnull(f"change_{name}")
                for name in _MEASURES
            }
        )
    )


def find_daily_peaks(sales: DataFrame, span: timedelta = 5 * MINUTE) -> DataFrame:
    """Return the busiest ``span`` starting at a sale per shop and date, breaking ties by earliest start."""
    bucket_size = span / _BUCKETS_PER_SPAN
    if span % bucket_size or DAY % bucket_size:
        raise ValueError(f"the span {span} does not divide {_BUCKETS_PER_SPAN} days")
    sales = filter_not_null(sales, "transaction_ts", "shop_id")
    spans = _aggregate_candidate_spans(
        sales,
        materialize(_find_candidate_buckets(sales, bucket_size), "contenders"),
        bucket_size,
    )
    peak = F.max_by(
        F.struct("transaction_ts", *_MEASURES),
        F.struct("n_sales", -epoch_micros("transaction_ts")),
    )
    return (
        spans.groupBy("shop_id", F.to_date("transaction_ts").alias("event_date"))
        .agg(peak.alias("peak"))
        .select(
            "shop_id",
            "event_date",
            F.col("peak.transaction_ts").alias("peak_start"),
            "peak.n_sales",
            F.when(F.col("peak.n_costed") > 0, F.col("peak.total_cost")).alias(
                "total_cost"
            ),
        )
    )
