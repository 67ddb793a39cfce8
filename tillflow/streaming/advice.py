"""Estimate the required lateness threshold from the live stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import millis_between
from tillflow.operators.records import filter_not_null
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming.run import StreamRun

# An estimate's rank error is at most 1 / accuracy of the date's sales count.
_PERCENTILE_ACCURACY = 10_000


def advise_lateness(
    run: StreamRun,
    sales: DataFrame,
    destination: str,
    per_mille: Sequence[int] = (900, 950, 990, 999),
) -> KeyedTable:
    """Maintain approximate delay quantiles of decoded sales for each arrival date.

    The state is one mergeable quantile summary per date; individual delays are not stored. Negative
    delays caused by clock skew are treated as zero.
    """
    delay = F.greatest(millis_between("transaction_ts", "msg_ts"), F.lit(0))
    estimates = F.percentile_approx(
        "delay", [level / 1000 for level in per_mille], _PERCENTILE_ACCURACY
    )
    delay_quantiles = (
        filter_not_null(sales, "transaction_ts")
        .select(F.to_date("msg_ts").alias("arrival_date"), delay.alias("delay"))
        .groupBy("arrival_date")
        .agg(F.count("*").alias("n_sales"), estimates.alias("delay_ms"))
        .withColumn("per_mille", F.lit(list(per_mille)))
        .select(
            "arrival_date", "n_sales", F.inline(F.arrays_zip("per_mille", "delay_ms"))
        )
        .select("arrival_date", "per_mille", "n_sales", "delay_ms")
    )
    return run.to_table(
        "advice", delay_quantiles, destination, ["arrival_date", "per_mille"]
    )
