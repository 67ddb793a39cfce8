"""Windowed totals with resent messages deduplicated."""

from pyarrow import compute
from pyspark.sql import DataFrame

from tillflow.functions.wire import message_digest
from tillflow.operators.records import filter_not_null
from tillflow.operators.windows import TOTALS_KEY
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming.run import StreamRun
from tillflow.streaming.windowing import MINUTE_WINDOWS, Windowing


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by key within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side deduplication, so every copy of a message that a
    producer keeps resending would otherwise be shuffled to a single task.
    """

    def keep_first_per_key(batches):
        for batch in batches:
            yield batch.take(compute.index_in(compute.unique(batch[key]), batch[key]))

    return df.mapInArrow(keep_first_per_key, df.schema)


def keep_distinct_totals(
    run: StreamRun,
    sales: DataFrame,
    destination: str,
    windowing: Windowing = MINUTE_WINDOWS,
) -> KeyedTable:
    """Upsert totals of decoded messages, counting byte-identical messages as one sale.

    A message's digest stays in state until the watermark passes its event time. Duplicates cannot be
    detected after that, so lateness here depends on a record's event time, not its window's end.
    """
    hashed = filter_not_null(sales, "transaction_ts").select(
        message_digest().alias("digest"), "transaction_ts", "shop_id", "total_cost"
    )
    watermarked = windowing.watermark(deduplicate_within_batches(hashed, "digest"))
    deduplicated = watermarked.dropDuplicates(["digest", "transaction_ts"])
    return run.to_table(
        "totals", windowing.totals(deduplicated), destination, TOTALS_KEY
    )
