"""An audit ledger of every message in the update-mode job: counted, rejected or dropped as late.

Spark drops late records silently, and only after partial aggregation. This job applies the same
rule explicitly, so that dropped records can be counted, stored and backfilled later.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.money import money_sum
from tillflow.functions.times import MINUTE, epoch_micros, from_epoch_micros
from tillflow.jobs.lateness import add_to_totals, open_totals
from tillflow.operators.lateness import late_limits, lateness_status
from tillflow.operators.windows import LATENESS
from tillflow.session import cached
from tillflow.sinks.folders import BatchLog
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming.run import Batch, StreamRun

_BATCH_SCHEMA = """
    batch_id bigint, batch_date date, late_limit timestamp_ntz,
    n_messages bigint, n_rejected bigint, n_dropped bigint, n_counted bigint, dropped_cost decimal(38,2),
    greatest_before timestamp_ntz, greatest_after timestamp_ntz
"""
_DROPPED_SCHEMA = """
    batch_id bigint, partition_id bigint, msg_offset bigint, msg_ts timestamp_ntz,
    transaction_ts timestamp_ntz, shop_id int, product_id int, amount int, total_cost double
"""

_REPAIR_LABEL_PREFIX = "repaired-through-"


class Ledger(NamedTuple):
    """A log with one summary row per batch, and a log of the records dropped as late."""

    batches: BatchLog
    dropped: BatchLog

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Ledger:
        """Open the ledger at ``path``. A new path gives an empty ledger."""
        return cls(
            BatchLog(spark, f"{path}/batches", StructType.fromDDL(_BATCH_SCHEMA)),
            BatchLog(spark, f"{path}/dropped", StructType.fromDDL(_DROPPED_SCHEMA)),
        )


def _previous_high_water_marks(ledger: Ledger, batch: Batch) -> list[Column]:
    """Return the maximum event times as of two batches ago and as of the previous batch."""
    high_water_marks = (None, None)
    if batch.id > 0:
        previous = ledger.batches.read(batch.previous_label)
        high_water_marks = previous.select(
            epoch_micros("greatest_before"), epoch_micros("greatest_after")
        ).first()
    elif not ledger.batches.is_empty():
        raise ValueError(
            "this ledger was kept under another checkpoint; messages could count twice"
        )
    return [
        from_epoch_micros(F.lit(micros).cast("long")) for micros in high_water_marks
    ]


def _build_ledger_row(
    df: DataFrame, batch_id: Column, late_limit: Column, previous_max_ts: Column
) -> DataFrame:
    status = lateness_status()
    is_dropped = status == "dropped"
    return df.agg(
        batch_id.alias("batch_id"),
        F.to_date(F.max("msg_ts")).alias("batch_date"),
        late_limit.alias("late_limit"),
        F.count("*").alias("n_messages"),
        F.count_if(status == "no_time").alias("n_rejected"),
        F.count_if(is_dropped).alias("n_dropped"),
        F.count_if(status.isin("late_kept", "on_time")).alias("n_counted"),
        F.zeroifnull(money_sum(F.when(is_dropped, F.col("total_cost")))).alias(
            "dropped_cost"
        ),
        previous_max_ts.alias("greatest_before"),
        F.greatest(previous_max_ts, F.max("transaction_ts")).alias("greatest_after"),
    )


def maintain_ledger(
    run: StreamRun,
    sales: DataFrame,
    ledger_path: str,
    totals_path: str | None = None,
    window_duration: timedelta = MINUTE,
    lateness: timedelta = LATENESS,
) -> Ledger:
    """Summarize each batch of decoded messages in ``batches`` and log dropped records in ``dropped``.

    Both logs are stored under ``ledger_path``, which is tied to one checkpoint. Each ledger row holds
    the maximum event time before and after its batch, which is the only state the next batch needs.
    If ``totals_path`` is set, counted records are also aggregated into a table there, so the ledger
    and the totals share the same batch boundaries.
    """
    ledger = Ledger.at(sales.sparkSession, ledger_path)
    table = open_totals(sales, totals_path) if totals_path else None
    record_columns = StructType.fromDDL(_DROPPED_SCHEMA).names

    def audit_batch(batch: Batch) -> None:
        if ledger.batches.has(batch.label):
            return
        high_water_mark, previous_max_ts = _previous_high_water_marks(ledger, batch)
        batch_id = F.lit(batch.id).cast("long")
        limits = late_limits(high_water_mark, window_duration, lateness)

        with cached(batch.rows) as batch_df:
            with_limits = batch_df.withColumns({"batch_id": batch_id, **limits})
            is_dropped = lateness_status() == "dropped"
            ledger.dropped.append(
                with_limits.filter(is_dropped).select(*record_columns), batch.label
            )
            if table:
                add_to_totals(
                    table, with_limits.filter(~is_dropped), batch.label, window_duration
                )
            # Write the ledger row last, because it is the commit marker for the whole batch.
            ledger_row = _build_ledger_row(
                with_limits, batch_id, limits["late_limit"], previous_max_ts
            )
            ledger.batches.append(ledger_row, batch.label)
        if table:
            table.discard_superseded()

    run.each_batch(
        "ledger",
        sales.select(*(name for name in record_columns if name != "batch_id")),
        audit_batch,
    )
    return ledger


def repair_from_ledger(
    ledger: Ledger, totals: KeyedTable, window_duration: timedelta = MINUTE
) -> int:
    """Backfill the totals with records dropped since the last repair, and return the record count.

    The table tracks the last repaired batch, so no record is added twice. Run this only while the
    job that writes the table is stopped.
    """
    repair_labels = (
        label for label in totals.labels() if label.startswith(_REPAIR_LABEL_PREFIX)
    )
    last_repaired_id = max(
        (int(label.removeprefix(_REPAIR_LABEL_PREFIX)) for label in repair_labels),
        default=-1,
    )
    pending = ledger.dropped.read().filter(F.col("batch_id") > last_repaired_id)
    last_pending_id, n_pending = pending.agg(F.max("batch_id"), F.count("*")).first()
    if n_pending:
        add_to_totals(
            totals, pending, f"{_REPAIR_LABEL_PREFIX}{last_pending_id}", window_duration
        )
    return n_pending
