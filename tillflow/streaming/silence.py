"""Inactivity alerts for shops that stop sending records."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE, floor_time
from tillflow.operators.records import filter_not_null
from tillflow.session import cached
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming.run import Batch, StreamRun


def _find_inactivity_gaps(
    arrivals: DataFrame, last_seen: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the gap after each activity period per shop; the open gap has a null ``resumed_at``.

    A gap within a time bucket of length ``timeout`` cannot trigger an alert, so each bucket is
    aggregated to its first and last arrival before sorting. State from earlier batches sorts first
    and covers all time up to the shop's last known arrival.
    """
    buckets = (
        arrivals.groupBy("shop_id", floor_time("received_at", timeout).alias("slot"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .unionByName(last_seen, allowMissingColumns=True)
    )
    shop_window = Window.partitionBy("shop_id").orderBy("slot")
    return (
        buckets.withColumn("known_until", F.max("last_at").over(shop_window))
        .filter(F.col("last_at") == F.col("known_until"))
        .select(
            "shop_id",
            F.col("last_at").alias("silent_from"),
            F.lead("first_at").over(shop_window).alias("resumed_at"),
            "alerted",
        )
    )


def watch_silence(
    run: StreamRun,
    records: DataFrame,
    destination: str,
    timeout: timedelta = 30 * MINUTE,
) -> KeyedTable:
    """Maintain a table with one alert for each shop inactivity gap longer than ``timeout``.

    Time is measured by the maximum ``received_at`` so far. An alert opens with a null ``resumed_at``
    once that time is more than ``timeout`` past a shop's last record, and closes on its next record.
    The only state is one row per shop, stored under the run's checkpoint.
    """
    arrivals = filter_not_null(records, "shop_id").select("shop_id", "received_at")
    alerts = KeyedTable.like(
        arrivals.selectExpr(
            "shop_id", "received_at AS silent_from", "received_at AS resumed_at"
        ),
        destination,
        ["shop_id", "silent_from"],
    )
    last_seen = KeyedTable.like(
        arrivals.selectExpr("shop_id", "received_at AS last_at", "false AS alerted"),
        f"{run.checkpoint}/last_seen",
        ["shop_id"],
    )

    def update_alerts(batch: Batch) -> None:
        with cached(
            _find_inactivity_gaps(batch.rows, last_seen.read(), timeout)
        ) as gaps:
            latest_arrival = gaps.agg(F.max("silent_from")).scalar()
            timed_out = (
                F.coalesce("resumed_at", latest_arrival)
                > F.col("silent_from") + timeout
            )
            flagged_gaps = gaps.withColumn(
                "alerted", timed_out | F.col("alerted").eqNullSafe(True)
            )
            # Write alerts before updating state, so that a retry recomputes the same alerts.
            alerts.upsert(flagged_gaps.filter("alerted"), batch.label)
            open_gaps = flagged_gaps.filter(F.col("resumed_at").isNull())
            last_seen.replace(
                open_gaps.withColumnRenamed("silent_from", "last_at"), batch.label
            )
        alerts.discard_superseded()
        last_seen.discard_superseded()

    run.each_batch("silence", arrivals, update_alerts)
    return alerts
