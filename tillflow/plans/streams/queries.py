"""Queries that run a streaming job to completion over historical data and return its output.

Jobs whose late-record handling depends on batch boundaries are replayed with one micro-batch per
arrival date. Jobs that depend on arrival order but not on batch boundaries use multi-day batches.
The remaining jobs stream the source table's files directly.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import cast_decimals_to_double
from tillflow.functions.times import MINUTE, time_literal
from tillflow.functions.wire import decode_sales
from tillflow.operators.windows import TOTALS_KEY
from tillflow.plans.inputs import (
    new_replay,
    new_run,
    output_path,
    read_sales_messages,
    sales_topic,
)
from tillflow.scratch import create_scratch_folder
from tillflow.sources.tables import PRODUCT_PRICES, SENDER_LOG, TILL_RECORDS
from tillflow.sources.topics import FolderTopic
from tillflow.streaming import totals
from tillflow.streaming.advice import advise_lateness
from tillflow.streaming.board import keep_product_board
from tillflow.streaming.dedup import keep_distinct_totals
from tillflow.streaming.deliveries import find_hot_keys, match_deliveries
from tillflow.streaming.ingest import ingest_messages, summarize_ingestion
from tillflow.streaming.ledger import maintain_ledger
from tillflow.streaming.replay import History
from tillflow.streaming.run import StreamRun
from tillflow.streaming.sessions import keep_sessions
from tillflow.streaming.silence import watch_silence

SUBSCRIBED_AT = datetime(2024, 10, 24, 12)
STOPPED_AT = datetime(2024, 10, 25)
CATCH_UP_DAYS = 3


def _topic_history(spark: SparkSession, data_dir: str) -> History:
    return (
        read_sales_messages(spark, data_dir).drop("topic", "msg_key", "ts_type"),
        "msg_ts",
    )


def _till_history(spark: SparkSession, data_dir: str, *columns: str) -> History:
    return (
        TILL_RECORDS.read(spark, data_dir).select("received_at", "shop_id", *columns),
        "received_at",
    )


@contextmanager
def _daily_sales(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[StreamRun, DataFrame]]:
    with new_replay(spark, _topic_history(spark, data_dir)) as run:
        yield run, decode_sales(run.streams[0])


@contextmanager
def _arriving_tills(
    spark: SparkSession, data_dir: str, *columns: str
) -> Iterator[tuple[StreamRun, DataFrame]]:
    history = _till_history(spark, data_dir, *columns)
    with new_replay(spark, history, days_per_batch=CATCH_UP_DAYS) as run:
        yield run, run.streams[0]


def stream_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, which aggregates sales per shop and minute, in complete output mode."""
    topic = sales_topic(data_dir)
    destination = output_path(spark, "totals")
    with new_run(spark) as run:
        table = totals.consume_topic(
            run, spark, topic, destination, "complete", start="earliest"
        )
    return cast_decimals_to_double(table.read())


def stream_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-minute totals in update mode, dropping late records with a five-minute watermark."""
    with _daily_sales(spark, data_dir) as (run, sales):
        table = totals.keep_totals(run, sales, output_path(spark, "totals"), "update")
    return cast_decimals_to_double(table.read())


def stream_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update-mode output of each batch, showing how late records revise the totals."""
    with _daily_sales(spark, data_dir) as (run, sales):
        update_log = totals.log_updates(run, sales, output_path(spark, "updates"))
    return cast_decimals_to_double(
        totals.with_revision_numbers(update_log.read())
    ).select(
        "batch_date", "window_start", "shop_id", "revision", "total_cost", "n_sales"
    )


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each per-minute total exactly once, after the five-minute watermark closes its window."""
    with _daily_sales(spark, data_dir) as (run, sales):
        folder = totals.keep_totals(run, sales, output_path(spark, "totals"), "append")
    return cast_decimals_to_double(folder.read().drop("window_date"))


def stream_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Compute per-minute totals across a job restart, including each row's count before the restart."""
    messages = read_sales_messages(spark, data_dir)
    is_before_stop = F.col("msg_ts") < time_literal(stopped_at)
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    destination = output_path(spark, "totals")
    run = new_run(spark)

    def publish_and_process(new_messages: DataFrame) -> DataFrame:
        new_messages.write.parquet(topic.path, mode="append")
        with run:
            table = totals.maintain_lossless_totals(
                run, decode_sales(topic.follow(spark)), destination
            )
        return table.read()

    before_df = publish_and_process(messages.filter(is_before_stop)).alias("before")
    after_df = publish_and_process(messages.filter(~is_before_stop)).alias("after")
    join_condition = [
        F.col(f"after.{key}").eqNullSafe(F.col(f"before.{key}")) for key in TOTALS_KEY
    ]
    count_at_stop = F.zeroifnull("before.n_sales").alias("n_before_stop")
    return cast_decimals_to_double(
        after_df.join(before_df, join_condition, "left").select(
            "after.*", count_at_stop
        )
    )


def stream_from_latest(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Compute per-minute totals for a new consumer starting at the latest offsets as of ``subscribed_at``."""
    topic = sales_topic(data_dir)
    destination = output_path(spark, "totals")
    with new_run(spark) as run:
        messages = topic.subscribe(spark, run.checkpoint, at=subscribed_at)
        table = totals.maintain_lossless_totals(
            run, decode_sales(messages), destination
        )
    return cast_decimals_to_double(table.read())


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a typed sales table and a quarantine, and summarize the output."""
    with new_run(spark) as run:
        landing = ingest_messages(
            run, sales_topic(data_dir).follow(spark), output_path(spark, "landing")
        )
    return cast_decimals_to_double(summarize_ingestion(landing.read()))


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages counted, rejected and dropped in each batch of the update-mode job."""
    with _daily_sales(spark, data_dir) as (run, sales):
        ledger = maintain_ledger(run, sales, output_path(spark, "ledger"))
    return cast_decimals_to_double(
        ledger.batches.read().drop("batch_id", "greatest_before", "greatest_after")
    )


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute totals without letting a till's clock skew advance the watermark."""
    destination = output_path(spark, "totals")
    quarantine_path = output_path(spark, "quarantine")
    with _daily_sales(spark, data_dir) as (run, sales):
        table = totals.maintain_guarded_totals(run, sales, destination, quarantine_path)
    return cast_decimals_to_double(table.read())


def stream_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute totals after deduplicating resent messages."""
    with _daily_sales(spark, data_dir) as (run, sales):
        table = keep_distinct_totals(run, sales, output_path(spark, "totals"))
    return cast_decimals_to_double(table.read())


def stream_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute sliding totals per shop. A late record may update only some of its windows."""
    sliding_window = totals.Windowing(5 * MINUTE, slide=MINUTE)
    with _daily_sales(spark, data_dir) as (run, sales):
        table = totals.keep_totals(
            run, sales, output_path(spark, "totals"), "update", sliding_window
        )
    return cast_decimals_to_double(table.read())


def stream_minutes_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-minute totals into final hourly totals with their peak minute, in a single job."""
    with _daily_sales(spark, data_dir) as (run, sales):
        folder = totals.append_hourly_figures(run, sales, output_path(spark, "hours"))
    return cast_decimals_to_double(folder.read().drop("window_date"))


def stream_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream with prices and compute hourly recorded and list revenue per product."""
    sales = decode_sales(sales_topic(data_dir).follow(spark))
    prices = PRODUCT_PRICES.read(spark, data_dir)
    with new_run(spark) as run:
        table = totals.maintain_product_totals(
            run, sales, prices, output_path(spark, "totals")
        )
    return cast_decimals_to_double(table.read())


def stream_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute totals across the topic and till streams. The slower one sets the watermark."""
    till_history = _till_history(spark, data_dir, "transaction_ts", "total_cost")
    destination = output_path(spark, "totals")
    with new_replay(spark, _topic_history(spark, data_dir), till_history) as run:
        messages, till_records = run.streams
        table = totals.maintain_combined_totals(
            run, decode_sales(messages), till_records, destination
        )
    return cast_decimals_to_double(table.read())


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged sales to their messages across two streams and report the delivery latency."""
    log_lines = SENDER_LOG.read(spark, data_dir)
    destination = output_path(spark, "deliveries")
    hot_keys = find_hot_keys(log_lines, sales_topic(data_dir).read(spark))
    histories = (log_lines, "logged_at"), _topic_history(spark, data_dir)
    with new_replay(spark, *histories, days_per_batch=CATCH_UP_DAYS) as run:
        folder = match_deliveries(
            run, *run.streams, destination, floods=hot_keys, salts=1
        )
    return folder.read()


def approx_watermark_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the watermark delays needed to cover 90 to 99.9 percent of each day's sales."""
    sales = decode_sales(sales_topic(data_dir).follow(spark))
    with new_run(spark) as run:
        table = advise_lateness(run, sales, output_path(spark, "advice"))
    return table.read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shop's sales, merging sessions when a late sale closes the gap between them."""
    with _arriving_tills(spark, data_dir, "transaction_ts", "total_cost") as (
        run,
        sales,
    ):
        table = keep_sessions(run, sales, output_path(spark, "sessions"))
    return cast_decimals_to_double(table.read())


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a shop sends no records for over 30 minutes, and close it when they resume."""
    with _arriving_tills(spark, data_dir) as (run, records):
        table = watch_silence(run, records, output_path(spark, "alerts"))
    return table.read()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the top three products by revenue per shop and day."""
    with _arriving_tills(
        spark, data_dir, "transaction_ts", "product_id", "total_cost"
    ) as (run, sales):
        table = keep_product_board(run, sales, output_path(spark, "board"))
    return cast_decimals_to_double(table.read())
