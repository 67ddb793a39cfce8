"""The main streaming aggregation (revenue and sales count per shop and window) and its variants."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import HOUR, MINUTE
from tillflow.functions.wire import decode_sales, may_have_event_time_after
from tillflow.jobs.pricing import with_list_cost
from tillflow.operators.windows import (
    LATENESS,
    TOTALS_KEY,
    flatten_window,
    sales_measures,
    rollup_measures,
    window_totals,
)
from tillflow.sinks.folders import BatchLog, Folder
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.topics import Topic
from tillflow.streaming.run import StreamRun
from tillflow.streaming.windowing import MINUTE_WINDOWS, Windowing, plain_time

CONSOLE = "console"
CONSOLE_ROWS = 20
OUTPUT_MODES = ("complete", "update", "append")


def keep_totals(
    run: StreamRun,
    sales: DataFrame,
    destination: str,
    mode: str = "update",
    windowing: Windowing = MINUTE_WINDOWS,
    shown: int = CONSOLE_ROWS,
) -> KeyedTable | Folder:
    """Aggregate a sales stream by window and shop, and write every result row.

    With ``CONSOLE`` as destination, the result is written to a keyed table named ``result`` under the
    checkpoint, and the latest ``shown`` rows of each batch are also printed. The output modes are:

    complete
        Every batch overwrites a keyed table with the full result. Window state is never evicted, so
        the watermark drops no records.
    update
        Every batch upserts its changed rows into a keyed table. State for windows behind the
        watermark is evicted, and late records for them are dropped.
    append
        Each window is written once, when the watermark finalizes it, to a Parquet directory
        partitioned by ``window_date``.
    """
    if mode not in OUTPUT_MODES:
        raise ValueError(f"the output mode is one of {OUTPUT_MODES}, not {mode!r}")
    totals = windowing.totals(windowing.watermark(sales))
    if destination == CONSOLE:
        return run.to_table(
            "totals", totals, f"{run.checkpoint}/result", TOTALS_KEY, mode, shown
        )
    if mode == "append":
        return _append_by_date(run, totals, destination)
    return run.to_table("totals", totals, destination, TOTALS_KEY, mode)


def consume_topic(
    run: StreamRun,
    spark: SparkSession,
    topic: Topic,
    destination: str = CONSOLE,
    mode: str = "complete",
    windowing: Windowing = MINUTE_WINDOWS,
    start: str = "latest",
    shown: int = CONSOLE_ROWS,
) -> KeyedTable | Folder:
    """Subscribe to a topic, decode its messages and aggregate them with ``keep_totals``."""
    sales = decode_sales(topic.subscribe(spark, run.checkpoint, start))
    return keep_totals(run, sales, destination, mode, windowing, shown)


def _append_by_date(run: StreamRun, totals: DataFrame, destination: str) -> Folder:
    dated_totals = totals.withColumn("window_date", F.to_date("window_start"))
    return run.to_folder("totals", dated_totals, destination, ["window_date"])


def maintain_lossless_totals(
    run: StreamRun,
    sales: DataFrame,
    destination: str,
    window_duration: timedelta = MINUTE,
) -> KeyedTable:
    """Aggregate records however late, as complete mode does, but upsert only the changed rows."""
    return run.to_table(
        "totals", window_totals(sales, window_duration), destination, TOTALS_KEY
    )


def maintain_guarded_totals(
    run: StreamRun,
    sales: DataFrame,
    destination: str,
    quarantine_path: str,
    max_clock_skew: timedelta = LATENESS,
    windowing: Windowing = MINUTE_WINDOWS,
) -> KeyedTable:
    """Upsert totals of decoded messages, quarantining those with event times too far past arrival.

    One till with a fast clock would otherwise advance the watermark into the future and cause every
    other shop's sales to be dropped as late, so the filter runs before the watermark. The quarantine
    is a separate query, but it parses only the few messages flagged by a raw-text prefilter.
    """
    max_event_time = F.col("msg_ts") + max_clock_skew
    is_future = F.col("transaction_ts") > max_event_time
    run.to_folder(
        "quarantine",
        sales.filter(may_have_event_time_after(max_event_time) & is_future),
        quarantine_path,
    )
    return keep_totals(run, sales.filter(~is_future), destination, "update", windowing)


def maintain_combined_totals(
    run: StreamRun,
    topic_sales: DataFrame,
    till_sales: DataFrame,
    destination: str,
    windowing: Windowing = MINUTE_WINDOWS,
) -> KeyedTable:
    """Upsert combined totals of two streams, with ``n_from_topic`` counting ``topic_sales`` rows.

    Each stream has its own watermark and the query uses the minimum, so a lagging source's records
    are not dropped just because the other source is ahead.
    """
    topic_stream, till_stream = (
        windowing.watermark(sales).select(
            "transaction_ts",
            F.col("shop_id").cast("long"),
            "total_cost",
            F.lit(from_topic).alias("from_topic"),
        )
        for sales, from_topic in ((topic_sales, True), (till_sales, False))
    )
    totals = windowing.totals(
        topic_stream.unionByName(till_stream),
        F.count_if("from_topic").alias("n_from_topic"),
    )
    return run.to_table("totals", totals, destination, TOTALS_KEY)


def maintain_product_totals(
    run: StreamRun,
    sales: DataFrame,
    prices: DataFrame,
    destination: str,
    window_duration: timedelta = HOUR,
) -> KeyedTable:
    """Upsert recorded revenue, item count and list revenue per window and product, with no watermark.

    Each batch looks up prices for its changed totals rather than for every sale.
    """
    item_count = F.sum("amount").alias("n_items")
    totals = window_totals(
        sales, window_duration, keys=["product_id"], extra=[item_count]
    )
    priced_totals = with_list_cost(totals, prices, "n_items", "list_cost").drop(
        "window_end", "unit_price"
    )
    return run.to_table(
        "totals", priced_totals, destination, ["window_start", "product_id"]
    )


def append_hourly_figures(
    run: StreamRun, sales: DataFrame, destination: str, lateness: timedelta = LATENESS
) -> Folder:
    """Roll up finalized minute totals to hours in one query, and append each hour once it is final.

    Each hour also includes ``n_minutes`` (minutes with sales) and ``peak_sales`` (max sales per minute).
    """
    minute_windowing = Windowing(MINUTE, lateness=lateness)
    hourly_totals = (
        minute_windowing.watermark(sales)
        .groupBy(minute_windowing.window(), "shop_id")
        .agg(*sales_measures())
        .groupBy(Windowing(HOUR).window("window"), "shop_id")
        .agg(
            *rollup_measures(),
            F.count("*").alias("n_minutes"),
            F.max("n_sales").alias("peak_sales"),
        )
    )
    return _append_by_date(
        run, flatten_window(hourly_totals, plain_time).drop("window_end"), destination
    )


def log_updates(
    run: StreamRun,
    sales: DataFrame,
    destination: str,
    windowing: Windowing = MINUTE_WINDOWS,
) -> BatchLog:
    """Append the totals changed by each batch of decoded messages to a log, once per batch.

    Each row includes its ``batch_id`` and a ``batch_date``, the latest arrival date among the
    messages aggregated into that row.
    """
    batch_date = F.to_date(F.max("msg_ts")).alias("batch_date")
    changes = windowing.totals(windowing.watermark(sales), batch_date)
    return run.to_log("updates", changes, destination, "update")


def with_revision_numbers(update_log: DataFrame) -> DataFrame:
    """Add ``revision`` to an update log, numbering the updates for each window and shop from 1."""
    revision_window = Window.partitionBy(*TOTALS_KEY).orderBy("batch_id")
    return update_log.withColumn("revision", F.row_number().over(revision_window))
