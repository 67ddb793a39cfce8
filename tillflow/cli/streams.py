"""CLI commands that run streaming jobs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from tillflow.cli import options as shared
from tillflow.cli.options import add_command, stream_run
from tillflow.functions.wire import decode_sales
from tillflow.jobs.feed import FeedTables
from tillflow.session import get_session
from tillflow.sources.tables import (
    PRODUCT_PRICES,
    RECORD_DRAFTS,
    SENDER_LOG,
    TILL_RECORDS,
    stream_files,
)
from tillflow.sources.topics import open_topic
from tillflow.streaming import totals
from tillflow.streaming.advice import advise_lateness
from tillflow.streaming.board import keep_product_board
from tillflow.streaming.dedup import keep_distinct_totals
from tillflow.streaming.deliveries import LIVE_SALT_BUCKETS, match_deliveries
from tillflow.streaming.feed import publish_drafts
from tillflow.streaming.ingest import FILES_PER_DATE, ingest_messages
from tillflow.streaming.ledger import maintain_ledger
from tillflow.streaming.run import StreamRun
from tillflow.streaming.sessions import keep_sessions
from tillflow.streaming.silence import watch_silence
from tillflow.streaming.windowing import Windowing

_VIEWS = {
    "hours": totals.append_hourly_figures,
    "updates": totals.log_updates,
    "delays": advise_lateness,
}
_MONITORS = {
    "sessions": keep_sessions,
    "silence": watch_silence,
    "best-products": keep_product_board,
}


def _read_message_stream(options: Namespace) -> DataFrame:
    topic = open_topic(options.source, options.topic)
    return topic.subscribe(get_session(), options.checkpoint, options.start)


def _read_sales_stream(options: Namespace) -> DataFrame:
    return decode_sales(_read_message_stream(options))


def _read_till_record_stream(options: Namespace) -> DataFrame:
    return stream_files(get_session(), options.input, TILL_RECORDS.schema)


def _build_windowing(options: Namespace) -> Windowing:
    return Windowing(options.window, options.slide, options.lateness)


def _start_consumer(
    run: StreamRun, options: Namespace, address: str, start_position: str
) -> None:
    topic = open_topic(address, options.topic)
    output_args = (options.output, options.mode)
    totals.consume_topic(
        run,
        get_session(),
        topic,
        *output_args,
        _build_windowing(options),
        start_position,
        options.shown,
    )


def _start_producer(run: StreamRun, options: Namespace, address: str) -> None:
    spark = get_session()
    drafts_df = RECORD_DRAFTS.stream(spark, options.data)
    feed_tables = FeedTables.read(spark, options.data, options.weights)
    quarantine_path = options.quarantine or f"{options.checkpoint}/quarantine"
    publish_drafts(
        run, drafts_df, feed_tables, open_topic(address, options.topic), quarantine_path
    )


def consume(options: Namespace) -> None:
    """Aggregate a topic's sales by shop and time window."""
    with stream_run(options) as run:
        _start_consumer(run, options, options.source, options.start)


def live(options: Namespace) -> None:
    """Run publish and consume concurrently on the same topic."""
    with stream_run(options) as run:
        _start_consumer(run, options, options.broker, "latest")
        _start_producer(run, options, options.broker)


def publish(options: Namespace) -> None:
    """Build sales from the drafts in a data directory and publish them to a topic."""
    with stream_run(options) as run:
        _start_producer(run, options, options.destination)


def ingest(options: Namespace) -> None:
    """Ingest a topic into a typed sales table, quarantining invalid messages."""
    with stream_run(options) as run:
        ingest_messages(
            run, _read_message_stream(options), options.output, options.files_per_date
        )


def account(options: Namespace) -> None:
    """Maintain a topic's windowed totals and a ledger of counted, rejected and dropped records."""
    paths = options.ledger, options.output
    with stream_run(options) as run:
        maintain_ledger(
            run, _read_sales_stream(options), *paths, options.window, options.lateness
        )


def dedup(options: Namespace) -> None:
    """Maintain a topic's windowed totals, deduplicating resent messages."""
    with stream_run(options) as run:
        keep_distinct_totals(
            run, _read_sales_stream(options), options.output, _build_windowing(options)
        )


def guard(options: Namespace) -> None:
    """Maintain a topic's windowed totals, quarantining sales timestamped well after their arrival."""
    paths = options.output, options.quarantine
    with stream_run(options) as run:
        totals.maintain_guarded_totals(
            run,
            _read_sales_stream(options),
            *paths,
            options.ahead,
            _build_windowing(options),
        )


def combine(options: Namespace) -> None:
    """Maintain windowed totals across a topic and till records; the slower source sets the watermark."""
    sources = _read_sales_stream(options), _read_till_record_stream(options)
    with stream_run(options) as run:
        totals.maintain_combined_totals(
            run, *sources, options.output, _build_windowing(options)
        )


def price(options: Namespace) -> None:
    """Maintain a topic's hourly recorded revenue and list-price revenue per product."""
    prices_df = PRODUCT_PRICES.check(get_session().read.parquet(options.prices))
    with stream_run(options) as run:
        totals.maintain_product_totals(
            run, _read_sales_stream(options), prices_df, options.output
        )


def track(options: Namespace) -> None:
    """Stream a topic and maintain its finalized hourly metrics, update log or delay quantiles."""
    with stream_run(options) as run:
        _VIEWS[options.subject](run, _read_sales_stream(options), options.output)


def match(options: Namespace) -> None:
    """Join the sender log to a topic's messages to compute each delivery's latency."""
    log_df = stream_files(get_session(), options.log, SENDER_LOG.schema)
    with stream_run(options) as run:
        match_deliveries(
            run,
            log_df,
            _read_message_stream(options),
            options.output,
            salts=options.salts,
        )


def watch(options: Namespace) -> None:
    """Stream till records and maintain a table of trading sessions, inactivity alerts or top products."""
    with stream_run(options) as run:
        _MONITORS[options.subject](
            run, _read_till_record_stream(options), options.output
        )


def _window_options(parser: ArgumentParser) -> None:
    shared.window(parser)
    parser.add_argument(
        "--slide", type=shared.duration, help="default: the window's length"
    )
    shared.lateness(parser)


def _totals_options(parser: ArgumentParser) -> None:
    _window_options(parser)
    parser.add_argument(
        "--mode",
        choices=totals.OUTPUT_MODES,
        default="complete",
        help="default: %(default)s",
    )
    parser.add_argument(
        "--output",
        default=totals.CONSOLE,
        help="a folder; by default the result goes to CHECKPOINT/result and is also printed",
    )
    parser.add_argument(
        "--shown",
        type=int,
        default=totals.CONSOLE_ROWS,
        help="rows to print (default: %(default)s)",
    )


def _sender_options(parser: ArgumentParser) -> None:
    shared.topic(parser)
    parser.add_argument(
        "--data", required=True, help="data folder with drafts, weights and prices"
    )
    parser.add_argument(
        "--weights", help="another folder to take the three weight tables from"
    )
    parser.add_argument(
        "--quarantine",
        help="folder for drafts that yield no sale (default: under the checkpoint)",
    )


def add_commands(subparsers) -> None:
    add_command(
        subparsers, consume, shared.subscription, _totals_options, shared.progress
    )

    parser = add_command(
        subparsers, live, _sender_options, _totals_options, shared.progress
    )
    parser.add_argument("--broker", required=True, help=shared.ADDRESS_HELP)

    parser = add_command(subparsers, publish, _sender_options, shared.progress)
    parser.add_argument("--destination", required=True, help=shared.ADDRESS_HELP)

    consumer_options = (shared.subscription, shared.output, shared.progress)
    add_command(subparsers, ingest, *consumer_options).add_argument(
        "--files-per-date",
        type=int,
        default=FILES_PER_DATE,
        help="most that a batch adds to a date",
    )

    parser = add_command(
        subparsers, account, *consumer_options, shared.window, shared.lateness
    )
    parser.add_argument(
        "--ledger", required=True, help="folder of the ledger and the dropped records"
    )

    add_command(subparsers, dedup, *consumer_options, _window_options)

    parser = add_command(subparsers, guard, *consumer_options, _window_options)
    parser.add_argument(
        "--quarantine", required=True, help="folder for sales from the future"
    )
    parser.add_argument(
        "--ahead",
        type=shared.duration,
        default="5 minutes",
        help="tolerance (default: %(default)s)",
    )

    add_command(
        subparsers, combine, *consumer_options, shared.till_input, _window_options
    )

    parser = add_command(subparsers, price, *consumer_options)
    parser.add_argument("--prices", required=True, help="Parquet price list")

    add_command(subparsers, track, *consumer_options).add_argument(
        "subject", choices=_VIEWS
    )

    parser = add_command(subparsers, match, *consumer_options)
    parser.add_argument(
        "--log", required=True, help="Parquet file or folder of the senders' log"
    )
    parser.add_argument(
        "--salts",
        type=int,
        default=LIVE_SALT_BUCKETS,
        help="tasks that share a burst of one message",
    )

    parser = add_command(
        subparsers, watch, shared.till_input, shared.output, shared.progress
    )
    parser.add_argument("subject", choices=_MONITORS)
