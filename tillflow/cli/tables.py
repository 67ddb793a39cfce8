"""CLI commands that operate on stored tables."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame

from tillflow.cli import options as shared
from tillflow.cli.options import add_command
from tillflow.jobs import clocks, compaction, loads, pricing
from tillflow.jobs.feed import build_outgoing_messages
from tillflow.jobs.totals import backfill_totals
from tillflow.models.weights import store_fitted_weights
from tillflow.plans.catalog import discover_queries
from tillflow.session import get_session
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import PRICE_CHANGES, PRODUCT_PRICES, TILL_RECORDS, Table
from tillflow.sources.topics import open_topic
from tillflow.streaming.ledger import Ledger, repair_from_ledger


def _read_table(table: Table, path: str) -> DataFrame:
    return table.check(get_session().read.parquet(path))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.shown, truncate=False)


def backfill(options: Namespace) -> None:
    """Aggregate stored till records by shop and window; a rerun overwrites the dates it covers."""
    backfill_totals(get_session(), options.input, options.output, options.window)


def load(options: Namespace) -> None:
    """Merge the till records received on a given date into hourly totals, unless already loaded."""
    records_df = _read_table(TILL_RECORDS, options.input)
    totals_table = loads.open_hourly_totals(records_df, options.output)
    was_applied = loads.apply_load(
        totals_table, loads.filter_by_load_date(records_df, options.date), options.date
    )
    print(
        f"The load of {options.date} was {'added' if was_applied else 'already in the table'}."
    )


def store(options: Namespace) -> None:
    """Append till records to a sales table partitioned by event date."""
    compaction.append_loads(_read_table(TILL_RECORDS, options.input), options.output)


def compact(options: Namespace) -> None:
    """Compact and deduplicate the date partitions of a sales table that have new loads."""
    _write_or_show(
        compaction.compact_sales(get_session(), options.table, options.file_bytes),
        options,
    )


def correct_clocks(options: Namespace) -> None:
    """Write each shop's clock skew and the till records with corrected event times."""
    clocks.correct_clocks(
        _read_table(TILL_RECORDS, options.input), options.errors, options.output
    )


def repair(options: Namespace) -> None:
    """Merge the late records dropped by the account command into its totals.

    Run this while that job is stopped, and use the same window duration.
    """
    spark = get_session()
    ledger = Ledger.at(spark, options.ledger)
    totals_table = KeyedTable(spark, options.table)
    print(f"Records added: {repair_from_ledger(ledger, totals_table, options.window)}")


def resend(options: Namespace) -> None:
    """Publish stored till records to a topic as messages."""
    messages_df = build_outgoing_messages(
        _read_table(TILL_RECORDS, options.input), "record_id", "received_at"
    )
    open_topic(options.destination, options.topic).send(messages_df, options.label)


def update_prices(options: Namespace) -> None:
    """Merge price changes into the stored price list, which is seeded from an initial list."""
    price_list = pricing.open_price_list(
        _read_table(PRODUCT_PRICES, options.initial), options.output
    )
    pricing.apply_price_changes(
        price_list, _read_table(PRICE_CHANGES, options.changes), options.label
    )


def fit_weights(options: Namespace) -> None:
    """Fit the three weight tables from till records, in the format that publish --weights reads."""
    store_fitted_weights(_read_table(TILL_RECORDS, options.input), options.output)


def export(options: Namespace) -> None:
    """Print the current snapshot of a table maintained by upserts, or write it as plain Parquet."""
    _write_or_show(KeyedTable(get_session(), options.table).read(), options)


def query(options: Namespace) -> None:
    """Run a named query against a data directory."""
    queries_by_name = discover_queries()
    if options.name not in queries_by_name:
        raise SystemExit(
            f"There is no query {options.name!r}; 'tillflow queries' lists them."
        )
    _write_or_show(queries_by_name[options.name](get_session(), options.data), options)


def queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query_func in discover_queries().items():
        print(f"{name:25} {inspect.getdoc(query_func).splitlines()[0]}")


def _delivery_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for all rows (default: print some)"
    )
    parser.add_argument(
        "--shown", type=int, default=20, help="rows to print (default: %(default)s)"
    )


def _label_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--label", required=True, help="names this run; a folder takes each label once"
    )


def add_commands(subparsers) -> None:
    add_command(subparsers, backfill, shared.till_input, shared.output, shared.window)

    parser = add_command(subparsers, load, shared.till_input, shared.output)
    parser.add_argument(
        "--date", type=date.fromisoformat, required=True, help="YYYY-MM-DD"
    )

    add_command(subparsers, store, shared.till_input, shared.output)

    parser = add_command(subparsers, compact, _delivery_options)
    parser.add_argument("table", help="folder of the table")
    parser.add_argument(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="default: %(default)s",
    )

    parser = add_command(subparsers, correct_clocks, shared.till_input, shared.output)
    parser.add_argument(
        "--errors", required=True, help="folder of the table of clock errors"
    )

    parser = add_command(subparsers, repair, shared.window)
    parser.add_argument("--ledger", required=True, help="folder of the ledger")
    parser.add_argument("--table", required=True, help="folder of the totals")

    parser = add_command(
        subparsers, resend, shared.till_input, shared.topic, _label_option
    )
    parser.add_argument("--destination", required=True, help=shared.ADDRESS_HELP)

    parser = add_command(subparsers, update_prices, shared.output, _label_option)
    parser.add_argument(
        "--initial", required=True, help="Parquet price list before any change"
    )
    parser.add_argument(
        "--changes", required=True, help="Parquet file or folder of price changes"
    )

    add_command(subparsers, fit_weights, shared.till_input, shared.output)

    add_command(subparsers, export, _delivery_options).add_argument(
        "table", help="folder of the table"
    )

    parser = add_command(subparsers, query, _delivery_options)
    parser.add_argument("name")
    parser.add_argument("--data", required=True, help="data folder")

    add_command(subparsers, queries)
