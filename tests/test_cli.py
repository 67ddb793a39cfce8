import shlex
import signal
import threading
import time
from datetime import timedelta

import pytest

from tests.support import at, collect_sorted_rows, write_tables
from tillflow.cli import build_parser, main
from tillflow.cli.options import duration
from tillflow.functions.wire import decode_sales
from tillflow.plans.catalog import discover_queries
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.topics import FolderTopic


@pytest.fixture
def tillflow(spark, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""

    def run(command: str) -> str:
        main(shlex.split(command))
        return capsys.readouterr().out

    return run


@pytest.fixture
def once(tmp_path) -> str:
    return f"--checkpoint {tmp_path}/progress --until-caught-up"


def test_duration_accepts_unit_prefixes():
    actual = [duration(text) for text in ("90s", "5 min", "1 hour", "2 days")]
    assert actual == [
        timedelta(seconds=seconds) for seconds in (90, 300, 3600, 172_800)
    ]
    with pytest.raises(SystemExit):
        build_parser().parse_args("backfill --input a --output b --window 5ms".split())


def test_consume_default_options():
    options = build_parser().parse_args(
        "consume --source kafka://one:9092 --checkpoint a".split()
    )
    assert (options.topic, options.start) == ("shops_records", "latest")
    assert (options.window, options.lateness) == (
        timedelta(minutes=1),
        timedelta(minutes=5),
    )
    assert (options.mode, options.output, options.until_caught_up) == (
        "complete",
        "console",
        False,
    )


def test_consume_prints_untruncated_values(tillflow, topic, once):
    topic.add_sales(("09:00:10", 1, 40.0), ("09:09:59", 1, 19.98))
    stdout = tillflow(
        f"consume --source {topic.path} --start earliest --window 10m {once}"
    )
    assert "Batch 0: 1 rows" in stdout
    assert (
        "|2024-10-21 09:00:00|2024-10-21 09:10:00|1      |59.98     |2      |" in stdout
    )


@pytest.mark.parametrize(
    "mode, n_rows", [("complete", 151), ("update", 151), ("append", 150)]
)
def test_console_consumer_also_stores_all_rows(
    spark, tillflow, topic, tmp_path, once, mode, n_rows
):
    topic.add_sales(*(("09:00", shop, 1.0) for shop in range(150)), ("10:00", 1, 1.0))
    stdout = tillflow(
        f"consume --source {topic.path} --start earliest --mode {mode} --shown 3 {once}"
    )
    assert f": {n_rows} rows" in stdout and stdout.count("|1.00 ") == 3
    assert KeyedTable(spark, f"{tmp_path}/progress/result").read().count() == n_rows


@pytest.mark.parametrize(
    "command, n_rows",
    [
        ("dedup {topic}", 2),
        ("guard {topic} --quarantine {folder}/ahead --ahead 1h", 1),
        ("combine {topic} --input {tills}", 4),
        ("price {topic} --prices {data}/product_prices.parquet", 2),
        ("track hours {topic}", 1),
        ("track updates {topic}", 2),
        ("track delays {topic}", 4),
        ("match {topic} --log {data}/sender_log.parquet", 2),
        ("watch sessions --input {tills}", 2),
        ("watch silence --input {tills}", 1),
        ("watch best-products --input {tills}", 1),
    ],
)
def test_streaming_command_writes_output_rows(
    spark, tillflow, topic, tills, tmp_path, command, n_rows
):
    topic.add_sales(
        ("11:59", 1, 5.0), ("11:59", 1, 5.0), ("14:00", 1, 5.0), arrived="12:00"
    )
    tills.add_records(("09:00", 1, 1, 1.0), ("10:00", 1, 1, 1.0))
    # Synthetic sender log entry.
    log_row = (
        1,
        1,
        at("11:59"),
        "INFO [a] sent Sale(2024-10-21 11:59:00.000,1,1,1,5.0)",
    )
    data_dir = write_tables(
        tmp_path / "data", sender_log=[log_row], product_prices=[(1, 5.0)]
    )
    source_args = f"--source {topic.path} --start earliest"
    output_dir = f"{tmp_path}/output"
    command = command.format(
        topic=source_args, tills=tills.path, data=data_dir, folder=tmp_path
    )
    tillflow(
        f"{command} --output {output_dir} --checkpoint {tmp_path}/progress --until-caught-up"
    )
    assert spark.read.parquet(output_dir).count() == n_rows


def test_live_aggregates_published_sales_until_interrupted(spark, tillflow, tmp_path):
    def interrupt_after_first_write():
        deadline = time.monotonic() + 120
        while (
            not list(tmp_path.glob("totals/writes=*")) and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        if spark.streams.active:
            signal.raise_signal(signal.SIGINT)

    data_dir = write_tables(
        tmp_path / "data",
        record_drafts=[(n, at("09:00"), False, 0.5, 0.5, 0.5) for n in range(10)],
        shop_weights=[(1, 1.0, None)],
        shop_product_weights=[(1, 2, 1.0)],
        amount_weights=[(3, 1.0)],
        product_prices=[(2, 4.0)],
    )
    threading.Thread(target=interrupt_after_first_write, daemon=True).start()
    path_args = f"--broker {tmp_path}/topic --output {tmp_path}/totals --checkpoint {tmp_path}/saved"
    tillflow(f"live --data {data_dir} {path_args}")
    assert spark.streams.active == []
    totals_df = KeyedTable(spark, f"{tmp_path}/totals").read()
    assert collect_sorted_rows(totals_df, "total_cost", "n_sales") == [(120.0, 10)]


def test_publish_uses_fitted_weights(spark, tillflow, tills, tmp_path, once):
    tills.add_records(("09:00", 7, 8, 1.0))
    draft = (1, at("09:00"), False, 0.5, 0.5, 0.5)
    data_dir = write_tables(
        tmp_path / "data", record_drafts=[draft], product_prices=[(8, 2.5)]
    )
    tillflow(f"fit-weights --input {tills.path} --output {tmp_path}/weights")
    tillflow(
        f"publish --data {data_dir} --weights {tmp_path}/weights --destination {tmp_path}/out {once}"
    )
    sales_df = decode_sales(FolderTopic(f"{tmp_path}/out").read(spark))
    assert collect_sorted_rows(sales_df, "shop_id", "product_id", "total_cost") == [
        (7, 8, 2.5)
    ]


def test_resent_records_can_be_ingested(spark, tillflow, tills, tmp_path, once):
    tills.add_records(("09:00", 1, 2, 3.0))
    for _ in range(2):
        tillflow(
            f"resend --input {tills.path} --destination {tmp_path}/topic --label october"
        )
    tillflow(
        f"ingest --source {tmp_path}/topic --start earliest --output {tmp_path}/landing {once}"
    )
    landing_df = spark.read.parquet(f"{tmp_path}/landing")
    assert collect_sorted_rows(
        landing_df, "destination", "product_id", "total_cost"
    ) == [("stored", 2, 3.0)]


def test_repair_restores_late_records_dropped_by_account(
    tillflow, topic, tmp_path, once
):
    ledger_arg = f"--ledger {tmp_path}/ledger"
    totals_dir = f"{tmp_path}/totals"
    for sold_at in ("10:00", "10:00", "09:00"):
        topic.add_sales((sold_at, 1, 1.0))
        tillflow(
            f"account --source {topic.path} --start earliest {ledger_arg} --output {totals_dir} {once}"
        )
    assert "09:00:00" not in tillflow(f"export {totals_dir}")
    assert tillflow(f"repair {ledger_arg} --table {totals_dir}") == "Records added: 1\n"
    assert "09:00:00" in tillflow(f"export {totals_dir}")


def test_backfill_overwrites_only_dates_in_input(spark, tillflow, tills, tmp_path):
    tills.add_records(
        ("2024-10-20 09:10", 1, 1, 1.0), ("09:10", 1, 1, 2.0), ("10:10", 2, 1, 3.0)
    )
    tills.add_records(("09:20", 1, 1, 5.0))
    for file in ("1.parquet", "2.parquet"):
        tillflow(
            f"backfill --input {tills.path}/{file} --output {tmp_path}/totals --window 1h"
        )
    totals = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/totals"), "window_start", "total_cost"
    )
    assert totals == [(at("2024-10-20 09:00"), 1.0), (at("09:00"), 5.0)]


def test_backfill_validates_input_schema_before_writing(spark, tillflow, tmp_path):
    spark.range(1).selectExpr("'soon' AS transaction_ts").write.parquet(
        f"{tmp_path}/input"
    )
    with pytest.raises(
        ValueError, match="transaction_ts should be timestamp_ntz but is string"
    ):
        tillflow(f"backfill --input {tmp_path}/input --output {tmp_path}/totals")
    assert not (tmp_path / "totals").exists()


def test_late_record_updates_earlier_load_exactly_once(
    spark, tillflow, tills, tmp_path
):
    arrival_times = [
        at("23:59:59.999999"),
        at("2024-10-22 00:00"),
        at("2024-10-23 00:00"),
    ]
    tills.add(
        [
            (n, received_at, at("09:10"), None, 1, 1, 2.0)
            for n, received_at in enumerate(arrival_times)
        ]
        * 2
    )
    load_command = f"load --input {tills.path} --output {tmp_path}/totals --date"
    outputs = [tillflow(f"{load_command} 2024-10-{day}") for day in (21, 22, 21)]
    assert ["was added" in stdout for stdout in outputs] == [True, True, False]
    tillflow(f"export {tmp_path}/totals --output {tmp_path}/plain")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/plain"), "total_cost", "n_loads"
    ) == [(4.0, 2)]


def test_older_price_change_does_not_overwrite_newer(spark, tillflow, tmp_path):
    newer = [(3, 1, at("12:00"), None), (4, 2, at("12:00"), 7.0)]
    older = [
        (5, 1, at("11:00"), 8.0),
        (1, 2, at("12:00"), 6.0),
        (2, 3, at("11:00"), 5.0),
    ]
    for label, changes in enumerate([newer, older, newer]):
        data_dir = write_tables(
            tmp_path / str(label), product_prices=[(1, 1.0)], price_changes=changes
        )
        input_args = f"--initial {data_dir}/product_prices.parquet --changes {data_dir}/price_changes.parquet"
        tillflow(
            f"update-prices {input_args} --output {tmp_path}/prices --label {label}"
        )
    prices_df = KeyedTable(spark, f"{tmp_path}/prices").read()
    assert dict(collect_sorted_rows(prices_df, "product_id", "unit_price")) == {
        1: None,
        2: 7.0,
        3: 5.0,
    }


def test_store_compact_and_correct_clocks_commands(spark, tillflow, tills, tmp_path):
    tills.add([(1, at("09:00"), at("09:00"), 1, 1, 1, 2.0)] * 2)
    tillflow(f"store --input {tills.path} --output {tmp_path}/sales")
    tillflow(f"compact {tmp_path}/sales --output {tmp_path}/tally")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tally"), "n_before", "n_after"
    ) == [(2, 1)]
    tillflow(
        f"correct-clocks --input {tills.path} --errors {tmp_path}/errors --output {tmp_path}/timed"
    )
    assert collect_sorted_rows(
        KeyedTable(spark, f"{tmp_path}/timed").read(), "corrected_ts"
    ) == [(at("09:00"),)]


def test_named_queries_are_listed_and_run(tillflow, awkward_dir):
    assert [line.split()[0] for line in tillflow("queries").splitlines()] == list(
        discover_queries()
    )
    assert "n_untimed" in tillflow(f"query shop_totals --data {awkward_dir}")
    with pytest.raises(SystemExit, match="no query 'everything'"):
        tillflow(f"query everything --data {awkward_dir}")
