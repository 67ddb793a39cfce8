"""Tests for streaming jobs whose output changes across micro-batches and restarts."""

import random
from datetime import date
from itertools import product

import pytest

from tests.support import (
    FileStreamSource,
    at,
    copy_uncommitted_checkpoint,
    make_envelope,
    collect_sorted_rows,
    make_sale_json,
)
from tillflow.functions.times import MILLISECOND, MINUTE
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import SENDER_LOG
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.board import keep_product_board
from tillflow.streaming.deliveries import find_hot_keys, match_deliveries
from tillflow.streaming.ingest import ingest_messages
from tillflow.streaming.run import StreamRun
from tillflow.streaming.sessions import keep_sessions
from tillflow.streaming.silence import watch_silence


def make_recovery_runner(job, tills, tmp_path):
    """Return a function that adds records, runs ``job``, and returns its output.

    Every call after the first recovers from a simulated crash.
    """
    checkpoint = None

    def run_batch(*records):
        nonlocal checkpoint
        checkpoint = (
            copy_uncommitted_checkpoint(checkpoint)
            if checkpoint
            else f"{tmp_path}/progress"
        )
        tills.add_records(*records)
        with StreamRun(checkpoint) as run:
            table = job(run, tills.stream(), f"{tmp_path}/table")
        return table.read()

    return run_batch


def test_late_sale_merges_two_sessions(tills, tmp_path):
    run_batch = make_recovery_runner(keep_sessions, tills, tmp_path)
    assert (
        run_batch(
            ("09:00", 1, 1, 1.0), ("09:30", 1, 1, 2.0), ("09:45:00.000001", 1, 1, None)
        ).count()
        == 3
    )
    assert collect_sorted_rows(run_batch(("09:15", 1, 1, 4.0))) == [
        (1, at("09:00"), at("09:30"), 7.0, 3),
        (1, at("09:45:00.000001"), at("09:45:00.000001"), None, 1),
    ]


def test_batch_writes_only_updated_sessions(spark, tills, tmp_path):
    run_batch = make_recovery_runner(keep_sessions, tills, tmp_path)
    run_batch(
        ("09:00", 1, 1, 1.0),
        ("12:00", 1, 1, 2.0),
        ("15:00", 1, 1, 4.0),
        ("12:00", 2, 1, 8.0),
    )
    sessions = run_batch(("11:50", 1, 1, 16.0))
    assert sorted(collect_sorted_rows(sessions, "total_cost")) == [
        (1.0,),
        (4.0,),
        (8.0,),
        (18.0,),
    ]
    table = KeyedTable(spark, f"{tmp_path}/table")
    assert collect_sorted_rows(table.written_by(table.labels()[-1])) == [
        (1, at("11:50"), at("12:00"), 18.0, 2)
    ]


def test_alert_opens_during_inactivity_and_closes_when_sales_resume(tills, tmp_path):
    run_batch = make_recovery_runner(watch_silence, tills, tmp_path)
    assert (
        collect_sorted_rows(
            run_batch(
                ("09:00", 1, 1, 1.0), ("09:30", 2, 1, 1.0), ("23:00", None, 1, 1.0)
            )
        )
        == []
    )
    assert collect_sorted_rows(run_batch(("09:31", 2, 1, 1.0))) == [
        (1, at("09:00"), None)
    ]
    assert collect_sorted_rows(run_batch(("09:50", 1, 1, 1.0))) == [
        (1, at("09:00"), at("09:50"))
    ]


def test_product_reenters_leaderboard_with_cumulative_total(tills, tmp_path):
    run_batch = make_recovery_runner(keep_product_board, tills, tmp_path)

    def update_leaderboard(*sales):
        leaderboard = run_batch(*(("09:00", 1, *sale) for sale in sales))
        return [
            row[1:]
            for row in collect_sorted_rows(
                leaderboard, "place", "product_id", "total_cost"
            )
        ]

    assert update_leaderboard((1, 30.0), (2, 20.0), (3, 10.0), (5, None)) == [
        (1, 30),
        (2, 20),
        (3, 10),
    ]
    assert update_leaderboard((4, 20.0)) == [(1, 30), (2, 20), (4, 20)]
    assert update_leaderboard((1, -25.0)) == [(2, 20), (4, 20), (3, 10)]


def test_log_line_joins_message_in_later_batch_and_state_is_evicted(
    spark, topic, tmp_path
):
    log = FileStreamSource(spark, tmp_path / "log", SENDER_LOG)
    # Synthetic log lines.
    log.add(
        [(1, 1, at("09:00"), "INFO [a] sent Sale(2024-10-21 08:00:00.000,1,1,1,5.0)")]
    )
    log.add(
        [(2, 1, at("11:00"), "INFO [a] sent Sale(2024-10-21 11:00:00.000,2,1,1,5.0)")]
    )
    for arrived_at in ("08:59:59.999", "09:05", "11:00"):
        topic.add_sales(("08:00", 1, 5.0), arrived=arrived_at)
    with StreamRun(f"{tmp_path}/progress") as run:
        matches = match_deliveries(
            run, log.stream(), topic.stream(), f"{tmp_path}/pairs", salts=1
        )
    assert collect_sorted_rows(
        matches.read(), "line_id", "msg_offset", "transit_ms"
    ) == [(1, 1, 300_000)]
    eviction_counts = (
        progress.stateOperators[0].numRowsRemoved
        for progress in run.queries[0].recentProgress
    )
    assert sum(eviction_counts) == 3


def test_join_state_stays_compact_for_high_volume_minute(spark, topic, tmp_path):
    log = FileStreamSource(spark, tmp_path / "log", SENDER_LOG)
    n_sales = 10_000
    # Synthetic log line.
    line = "INFO [a] sent Sale(2024-10-21 08:00:00.000,{},1,1,5.0)"
    log.add((shop, 1, at("09:00"), line.format(shop)) for shop in range(n_sales))
    topic.add_sales(*(("08:00", shop, 5.0) for shop in range(n_sales)), arrived="09:01")
    with StreamRun(f"{tmp_path}/progress") as run:
        matches = match_deliveries(
            run, log.stream(), topic.stream(), f"{tmp_path}/pairs", salts=1
        )
    assert collect_sorted_rows(matches.read(), "line_id", "msg_offset") == [
        (n, n) for n in range(n_sales)
    ]
    assert 0 < run.queries[0].lastProgress.stateOperators[0].numRowsTotal < n_sales / 5


@pytest.mark.parametrize("n_batches", [1, 4])
def test_join_output_is_independent_of_batch_boundaries_and_restarts(
    spark, topic, tmp_path, n_batches
):
    log = FileStreamSource(spark, tmp_path / "log", SENDER_LOG)
    rng = random.Random(7)
    sent, received = (
        sorted(
            (at("09:00") + rng.randrange(120) * MINUTE, rng.randrange(3), n)
            for n in range(200)
        )
        for _ in range(2)
    )
    # Synthetic log line.
    line = "INFO [a] sent Sale(2024-10-21 08:00:00.000,{},1,1,5.0)"
    batch_size = 200 // n_batches
    for batch_slice in (
        slice(start, start + batch_size) for start in range(0, 200, batch_size)
    ):
        log.add((n, 1, ts, line.format(shop)) for ts, shop, n in sent[batch_slice])
        topic.add(
            make_envelope(n, make_sale_json(at("08:00"), shop, 5.0), ts)
            for ts, shop, n in received[batch_slice]
        )
        with StreamRun(f"{tmp_path}/progress") as run:
            matches = match_deliveries(
                run, log.stream(), topic.stream(), f"{tmp_path}/pairs"
            )
    assert collect_sorted_rows(
        matches.read(), "line_id", "msg_offset", "shop_id", "transit_ms"
    ) == sorted(
        (line_id, offset, log_shop, (arrived_at - logged_at) // MILLISECOND)
        for (logged_at, log_shop, line_id), (arrived_at, msg_shop, offset) in product(
            sent, received
        )
        if log_shop == msg_shop and logged_at <= arrived_at <= logged_at + 5 * MINUTE
    )


def test_salted_join_emits_each_pair_once_for_duplicate_keys(spark, topic, tmp_path):
    log = FileStreamSource(spark, tmp_path / "log", SENDER_LOG)
    # Synthetic log line, ingested twice.
    log.add(
        (n, 1, at("08:59"), "INFO [a] sent Sale(2024-10-21 08:00:00.000,1,1,1,5.0)")
        for n in (1, 2)
    )
    topic.add_sales(*[("08:00", 1, 5.0)] * 50, arrived="09:01")
    with StreamRun(f"{tmp_path}/progress") as run:
        matches = match_deliveries(
            run, log.stream(), topic.stream(), f"{tmp_path}/pairs"
        )
    assert collect_sorted_rows(matches.read(), "line_id", "msg_offset") == list(
        product((1, 2), range(50))
    )


def test_hot_keys_on_either_join_side_are_detected_and_spread_across_tasks(
    spark, topic, tmp_path
):
    log = FileStreamSource(spark, tmp_path / "log", SENDER_LOG)
    n_copies = 20_000
    # Synthetic log line.
    line = "INFO [a] sent Sale(2024-10-21 08:00:00.000,{},1,1,5.0)"
    log.add(
        (n, 1, at("09:00"), line.format(shop))
        for n, shop in enumerate([1] * n_copies + [2, 3])
    )
    topic.add_sales(
        *(("08:00", shop, 5.0) for shop in [2] * n_copies + [1, 3]), arrived="09:01"
    )
    hot_keys = find_hot_keys(
        spark.read.parquet(log.path), spark.read.parquet(topic.path)
    )
    with StreamRun(f"{tmp_path}/progress", state_partitions=4) as run:
        matches = match_deliveries(
            run, log.stream(), topic.stream(), f"{tmp_path}/pairs", floods=hot_keys
        )

    hot_key_pairs = [
        pair for n in range(n_copies) for pair in ((n, n_copies), (n_copies, n))
    ]
    assert collect_sorted_rows(matches.read(), "line_id", "msg_offset") == sorted(
        [*hot_key_pairs, (n_copies + 1, n_copies + 1)]
    )
    rows_per_task = matches.read().groupBy("shop_id", "_metadata.file_name").count()
    assert max(collect_sorted_rows(rows_per_task, "count")) < (n_copies / 3,)


def test_messages_are_ingested_exactly_once_after_crash(topic, tmp_path):
    topic.add_messages(
        make_sale_json(at("09:00"), None, 1.0), b"\xff made up and damaged"
    )
    with StreamRun(f"{tmp_path}/progress") as run:
        ingest_messages(run, topic.stream(), f"{tmp_path}/landing")
    topic.add_sales(("2024-10-20 09:00", 1, 1.0))
    with StreamRun(copy_uncommitted_checkpoint(tmp_path / "progress")) as run:
        landing = ingest_messages(run, topic.stream(), f"{tmp_path}/landing")
    assert collect_sorted_rows(
        landing.read(), "msg_offset", "destination", "event_date", "msg_value"
    ) == [
        (0, "stored", date(2024, 10, 21), None),
        (1, "quarantined", None, b"\xff made up and damaged"),
        (2, "stored", date(2024, 10, 20), None),
    ]


@pytest.mark.parametrize("files_per_date", [1, 3])
def test_output_file_count_scales_with_dates_not_input_partitions(
    spark, topic, tmp_path, files_per_date
):
    sales = [
        make_sale_json(at(f"2024-10-{day} 09:00"), 1, 1.0) for day in range(21, 25)
    ]
    for partition in range(32):
        topic.add(
            make_envelope(offset, sale, at("12:00"), partition)
            for offset, sale in enumerate(sales)
        )
    with StreamRun(f"{tmp_path}/progress", state_partitions=16) as run:
        messages = FolderTopic(topic.path).follow(spark)
        landing = ingest_messages(run, messages, f"{tmp_path}/landing", files_per_date)
    assert landing.read().count() == 128
    assert len(landing.read().inputFiles()) <= 4 * files_per_date
