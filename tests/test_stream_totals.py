"""Tests for the streaming totals job: output modes, watermarks, and checkpoint recovery."""

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    copy_uncommitted_checkpoint,
    make_envelope,
    collect_sorted_rows,
    make_sale_json,
)
from tillflow.functions.times import DAY, MINUTE
from tillflow.functions.wire import decode_sales
from tillflow.operators.lateness import classify_lateness
from tillflow.operators.windows import window_totals
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.advice import advise_lateness
from tillflow.streaming.dedup import keep_distinct_totals
from tillflow.streaming.ledger import maintain_ledger, repair_from_ledger
from tillflow.streaming.run import StreamRun
from tillflow.streaming.totals import (
    append_hourly_figures,
    consume_topic,
    maintain_guarded_totals,
    keep_totals,
    log_updates,
)
from tillflow.streaming.windowing import Windowing

# Micro-batches of (time, shop, cost). The sales costing 1000 and 7 arrive after their windows close.
BATCHES = [
    [("08:50:30.174", 1, 85)],
    [("08:57:30.175", 1, 102)],
    [("08:57:31", 1, 1)],
    [("08:50:40", 1, 1000), ("08:52:10", 1, 2000)],
    [("09:10:00", 1, 1)],
    [("08:57:40", 1, 5)],
    [("08:57:41", 1, 7)],
]
ALL_TOTALS = [
    ("08:50", 1085, 2),
    ("08:52", 2000, 1),
    ("08:57", 115, 4),
    ("09:10", 1, 1),
]
WATERMARKED_TOTALS = [
    ("08:50", 85, 1),
    ("08:52", 2000, 1),
    ("08:57", 108, 3),
    ("09:10", 1, 1),
]
EXPECTED_BY_OUTPUT_MODE = {
    "complete": ALL_TOTALS,
    "update": WATERMARKED_TOTALS,
    "append": WATERMARKED_TOTALS[:-1],
}


def minutes(table) -> list[tuple]:
    rows = collect_sorted_rows(table.read(), "window_start", "total_cost", "n_sales")
    return [(f"{start:%H:%M}", *measures) for start, *measures in rows]


def fill(topic, batches):
    for batch in batches:
        topic.add_sales(*batch)
    return decode_sales(topic.stream())


@pytest.mark.parametrize("mode", EXPECTED_BY_OUTPUT_MODE)
def test_output_mode_recovers_from_restart_and_batch_replay(topic, tmp_path, mode):
    with StreamRun(f"{tmp_path}/progress") as run:
        keep_totals(run, fill(topic, BATCHES[:4]), f"{tmp_path}/totals", mode)
    with StreamRun(copy_uncommitted_checkpoint(tmp_path / "progress")) as run:
        totals = keep_totals(run, fill(topic, BATCHES[4:]), f"{tmp_path}/totals", mode)
    assert run.queries[0].recentProgress[0].batchId == 3
    assert minutes(totals) == EXPECTED_BY_OUTPUT_MODE[mode]
    n_state_rows = run.queries[0].lastProgress.stateOperators[0].numRowsTotal
    assert n_state_rows == (4 if mode == "complete" else 1)


def test_late_sale_within_watermark_updates_emitted_total(topic, tmp_path):
    batches = [
        [("08:50:30.174", 1, 40), ("08:50:30.174", 1, 45)],
        [("08:51:30.174", 1, 40), ("08:51:30.174", 1, 22)],
        [("08:52:30.174", 1, 40), ("08:52:30.174", 1, 80)],
        [("08:53:30.174", 2, 40)],
        [("08:53:30.175", 2, 40)],
        [("08:54:30.174", 2, 15), ("08:54:30.174", 1, 40)],
        [("08:55:30.175", 1, 40), ("08:55:30.175", 1, 19.98)],
        [("08:51:30.174", 1, 44)],
    ]
    with StreamRun(f"{tmp_path}/progress") as run:
        log_updates(run, fill(topic, batches), f"{tmp_path}/log")
    with StreamRun(copy_uncommitted_checkpoint(tmp_path / "progress")) as run:
        log = log_updates(run, fill(topic, []), f"{tmp_path}/log")
    assert collect_sorted_rows(
        log.read(), "batch_id", "window_start", "shop_id", "total_cost", "n_sales"
    ) == [
        (0, at("08:50"), 1, 85, 2),
        (1, at("08:51"), 1, 62, 2),
        (2, at("08:52"), 1, 120, 2),
        (3, at("08:53"), 2, 40, 1),
        (4, at("08:53"), 2, 80, 2),
        (5, at("08:54"), 1, 40, 1),
        (5, at("08:54"), 2, 15, 1),
        (6, at("08:55"), 1, 59.98, 2),
        (7, at("08:51"), 1, 106, 3),
    ]


def test_totals_are_correct_after_read_task_retries(topic, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost")

    sales = fill(topic, [sum(BATCHES, [])])
    with StreamRun(f"{tmp_path}/progress") as run:
        totals = keep_totals(
            run, sales.mapInArrow(fail_first_attempt, sales.schema), f"{tmp_path}/out"
        )
    assert minutes(totals) == ALL_TOTALS


def test_late_sale_updates_only_open_sliding_windows(topic, tmp_path):
    sales = fill(
        topic, [[("09:00:00", 2, 1)], [("09:00:00", 2, 1)], [("08:53:30", 1, 9)]]
    )
    with StreamRun(f"{tmp_path}/progress") as run:
        totals = keep_totals(
            run, sales, f"{tmp_path}/out", "update", Windowing(3 * MINUTE, MINUTE)
        )
    assert collect_sorted_rows(totals.read().filter("shop_id = 1"), "window_end") == [
        (at("08:56"),)
    ]


@pytest.mark.parametrize("job", [keep_totals, keep_distinct_totals])
def test_first_batch_keeps_events_at_or_before_unix_epoch(topic, tmp_path, job):
    sales = fill(
        topic,
        [[("1969-12-31 19:00:30", 1, 1), ("1970-01-01 00:00", 1, 2), ("09:00", 1, 3)]],
    )
    with StreamRun(f"{tmp_path}/progress") as run:
        totals = job(run, sales, f"{tmp_path}/totals")
    assert minutes(totals) == [("19:00", 1, 1), ("00:00", 2, 1), ("09:00", 3, 1)]


def test_streaming_matches_batch_when_slide_does_not_divide_window(
    spark, topic, tmp_path
):
    sales = fill(topic, [sum(BATCHES, [])])
    length, slide = 17 * MINUTE, 11 * MINUTE
    with StreamRun(f"{tmp_path}/progress") as run:
        totals = keep_totals(
            run, sales, f"{tmp_path}/totals", "complete", Windowing(length, slide)
        )
    static_sales = decode_sales(FolderTopic(topic.path).read(spark))
    assert collect_sorted_rows(totals.read()) == collect_sorted_rows(
        window_totals(static_sales, length, slide)
    )


def test_batch_lateness_classification_matches_streaming_watermark(spark, topic):
    for day, batch in enumerate(BATCHES, 21):
        topic.add_sales(*batch, arrived=f"2024-10-{day} 12:00")
    classified = classify_lateness(
        decode_sales(FolderTopic(topic.path).read(spark)), "msg_ts", DAY
    )
    late = dict(
        collect_sorted_rows(
            classified.filter("status != 'on_time'"), "total_cost", "status"
        )
    )
    assert late == {1000: "dropped", 2000: "late_kept", 7: "dropped"}


def test_ledger_records_dropped_sales_and_repair_is_idempotent(spark, topic, tmp_path):
    def run_ledger(checkpoint, batches):
        with StreamRun(checkpoint) as run:
            ledger = maintain_ledger(
                run, fill(topic, batches), f"{tmp_path}/ledger", f"{tmp_path}/totals"
            )
        return ledger, KeyedTable(spark, f"{tmp_path}/totals")

    ledger, totals = run_ledger(f"{tmp_path}/progress", BATCHES[:4])
    assert minutes(totals)[0] == WATERMARKED_TOTALS[0]
    assert [repair_from_ledger(ledger, totals) for _ in range(2)] == [1, 0]

    ledger, totals = run_ledger(
        copy_uncommitted_checkpoint(tmp_path / "progress"), BATCHES[4:]
    )
    counts = collect_sorted_rows(
        ledger.batches.read(), "batch_id", "n_counted", "n_dropped"
    )
    assert [row[1:] for row in counts] == [(1, 0)] * 3 + [(1, 1)] + [(1, 0)] * 2 + [
        (0, 1)
    ]
    assert repair_from_ledger(ledger, totals) == 1
    assert minutes(totals) == ALL_TOTALS


def test_ledger_rejects_restart_with_different_checkpoint(topic, tmp_path):
    def run_ledger(checkpoint):
        with StreamRun(f"{tmp_path}/{checkpoint}") as run:
            maintain_ledger(run, fill(topic, BATCHES[:1]), f"{tmp_path}/ledger")

    run_ledger("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_ledger("second")


def test_future_dated_sale_does_not_advance_watermark(spark, topic, tmp_path):
    topic.add_sales(("2024-10-23 12:00", 9, 1), ("12:05", 1, 1), arrived="12:00")
    topic.add_sales(("12:01", 1, 2), arrived="12:01")
    topic.add_sales(("12:02", 1, 3), arrived="12:02")
    with StreamRun(f"{tmp_path}/progress") as run:
        totals = maintain_guarded_totals(
            run, fill(topic, []), f"{tmp_path}/totals", f"{tmp_path}/ahead"
        )
    assert minutes(totals) == [("12:01", 2, 1), ("12:02", 3, 1), ("12:05", 1, 1)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ahead"), "shop_id") == [
        (9,)
    ]


def test_deduplicates_messages_across_restart(topic, tmp_path):
    original = make_sale_json(at("12:00:10"), 1, 5.0)
    for payloads in ([original, original], [original, original + b" "]):
        topic.add_messages(*payloads)
        with StreamRun(f"{tmp_path}/progress") as run:
            totals = keep_distinct_totals(run, fill(topic, []), f"{tmp_path}/totals")
    assert minutes(totals) == [("12:00", 10, 2)]


def test_watermark_evicts_dedup_state_and_drops_late_duplicates(topic, tmp_path):
    sales = fill(
        topic,
        [[("09:00", 1, 1), ("09:01", 1, 2)], [("12:00", 1, 4)], [("12:01", 1, 8)]],
    )
    topic.add_sales(("09:00", 1, 1))
    with StreamRun(f"{tmp_path}/progress") as run:
        totals = keep_distinct_totals(run, sales, f"{tmp_path}/totals")
    operators = run.queries[0].lastProgress.stateOperators
    state_row_counts = {
        operator.operatorName: operator.numRowsTotal for operator in operators
    }
    assert state_row_counts["dedupe"] == 2
    assert minutes(totals) == [
        ("09:00", 1, 1),
        ("09:01", 2, 1),
        ("12:00", 4, 1),
        ("12:01", 8, 1),
    ]


def test_finalized_hours_are_appended_once_across_reruns(topic, tmp_path):
    topic.add_sales(("09:00", 1, 1), ("09:00", 1, 2), ("09:59", 1, 4), ("10:05", 1, 8))
    for _ in range(2):
        with StreamRun(f"{tmp_path}/progress") as run:
            hourly_totals = append_hourly_figures(
                run, fill(topic, []), f"{tmp_path}/hours"
            )
        assert collect_sorted_rows(hourly_totals.read().drop("window_date")) == [
            (at("09:00"), 1, 7.0, 3, 2, 2)
        ]


def test_delay_estimates_are_refreshed_by_each_batch(topic, tmp_path):
    for sold_at, n_sales, expected in (
        ("11:59", 100, (100, 60_000)),
        ("11:00", 50, (150, 3_600_000)),
    ):
        topic.add_sales(*[(sold_at, 1, 1)] * n_sales, arrived="12:00")
        with StreamRun(f"{tmp_path}/progress") as run:
            estimates = advise_lateness(run, fill(topic, []), f"{tmp_path}/advice")
        assert (
            collect_sorted_rows(estimates.read(), "n_sales", "delay_ms")
            == [expected] * 4
        )
        assert run.queries[0].lastProgress.stateOperators[0].numRowsTotal == 1


def test_new_consumer_starts_at_latest_offset_then_resumes_from_checkpoint(
    spark, topic, tmp_path
):
    def consume(**kwargs):
        with StreamRun(f"{tmp_path}/progress") as run:
            return consume_topic(
                run, spark, FolderTopic(topic.path), f"{tmp_path}/totals", **kwargs
            )

    topic.add_sales(("08:00", 1, 1))
    assert minutes(consume()) == []
    topic.add_sales(("08:01", 1, 2))
    topic.add(
        [make_envelope(0, make_sale_json(at("08:02"), 1, 3), at("12:00"), partition=5)]
    )
    assert minutes(consume(start="earliest")) == [("08:01", 2, 1), ("08:02", 3, 1)]


def test_query_failure_stops_other_queries_and_restores_session_conf(
    spark, topic, tmp_path
):
    def fail(batch):
        raise OSError("disk full")

    original_conf = spark.conf.getAll
    sales = fill(topic, BATCHES[:1])
    with pytest.raises(StreamingQueryException, match="disk full"):
        with StreamRun(
            f"{tmp_path}/progress", until_stopped=True, state_partitions=1
        ) as run:
            keep_totals(run, sales, f"{tmp_path}/totals")
            run.each_batch("failing", sales, fail)
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_rejects_unknown_output_mode(topic, tmp_path):
    with pytest.raises(ValueError, match="output mode"):
        keep_totals(
            StreamRun(str(tmp_path)), fill(topic, []), f"{tmp_path}/totals", "upsert"
        )
