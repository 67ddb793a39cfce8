"""Tests for sales table compaction, totals repair, clock skew correction and consumer sizing."""

import random
from datetime import date, timedelta

import pytest

from tests.support import (
    at,
    make_envelope,
    make_dataframe,
    collect_sorted_rows,
    till_records,
)
from tillflow.cli import main
from tillflow.files import StoragePath
from tillflow.functions.times import DAY, MILLISECOND, MINUTE, SECOND
from tillflow.jobs import compaction
from tillflow.jobs.backlog import simulate_consumer_backlog
from tillflow.jobs.clocks import correct_clocks
from tillflow.jobs.compaction import compact_sales, read_sales, append_loads
from tillflow.jobs.lateness import add_to_totals, open_totals, repair_totals
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.tables import SHOP_MESSAGES, TILL_RECORDS

SALE_TIMES = [at("09:00"), at("2024-10-22 09:00"), None]
RECORDS = [
    (n, at("10:00") + n % 4 * DAY, SALE_TIMES[n % 3], 1, n, 1, 0.5) for n in range(600)
]


@pytest.fixture
def table(tills, tmp_path) -> str:
    tills.add(RECORDS + RECORDS[:30])
    main(["store", "--input", tills.path, "--output", f"{tmp_path}/sales"])
    return f"{tmp_path}/sales"


def read_record_ids(spark, table_path):
    return [
        record_id
        for (record_id,) in collect_sorted_rows(
            read_sales(spark, table_path), "record_id"
        )
    ]


def test_compaction_targets_file_size_and_rewrites_only_partitions_with_new_loads(
    spark, table
):
    report = compact_sales(spark, table, file_bytes=4000)
    metrics = collect_sorted_rows(
        report,
        "n_loads",
        "n_before",
        "files_before",
        "n_after",
        "files_after",
        "total_cost",
    )
    assert metrics == [(4, 210, 4, 200, 3, 100.0)] * 3
    assert read_record_ids(spark, table) == list(range(600))

    files_before = set(read_sales(spark, table).inputFiles())
    append_loads(till_records(spark, [RECORDS[1][1:]]), table)
    report = compact_sales(spark, table)
    rewritten = report.filter("n_before > n_after")
    assert collect_sorted_rows(rewritten, "event_date", "files_after") == [
        (date(2024, 10, 22), 1)
    ]
    assert len(files_before & set(spark.read.parquet(table).inputFiles())) == 6
    assert read_record_ids(spark, table) == list(range(600))


@pytest.mark.parametrize("renames_before_crash", [0, 2, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_records(
    spark, table, monkeypatch, renames_before_crash
):
    original_rename = StoragePath.rename
    allowed_renames = iter(range(renames_before_crash))

    def rename_or_fail(self, target):
        if next(allowed_renames, None) is None:
            raise OSError("the job is killed")
        original_rename(self, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(StoragePath, "rename", rename_or_fail)
        compact_sales(spark, table)
    ids_after_crash = read_record_ids(spark, table)
    assert set(ids_after_crash) == set(range(600)) and len(ids_after_crash) <= 630
    compact_sales(spark, table)
    assert read_record_ids(spark, table) == list(range(600))


def test_compaction_aborts_when_new_files_are_missing_a_record(
    spark, table, monkeypatch
):
    read_rows = compaction._rows
    monkeypatch.setattr(
        compaction,
        "_rows",
        lambda folder: read_rows(folder).filter(
            "record_id != 7" if folder.path.endswith("new") else "true"
        ),
    )
    with pytest.raises(RuntimeError, match="lose 1 records"):
        compact_sales(spark, table)
    assert len(read_record_ids(spark, table)) == 630


def test_compaction_parallelism_scales_with_record_count_not_file_count(
    spark, table, monkeypatch
):
    monkeypatch.setattr(compaction, "RECORDS_PER_TASK", 30, raising=False)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    report = compact_sales(spark, table)
    assert (
        collect_sorted_rows(report, "n_before", "n_after", "files_after")
        == [(210, 200, 1)] * 3
    )

    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    # One stage deduplicates, and the other verifies that no records were lost.
    assert [stage.numCompletedTasks for stage in stages].count(630 // 30) == 2


def test_repair_totals_is_idempotent(spark, tmp_path):
    def make_sales(*shops):
        return till_records(
            spark, [(at("12:00"), at("09:00"), shop, 1, 1, 2.0) for shop in shops]
        )

    totals = open_totals(make_sales(), f"{tmp_path}/totals")
    add_to_totals(totals, make_sales(1, None), "kept")
    for _ in range(2):
        report = repair_totals(totals, make_sales(None, 3), "repair")
        assert dict(collect_sorted_rows(report, "shop_id", "repair_kind")) == {
            None: "update",
            3: "insert",
        }
        assert dict(collect_sorted_rows(totals.read(), "shop_id", "total_cost")) == {
            1: 2.0,
            None: 4.0,
            3: 2.0,
        }


def test_only_consistent_and_significant_clock_skew_is_corrected(spark, tmp_path):
    def make_sales(shop, sales_per_day, *daily_skews):
        arrival_times = [at("09:00:30") + day * DAY for day in range(len(daily_skews))]
        return [
            (received_at, received_at + skew * SECOND - n * SECOND, shop, 1, 1, 1.0)
            for received_at, skew in zip(arrival_times, daily_skews)
            for n in range(sales_per_day)
        ]

    records = (
        make_sales(1, 5, 100, 110, 120, 9000)
        + make_sales(2, 19, 500)
        + make_sales(3, 20, 59)
        + make_sales(4, 20, -60)
    )
    records += make_sales(None, 20, 500) + [(at("09:00"), None, 1, 1, 1, 1.0)]
    paths = f"{tmp_path}/errors", f"{tmp_path}/sales"
    corrected = correct_clocks(till_records(spark, records), *paths)
    skew_by_shop = dict(collect_sorted_rows(corrected, "shop_id", "clock_error_ms"))
    assert skew_by_shop == {1: 120_000, 2: 0, 3: 0, 4: -60_000, None: 0}
    actual = collect_sorted_rows(corrected, "record_id", "corrected_ts", "moved")
    assert (actual[0], actual[-1]) == ((1, at("09:00:10"), True), (100, None, False))

    rerun_input = corrected.withColumn("transaction_ts", corrected.corrected_ts).select(
        *TILL_RECORDS.columns
    )
    assert set(
        collect_sorted_rows(
            correct_clocks(rerun_input, *paths), "clock_error_ms", "moved"
        )
    ) == {(0, False)}
    assert (
        collect_sorted_rows(KeyedTable(spark, paths[0]).read(), "clock_error_ms")
        == [(0,)] * 4
    )


def test_consumer_backlog_matches_reference_queue_simulation(spark):
    def simulate_queue(arrival_times, batch_limit):
        now, queue, peak_backlog, waits_ms = at("08:00"), list(arrival_times), 0, []
        while queue:
            now += 5 * SECOND
            for _ in range(batch_limit):
                if queue and queue[0] < now:
                    waits_ms.append((now - queue.pop(0)) // MILLISECOND)
            peak_backlog = max(
                peak_backlog, sum(arrival_time < now for arrival_time in queue)
            )
        return (
            len(waits_ms),
            peak_backlog,
            max(waits_ms),
            sum(wait > 300_000 for wait in waits_ms),
            now,
        )

    rng = random.Random(4)
    arrivals_by_partition = [
        [
            at("09:00")
            + n // burst_size * MINUTE
            + timedelta(seconds=rng.randrange(40) / 2)
            for n in range(300)
        ]
        for burst_size in (3, 25, 150)
    ]
    messages = (
        make_envelope(n * 1000, None, arrival_time, partition)
        for partition, arrival_times in enumerate(arrivals_by_partition)
        for n, arrival_time in enumerate(arrival_times)
    )
    actual = simulate_consumer_backlog(
        make_dataframe(spark, SHOP_MESSAGES, messages), 5 * SECOND, (1, 2, 7, 100)
    )
    assert collect_sorted_rows(actual) == [
        (batch_limit, partition, *simulate_queue(arrival_times, batch_limit))
        for batch_limit in (1, 2, 7, 100)
        for partition, arrival_times in enumerate(arrivals_by_partition)
    ]
