"""Tests for replaying history as a stream: batches depend on arrival time, not file layout or size."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FileStreamSource,
    at,
    make_envelope,
    collect_sorted_rows,
    make_sale_json,
)
from tillflow.functions.times import HOUR
from tillflow.sources.history import DatePartitionedFiles
from tillflow.sources.tables import SHOP_MESSAGES
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.replay import Replay
from tillflow.streaming.run import StreamRun
from tillflow.streaming.totals import consume_topic

HOURS = [at("00:00") + n * HOUR for n in range(192)]


def make_out_of_order_topic(spark, topic_dir, n_files) -> FolderTopic:
    """Create a topic with one on-time sale per hour for eight days, randomly distributed across files."""
    messages = [
        make_envelope(n, make_sale_json(time, 1, 1.0), time)
        for n, time in enumerate(HOURS)
    ]
    random.Random(n_files).shuffle(messages)
    source = FileStreamSource(spark, topic_dir, SHOP_MESSAGES)
    for file_index in range(n_files):
        source.add(messages[file_index::n_files])
    return FolderTopic(source.path)


@pytest.mark.parametrize("n_files", [1, 64])
def test_backlog_is_consumed_in_one_batch_without_data_loss(spark, tmp_path, n_files):
    topic = make_out_of_order_topic(spark, tmp_path / "topic", n_files)
    with StreamRun(f"{tmp_path}/progress") as run:
        totals = consume_topic(
            run, spark, topic, f"{tmp_path}/totals", "update", start="earliest"
        )
    assert collect_sorted_rows(totals.read(), "window_start", "n_sales") == [
        (hour, 1) for hour in HOURS
    ]
    assert len(run.queries[0].recentProgress) == 1


def test_date_partitioning_writes_one_file_per_date_regardless_of_input_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    messages = make_out_of_order_topic(spark, tmp_path / "topic", 64).read(session)
    assert messages.rdd.getNumPartitions() == 64
    with DatePartitionedFiles(messages, "msg_ts") as partitioned_files:
        daily_dfs = [partitioned_files.read(day) for day in partitioned_files.dates]
        assert [(len(df.inputFiles()), df.count()) for df in daily_dfs] == [(1, 24)] * 8


def test_replay_splits_single_file_date_across_partitions(spark, tmp_path):
    n_rows, partition_sizes = 200_000, []
    ids = spark.range(n_rows, numPartitions=1)
    df = ids.selectExpr(
        "md5(string(id)) AS text", "timestamp_ntz'2024-10-21' AS arrived"
    )

    def capture_partition_sizes(batch):
        partition_sizes.extend(
            n
            for (n,) in collect_sorted_rows(
                batch.rows.groupBy(F.spark_partition_id()).count(), "count"
            )
        )

    with Replay(f"{tmp_path}/progress", [(df, "arrived")]) as run:
        run.each_batch("replay", run.streams[0], capture_partition_sizes)
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) <= n_rows / 4


def test_replay_aligns_sources_by_date_with_uneven_files(spark, tmp_path):
    def make_history(days, n_partitions, arrival_col):
        df = spark.createDataFrame([(f"2024-10-{day}",) for day in days], "day string")
        return (
            df.selectExpr(f"CAST(day AS timestamp_ntz) AS {arrival_col}").repartition(
                n_partitions
            ),
            arrival_col,
        )

    batches = []

    def capture_batch(batch):
        batches.append([time.day for (time,) in collect_sorted_rows(batch.rows)])

    histories = [
        make_history([21] * 30 + [25], 5, "logged"),
        make_history([22, 25, 25], 1, "received"),
    ]
    with Replay(f"{tmp_path}/progress", histories) as run:
        left, right = run.streams
        run.each_batch("replay", left.union(right), capture_batch)
    assert batches == [[21] * 30, [22], [25] * 3]
