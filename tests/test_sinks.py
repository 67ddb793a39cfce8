from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, collect_sorted_rows
from tillflow.files import StoragePath
from tillflow.functions.columns import plus
from tillflow.scratch import materialize, create_scratch_folder, scratch_scope
from tillflow.sinks import keyed_table
from tillflow.sinks.folders import BatchLog
from tillflow.sinks.keyed_table import KeyedTable


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key int, value long"
    ).coalesce(1)


@pytest.fixture
def table(pairs, tmp_path):
    return KeyedTable.like(pairs(), f"{tmp_path}/table", ["key"])


def test_upsert_overwrites_by_key_including_null_keys(table, pairs):
    assert collect_sorted_rows(table.read()) == []
    table.upsert(pairs((1, 10), (2, 20), (None, 30)), "first")
    table.upsert(pairs((2, None), (None, 31), (3, 40)), "second")
    assert dict(collect_sorted_rows(table.read())) == {1: 10, 2: None, 3: 40, None: 31}
    assert dict(collect_sorted_rows(table.written_by("first"))) == {
        1: 10,
        2: 20,
        None: 30,
    }


def test_writes_are_idempotent_per_label(spark, table, pairs, tmp_path):
    assert table.merge(pairs((1, 10), (None, 1)), "first", {"value": plus})
    assert table.merge(pairs((2, 5), (None, 1)), "second", {"value": plus})
    reopened = KeyedTable(spark, f"{tmp_path}/table")
    assert not reopened.merge(pairs((1, 10)), "first", {"value": plus})
    assert not reopened.replace(pairs(), "second")
    assert dict(collect_sorted_rows(reopened.read())) == {1: 10, 2: 5, None: 2}


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.upsert(pairs((1, 10)), "first")
    failing_df = pairs((1, 11)).union(
        pairs((2, 0)).withColumn("value", F.raise_error("disk full"))
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, "second")
    assert collect_sorted_rows(table.read()) == [(1, 10)]
    assert table.upsert(pairs((1, 11)), "second")


def test_compaction_preserves_rows_and_bounds_directory_count(
    table, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 3)
    expected = {}
    for write_id in range(1, 12):
        updates = {write_id % 4: write_id, 100 + write_id: write_id}
        table.upsert(pairs(*updates.items()), f"write-{write_id}")
        table.discard_superseded(retention=timedelta(0))
        expected |= updates
    assert dict(collect_sorted_rows(table.read())) == expected
    assert len(list((tmp_path / "table").glob("writes=*"))) == 3


def test_writer_discards_only_its_own_superseded_writes(spark, table, pairs, tmp_path):
    table.replace(pairs((1, 1)), "earlier-run")
    second_writer = KeyedTable(spark, f"{tmp_path}/table")
    for label in ("a", "b", "c"):
        second_writer.replace(pairs((2, 2)), label)
        second_writer.discard_superseded(retention=timedelta(0))
    assert second_writer.labels() == ["earlier-run", "c"]
    assert collect_sorted_rows(second_writer.read()) == [(2, 2)]


def test_snapshot_remains_readable_after_later_writes(table, pairs):
    table.replace(pairs((1, 1)), "first")
    snapshot_df = table.read()
    for label in "abcd":
        table.replace(pairs((2, 2)), label)
        table.discard_superseded()
    assert collect_sorted_rows(snapshot_df) == [(1, 1)]


def test_deleted_key_stays_deleted_after_compaction_and_can_be_reinserted(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    table.upsert(pairs((1, 10), (2, 20), (None, 30)), "first")
    table.upsert(pairs((3, 40)), "second", deleting=pairs((1, 0), (None, 0)))
    assert collect_sorted_rows(table.read()) == [(2, 20), (3, 40)]
    table.merge(pairs((1, 5)), "third", {"value": plus})
    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 20), (3, 40)]


@pytest.mark.parametrize("n_dates", [3, 100])
def test_merge_matches_existing_rows_across_few_or_many_dates(spark, tmp_path, n_dates):
    times = [
        at("2024-03-10 23:59:59.999999") - timedelta(days=7 * n) for n in range(n_dates)
    ]
    rows = [(str(time), 1) for time in [*times, at("9999-12-31 12:00")]] + [(None, 1)]
    df = spark.createDataFrame(rows, "time string, n long")
    df = df.withColumn("time", F.col("time").cast("timestamp_ntz"))
    table = KeyedTable.like(df, f"{tmp_path}/table", ["time"])
    for label in ("first", "second"):
        table.merge(df, label, {"n": plus})
    assert collect_sorted_rows(table.read(), "n") == [(2,)] * len(rows)


def test_table_rejects_schema_mismatch(table, pairs, tmp_path):
    with pytest.raises(ValueError, match="other keys or columns"):
        KeyedTable.like(
            pairs().withColumn("more", F.lit(1)), f"{tmp_path}/table", ["key"]
        )


def test_batch_log_append_is_idempotent_per_label(spark, pairs, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", pairs().schema)
    assert collect_sorted_rows(log.read()) == []
    assert [log.append(pairs((1, n)), label) for n, label in enumerate("aab")] == [
        True,
        False,
        True,
    ]
    assert collect_sorted_rows(log.read()) == [(1, 0), (1, 2)]
    with pytest.raises(ValueError, match="label"):
        log.append(pairs(), "../elsewhere")


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    folders = [create_scratch_folder(spark, "before")]
    with scratch_scope():
        folders.append(create_scratch_folder(spark, "within"))
    folders.append(create_scratch_folder(spark, "after"))
    assert [StoragePath(spark, folder).exists() for folder in folders] == [
        True,
        False,
        True,
    ]


def test_materialize_preserves_special_characters_in_column_names(spark):
    assert materialize(spark.range(1).toDF("meta.`id`"), "odd").columns == ["meta.`id`"]
