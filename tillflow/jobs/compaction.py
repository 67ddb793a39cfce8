"""Compact the small files that daily loads create in the sales table.

The table is plain Parquet partitioned as ``event_date=DATE/load=NAME``. A compaction stages and
validates new files under ``_compactions``, which readers ignore, then swaps them in one date partition
at a time. Replaced files are retained there for the table owner to expire. Loads and compactions must
not run concurrently.
"""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.files import StoragePath
from tillflow.functions.money import money_sum
from tillflow.operators.lookup import lookup_join
from tillflow.scratch import materialize
from tillflow.session import config_defaults
from tillflow.sinks.folders import Folder, write_if_absent
from tillflow.sources.tables import TILL_RECORDS

TARGET_FILE_BYTES = 256 * 1024**2

# Target records per deduplication or validation task, regardless of date partition or file size.
RECORDS_PER_TASK = 500_000

# Concurrent writers let a task with only a few output files skip the sort by partition columns.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCHEMA = f"{TILL_RECORDS.schema}, event_date date, load string"
_COMPACTED_PREFIX = "compacted-"


def append_loads(records: DataFrame, path: str) -> None:
    """Append till records to the table, with a separate ``load`` partition per arrival date."""
    _finish_partition_swaps(StoragePath(records.sparkSession, path))
    loads = TILL_RECORDS.check(records).select(
        *TILL_RECORDS.columns,
        F.to_date("transaction_ts").alias("event_date"),
        F.to_date("received_at").cast("string").alias("load"),
    )
    partition_cols = ["event_date", "load"]
    with config_defaults(records.sparkSession, _SHUFFLE_CLEANUP_CONF):
        loads.hint("rebalance", *partition_cols).write.parquet(
            path, mode="append", partitionBy=partition_cols
        )


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the table after completing any interrupted partition swap."""
    table = StoragePath(spark, path)
    _finish_partition_swaps(table)
    return _rows(table)


def compact_sales(
    spark: SparkSession, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Deduplicate each date partition with new loads and rewrite it into files of about ``file_bytes``.

    Returns ``n_loads``, ``n_before``, ``files_before``, ``n_after``, ``files_after`` and ``total_cost``
    for every date. The report for the rewritten dates is also stored in the compaction directory.
    """
    table = StoragePath(spark, path)
    _finish_partition_swaps(table)
    before = materialize(_compute_partition_stats(table), "dates")
    if not (plan := before.filter("has_loads")).isEmpty():
        work_dir = table / "_compactions" / uuid.uuid4().hex
        _rewrite_partitions(table, plan, work_dir / "new", file_bytes)
        # The report is the commit marker: once it exists, the next reader or writer completes the swap.
        write_if_absent(
            _compare_partition_stats(plan, _compute_partition_stats(work_dir / "new")),
            work_dir / "report",
        )
        _finish_partition_swaps(table)
    return materialize(
        _compare_partition_stats(before, _compute_partition_stats(table)), "tally"
    )


def _rows(folder: StoragePath) -> DataFrame:
    return Folder(folder.spark, folder.path, StructType.fromDDL(_SCHEMA)).read()


def _date_key() -> Column:
    """Return the event date as a non-null join key."""
    return F.coalesce(F.col("event_date").cast("string"), F.lit("")).alias("date_key")


def _compute_partition_stats(folder: StoragePath) -> DataFrame:
    file_stats = (
        _rows(folder)
        .groupBy("event_date", "load", "_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("n_rows"),
            F.collect_set(F.to_date("received_at")).alias("loads"),
            money_sum("total_cost").alias("total_cost"),
        )
    )
    return file_stats.groupBy("event_date", _date_key()).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("loads"))))
        .cast("long")
        .alias("n_loads"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.sum("total_cost").alias("total_cost"),
        F.bool_or(~F.col("load").startswith(_COMPACTED_PREFIX)).alias("has_loads"),
    )


def _compare_partition_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    old_stats = before.selectExpr(
        "date_key", "event_date", "n_loads", "n_rows n_before", "n_files files_before"
    )
    new_stats = after.selectExpr(
        "date_key", "n_rows n_after", "n_files files_after", "total_cost"
    )
    return old_stats.join(new_stats, "date_key").drop("date_key")


def _rewrite_partitions(
    table: StoragePath, plan: DataFrame, target: StoragePath, file_bytes: int
) -> None:
    """Write the planned partitions to ``target``, deduplicated, and verify that no records are lost.

    Rows take dozens of times their file size in memory, so deduplicate before repartitioning by file.
    """
    sizes = plan.select(
        "date_key", "n_rows", F.ceil(F.col("n_bytes") / file_bytes).alias("n_files")
    )
    n_dates, n_rows, n_files = sizes.agg(
        F.count("*"), F.sum("n_rows"), F.sum("n_files")
    ).first()
    n_cores = table.spark.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(n_rows / RECORDS_PER_TASK))

    keyed_rows = _rows(table).select("*", _date_key())
    source_rows = lookup_join(
        keyed_rows, sizes.drop("n_rows"), ["date_key"], "inner", max_rows=n_dates
    )
    deduplicated = (
        source_rows.drop("load", "date_key")
        .repartition(n_tasks, "record_id")
        .distinct()
    )
    file_bucket = F.concat(
        F.lit(_COMPACTED_PREFIX), F.pmod(F.xxhash64("record_id"), "n_files")
    )
    bucketed = deduplicated.select(
        *TILL_RECORDS.columns, "event_date", file_bucket.alias("load")
    )
    partition_cols = ["event_date", "load"]
    with config_defaults(table.spark, _CONCURRENT_WRITERS_CONF | _SHUFFLE_CLEANUP_CONF):
        bucketed.repartition(max(n_cores, 2 * n_files), *partition_cols).write.parquet(
            target.path, partitionBy=partition_cols
        )

    if n_missing := _count_missing_records(source_rows, _rows(target), n_tasks):
        raise RuntimeError(
            f"compacting would lose {n_missing} records, so the table is left as it is"
        )


def _count_missing_records(
    source_rows: DataFrame, target_rows: DataFrame, n_tasks: int
) -> int:
    key_cols = ["event_date", "record_id"]
    combined = source_rows.select(*key_cols, F.lit(False).alias("kept")).union(
        target_rows.select(*key_cols, F.lit(True))
    )
    records = (
        combined.repartition(n_tasks, *key_cols)
        .groupBy(*key_cols)
        .agg(F.bool_or("kept").alias("kept"))
    )
    return records.filter(~F.col("kept")).count()


def _finish_partition_swaps(table: StoragePath) -> None:
    """Swap in the date partitions of validated compactions. Each step is safe to retry after a crash."""
    compactions_dir = table / "_compactions"
    for work_dir in (compactions_dir / name for name in compactions_dir.names()):
        if (work_dir / "report").exists():
            for partition in (work_dir / "new").names():
                (work_dir / "replaced").make_folder()
                if (table / partition).exists():
                    (table / partition).rename(work_dir / "replaced" / partition)
                (work_dir / "new" / partition).rename(table / partition)
