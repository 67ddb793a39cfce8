"""Merge-on-read upserts for Parquet, which has no native ``MERGE INTO``.

Rewriting a day's totals for every micro-batch would soon take longer than the batch itself. Instead,
each upsert commits a subfolder with only its own rows, and reads select the latest row per key.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType

from tillflow.files import StoragePath
from tillflow.session import cached
from tillflow.sinks.folders import validate_label, write_if_absent

# Tiered compaction: every 16th commit compacts the previous 15, every 256th the previous 255, and so
# on. Reads scan a few dozen folders at most, and old rows are rarely rewritten.
COMPACT_EVERY = 16

# How long to retain a superseded commit so that in-flight readers can finish.
RETENTION = timedelta(minutes=15)

# Above this many dates, filtering costs more than it saves, so fall back to a full table scan.
_MAX_NAMED_DAYS = 64

_METADATA_FILE = "_table.json"
_WRITE_NAME = re.compile(r"writes=(\d+)-(\d+)-(.+)")

# Maps a column's (stored value, new value) to the merged value. The stored value is null for a new key.
Combine = Callable[[Column, Column], Column]


class _Commit(NamedTuple):
    """A subfolder containing the result of commits ``first`` through ``last``."""

    first: int
    last: int
    label: str

    @property
    def name(self) -> str:
        return f"writes={self.first:010d}-{self.last:010d}-{self.label}"


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded, newest first."""
    active: list[_Commit] = []
    for commit in sorted(commits, key=lambda commit: commit.last, reverse=True):
        if not active or commit.last < active[-1].first:
            active.append(commit)
    return active


def _commits_to_compact(commits: list[_Commit], number: int) -> list[_Commit]:
    """Return the earlier commits to compact into commit ``number``, newest first."""
    span = 1
    while number % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return [
        commit for commit in _active_commits(commits) if commit.last > number - span
    ]


class KeyedTable:
    """A table with one current row per key, using null-safe key comparison.

    Each write has a label that acts as an idempotency key: reusing an existing label is a no-op, so
    a batch can be safely retried after a failure. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing table."""
        self._spark = spark
        self._folder = StoragePath(spark, path)
        metadata = json.loads((self._folder / _METADATA_FILE).read_text())
        self.keys: list[str] = metadata["keys"]
        self.schema = StructType.fromJson(metadata["schema"])
        self._stored_schema = (
            StructType(list(self.schema)).add("_write", "long").add("_gone", "boolean")
        )
        self._dated = self.schema[self.keys[0]].dataType in (
            DateType(),
            TimestampNTZType(),
        )
        self._own_writes: set[_Commit] = set()
        self._superseded_at: dict[_Commit, float] = {}

    @classmethod
    def like(cls, df: DataFrame, path: str, keys: Sequence[str]) -> KeyedTable:
        """Open the table at ``path``, creating it with the schema of ``df`` if it does not exist."""
        spark = df.sparkSession
        schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        )
        folder = StoragePath(spark, path)
        if not (folder / _METADATA_FILE).exists():
            staging_path = folder / f"_pending-{uuid.uuid4().hex}"
            staging_path.create(
                json.dumps({"keys": list(keys), "schema": schema.jsonValue()})
            )
            staging_path.rename(folder / _METADATA_FILE)
        table = cls(spark, path)
        if (table.keys, table.schema) != (list(keys), schema):
            raise ValueError(f"{path} holds a table with other keys or columns")
        return table

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [commit.label for commit in self._writes()]

    def read(self) -> DataFrame:
        """Read the current rows. Filters on key columns are pushed down before the shuffle."""
        commits = _active_commits(self._writes())
        df = self._scan(commits)
        return self._visible(self._newest(df) if len(commits) > 1 else df)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys_df``, whose columns are a prefix of the table's keys.

        Only matching rows are shuffled. If the first key is a date or timestamp, the scan also skips
        files for other dates; in that case ``keys_df`` is evaluated twice.
        """
        return self._visible(self._newest(self._matching(keys_df)))

    def written_by(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the commit with this label, as of that commit."""
        for commit in self._writes():
            if commit.label == label:
                return self._visible(
                    self._scan([commit]).filter(F.col("_write") == commit.last)
                )
        raise LookupError(f"no write is labelled {label!r}")

    def upsert(
        self, df: DataFrame, label: str, deleting: DataFrame | None = None
    ) -> bool:
        """Upsert ``df`` (one row per key) and delete the keys in ``deleting``. Return whether the label was new."""
        changes = df.select(*self.schema.names)
        if deleting is not None:
            tombstones = deleting.select(*self.keys, F.lit(True).alias("_gone"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._add(changes, label, replacing=False)

    def replace(self, df: DataFrame, label: str) -> bool:
        """Overwrite the entire table with ``df``. Return whether the label was new."""
        return self._add(df.select(*self.schema.names), label, replacing=True)

    def merge(
        self, df: DataFrame, label: str, combiners: Mapping[str, Combine]
    ) -> bool:
        """Upsert ``df`` (one row per key), merging the columns in ``combiners`` with their stored values."""
        labels = self.labels()
        if label in labels or not labels:
            return self.upsert(df, label)

        def merge_column(name: str) -> Column:
            new_value = F.max(F.when(F.col("_write").isNull(), F.col(name)))
            return (
                combiners[name](F.max_by(name, "_write"), new_value)
                if name in combiners
                else new_value
            )

        with cached(df.select(*self.schema.names)) as df:
            combined_df = df.unionByName(
                self._matching(df.select(*self.keys)), allowMissingColumns=True
            )
            agg_exprs = (
                merge_column(name).alias(name)
                for name in self.schema.names
                if name not in self.keys
            )
            return self.upsert(combined_df.groupBy(*self.keys).agg(*agg_exprs), label)

    def discard_superseded(self, retention: timedelta = RETENTION) -> None:
        """Delete this instance's commits once ``retention`` has passed since it first saw them superseded.

        Their labels are removed too. This is safe for a stream, where only the last batch can be retried.
        """
        now = time.monotonic()
        for commit in self._own_writes - set(_active_commits(self._writes())):
            if (
                now - self._superseded_at.setdefault(commit, now)
                >= retention.total_seconds()
            ):
                (self._folder / commit.name).remove()
                self._own_writes.remove(commit)
                del self._superseded_at[commit]

    def _add(self, df: DataFrame, label: str, replacing: bool) -> bool:
        commits = self._writes()
        if any(commit.label == label for commit in commits):
            return False
        number = commits[-1].last + 1 if commits else 1
        df = df.withColumn("_write", F.lit(number)).to(self._stored_schema)

        first = number
        if replacing:
            first = 1
        elif to_compact := _commits_to_compact(commits, number):
            first = to_compact[-1].first
            df = self._newest(
                df.unionByName(self._scan(to_compact))
            ).sortWithinPartitions(*self.keys)

        commit = _Commit(first, number, validate_label(label))
        write_if_absent(df.withColumn("_day", self._day()), self._folder / commit.name)
        self._own_writes.add(commit)
        return True

    def _writes(self) -> list[_Commit]:
        matches = filter(None, map(_WRITE_NAME.fullmatch, self._folder.names()))
        commits = (_Commit(int(match[1]), int(match[2]), match[3]) for match in matches)
        return sorted(commits, key=lambda commit: commit.last)

    def _day(self) -> Column:
        """Return the first key's epoch day, stored because Spark cannot skip files on ``timestamp_ntz``."""
        return (
            F.zeroifnull(F.unix_date(F.to_date(self.keys[0])))
            if self._dated
            else F.lit(0)
        )

    def _days_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct epoch days in ``df``, or None if a full scan is needed."""
        if not self._dated:
            return None
        days = [
            day
            for (day,) in df.select(self._day()).distinct().take(_MAX_NAMED_DAYS + 1)
        ]
        return days if len(days) <= _MAX_NAMED_DAYS else None

    def _scan(self, commits: list[_Commit], days: list[int] | None = None) -> DataFrame:
        if not commits:
            return self._spark.createDataFrame([], self._stored_schema).limit(0)
        paths = (f"{self._folder.path}/{commit.name}" for commit in commits)
        schema = StructType(list(self._stored_schema)).add("_day", "integer")
        df = self._spark.read.schema(schema).parquet(*paths)
        return (df if days is None else df.filter(F.col("_day").isin(days))).drop(
            "_day"
        )

    def _matching(self, keys_df: DataFrame) -> DataFrame:
        stored_df = self._scan(_active_commits(self._writes()), self._days_of(keys_df))
        join_condition = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"wanted.{key}"))
            for key in keys_df.columns
        ]
        return stored_df.alias("stored").join(
            keys_df.alias("wanted"), join_condition, "left_semi"
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("_gone").isNull()).select(*self.schema.names)

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = self._stored_schema.names
        agg_exprs = (
            F.max_by(name, "_write").alias(name)
            for name in columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*columns)
