"""Plain Parquet folders, compatible with any Parquet reader."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.files import StoragePath


class Folder(NamedTuple):
    """An output folder with an explicit schema, so it can be read even when empty."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        quoted_columns = (f"`{name.replace('`', '``')}`" for name in self.schema.names)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*quoted_columns)
        )


class BatchLog:
    """An append-only log of ``batch=LABEL`` subfolders. Appends are idempotent per label."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._folder = Folder(spark, path, schema)
        self._location = StoragePath(spark, path)
        self._location.make_folder()

    def is_empty(self) -> bool:
        return not self._location.names()

    def has(self, label: str) -> bool:
        return self._batch(label).exists()

    def append(self, df: DataFrame, label: str) -> bool:
        """Append ``df`` unless the label already exists. Return whether it was written."""
        return write_if_absent(df, self._batch(label))

    def read(self, label: str | None = None) -> DataFrame:
        """Read the batch with the given label, or all batches by default."""
        path = self._folder.path if label is None else self._batch(label).path
        return self._folder._replace(path=path).read()

    def _batch(self, label: str) -> StoragePath:
        return self._location / f"batch={validate_label(label)}"


def validate_label(label: str) -> str:
    """Return ``label`` if it is safe to use in a folder name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"a label holds letters, digits, '_', '.' and '-', not {label!r}"
        )
    return label


def write_if_absent(df: DataFrame, target: StoragePath) -> bool:
    """Write ``df`` to ``target`` unless the path exists. Return whether it was written.

    Data is staged in a hidden folder that is then renamed, so an interrupted write exposes no partial
    output. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """
    if target.exists():
        return False
    staging_path = target.parent / f"_pending-{uuid.uuid4().hex}"
    df.write.parquet(staging_path.path)
    staging_path.rename(target)
    return True


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, which must not already exist, and read it back."""
    df.write.parquet(path)
    return Folder(df.sparkSession, path, df.schema).read()


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Dynamically overwrite the partitions present in ``df`` and return the full table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
    return Folder(df.sparkSession, path, df.schema).read()


def overwrite_date_partitions(
    df: DataFrame, path: str, partition_col: str
) -> DataFrame:
    """Like ``overwrite_partitions``, for when there are too many partitions for each task to write to all.

    Rebalancing produces a few well-sized files per date and splits skewed dates across tasks.
    """
    return overwrite_partitions(
        df.hint("rebalance", partition_col), path, partition_col
    )
