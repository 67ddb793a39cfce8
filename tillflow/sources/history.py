"""Historical data partitioned by arrival date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.files import StoragePath
from tillflow.functions.columns import ColumnOrName
from tillflow.functions.times import DAY, floor_time
from tillflow.scratch import create_scratch_folder
from tillflow.sources.tables import stream_files

_DATE_COLUMN = "landed_on"

# A Parquet row group cannot be split across tasks, and by default it holds millions of rows.
_ROWS_PER_GROUP = 20_000


class DatePartitionedFiles:
    """A scratch copy of a table, partitioned by the date of a non-null arrival timestamp.

    Rows are rebalanced by date, so the file count depends on data size rather than the number of input
    tasks. Small row groups let all cores read a partition in parallel even if it has a single file.
    Each partition spans ``days`` days and is named after its first date. The copy is deleted on exit
    from a ``with`` block.
    """

    def __init__(self, df: DataFrame, arrival_col: ColumnOrName, days: int = 1):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._home = StoragePath(
            self._spark, create_scratch_folder(self._spark, "history")
        )
        self._waiting, self._released = self._home / "waiting", self._home / "released"
        self._released.make_folder()
        dated_df = df.withColumn(
            _DATE_COLUMN, F.to_date(floor_time(arrival_col, days * DAY))
        )
        writer = dated_df.hint("rebalance", _DATE_COLUMN).write.option(
            "parquet.block.row.count.limit", _ROWS_PER_GROUP
        )
        writer.parquet(self._waiting.path, partitionBy=_DATE_COLUMN)
        self.dates = [
            date.fromisoformat(name.partition("=")[2]) for name in self._waiting.names()
        ]

    def __enter__(self) -> DatePartitionedFiles:
        return self

    def __exit__(self, *_) -> None:
        self._home.remove()

    def read(self, day: date) -> DataFrame:
        """Read a date partition that has not yet been released to the stream."""
        return self._spark.read.schema(self._schema).parquet(
            f"{self._waiting.path}/{_DATE_COLUMN}={day}"
        )

    def stream(self) -> DataFrame:
        """Stream date partitions as they are released."""
        return stream_files(self._spark, self._released.path, self._schema)

    def release(self, day: date) -> None:
        """Publish a date partition to the stream. A single rename makes its files visible atomically."""
        (self._waiting / f"{_DATE_COLUMN}={day}").rename(
            self._released / f"{_DATE_COLUMN}={day}"
        )

    def mark_end(self) -> None:
        """Write an end marker to trigger a final, empty micro-batch."""
        (self._released / "end").create()
