"""Run streaming queries with checkpointing and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.files import StoragePath
from tillflow.session import SMALL_SPLIT_SETTINGS, configured, config_defaults
from tillflow.sinks.folders import BatchLog, Folder
from tillflow.sinks.keyed_table import KeyedTable

_CONFIG_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Unless the session configures another store, keep state off-heap with changelog checkpointing.
_STATE_DEFAULTS = {
    f"{_CONFIG_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_CONFIG_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Mounted file systems already rename atomically; Spark's default manager spawns subprocesses to do it.
_MOUNTED_FS_DEFAULTS = {
    f"{_CONFIG_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Batch(NamedTuple):
    """A micro-batch of a query. ``query_id`` is stable for the lifetime of the query's checkpoint."""

    rows: DataFrame
    id: int
    query_id: str

    @property
    def label(self) -> str:
        """An idempotency key that is unique to this batch and stable across retries."""
        return f"{self.id}-of-{self.query_id}"

    @property
    def previous_label(self) -> str:
        return self._replace(id=self.id - 1).label

    def skip(self) -> None:
        """Discard a retried batch's output. It is still evaluated so that Spark commits its state."""
        self.rows.write.format("noop").mode("append").save()


class StreamRun:
    """Manage one job's streaming queries, each checkpointed in a subfolder of ``checkpoint``.

    Queries process the available input and stop, or with ``until_stopped`` keep processing batches as
    data arrives. ``state_partitions`` overrides the session's shuffle partitions; Spark fixes that
    number when a checkpoint is created. Exiting the ``with`` block waits for all queries::

        with StreamRun(checkpoint) as run:
            keep_totals(run, sales, destination)
    """

    def __init__(
        self,
        checkpoint: str,
        until_stopped: bool = False,
        state_partitions: int | None = None,
    ):
        self.checkpoint = checkpoint
        self.until_stopped = until_stopped
        self.state_partitions = state_partitions
        self.queries: list[StreamingQuery] = []
        self._while_running = ExitStack()
        self._asked_to_stop = False

    def __enter__(self) -> StreamRun:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self.wait()
        finally:
            self.stop()

    def wait(self) -> None:
        """Block until all queries terminate, raising as soon as one fails."""
        active_queries = self.queries
        while active_queries and not self._asked_to_stop:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]

    def ask_to_stop(self) -> None:
        """Make ``wait`` return soon. This does not call Spark, so it is safe in a signal handler."""
        self._asked_to_stop = True

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        self._while_running.close()

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[Batch], None],
        mode: str = "update",
    ) -> None:
        """Call ``handler`` for each micro-batch. It must be idempotent, as batches can be retried."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(Batch(batch_df, batch_id, query_id))

        writer = stream.writeStream.foreachBatch(process_batch).outputMode(mode)
        self._start(name, stream, writer, empty_batches=mode == "append")

    def to_table(
        self,
        name: str,
        stream: DataFrame,
        path: str,
        keys: Sequence[str],
        mode: str = "update",
        preview_rows: int = 0,
    ) -> KeyedTable:
        """Write a stream to a keyed table, overwriting in complete mode and upserting otherwise.

        After writing a batch, print its last ``preview_rows`` rows by the first key, untruncated.
        """
        table = KeyedTable.like(stream, path, keys)
        write = table.replace if mode == "complete" else table.upsert

        def write_batch(batch: Batch) -> None:
            if not write(batch.rows, batch.label):
                batch.skip()
            if preview_rows:
                written_df = table.written_by(batch.label)
                print(
                    f"Batch {batch.id}: {written_df.count()} rows, all stored in {path}",
                    flush=True,
                )
                written_df.orderBy(F.desc(keys[0])).show(preview_rows, truncate=False)
            table.discard_superseded()

        self.each_batch(name, stream, write_batch, mode)
        return table

    def to_log(self, name: str, stream: DataFrame, path: str, mode: str) -> BatchLog:
        """Append each batch's output, tagged with its ``batch_id``, to a folder exactly once."""

        def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
            return df.withColumn("batch_id", F.lit(batch_id).cast("long"))

        log = BatchLog(stream.sparkSession, path, add_batch_id(stream, 0).schema)

        def append_batch(batch: Batch) -> None:
            if not log.append(add_batch_id(batch.rows, batch.id), batch.label):
                batch.skip()

        self.each_batch(name, stream, append_batch, mode)
        return log

    def to_folder(
        self, name: str, stream: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> Folder:
        """Append each row to a Parquet folder exactly once."""
        writer = stream.writeStream.format("parquet").option("path", path)
        self._start(name, stream, writer.partitionBy(*partition_by), empty_batches=True)
        return Folder(stream.sparkSession, path, stream.schema)

    def _start(
        self,
        name: str,
        stream: DataFrame,
        writer: DataStreamWriter,
        empty_batches: bool,
    ) -> None:
        """Start a query. No-data micro-batches only emit rows in append mode.

        In other modes, they would only make late-record handling depend on timing.
        """
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
        if not self.until_stopped:
            writer = writer.trigger(availableNow=True)
        spark = stream.sparkSession
        fs_defaults = (
            _MOUNTED_FS_DEFAULTS
            if StoragePath(spark, self.checkpoint).is_mounted()
            else {}
        )
        overrides = {
            f"{_CONFIG_PREFIX}.noDataMicroBatches.enabled": str(empty_batches).lower()
        }
        if self.state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)

        # A query copies the session config at startup, but its sources keep reading the live config.
        self._while_running.enter_context(
            config_defaults(spark, SMALL_SPLIT_SETTINGS | fs_defaults)
        )
        with config_defaults(spark, _STATE_DEFAULTS), configured(spark, overrides):
            self.queries.append(writer.start())
