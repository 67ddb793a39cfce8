"""Replay historical data through a streaming job, in micro-batches ordered by arrival date."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillflow.sources.history import DatePartitionedFiles
from tillflow.streaming.run import StreamRun

# A historical DataFrame and the name of its arrival time column.
History = tuple[DataFrame, str]


class Replay(StreamRun):
    """A run that replays each history as an entry in ``streams``, by default one date per batch.

    All streams derive from a single source, so a batch covers the same dates in each. Dates with no
    rows produce no batch. Batch boundaries do not depend on file layout or size::

        with Replay(checkpoint, [(messages, "msg_ts")]) as run:
            keep_totals(run, decode_sales(run.streams[0]), destination)
    """

    def __init__(
        self,
        checkpoint: str,
        histories: Sequence[History],
        days_per_batch: int = 1,
        state_partitions: int | None = None,
    ):
        super().__init__(
            checkpoint, until_stopped=True, state_partitions=state_partitions
        )
        tagged = (
            df.withColumn("_history", F.lit(i)) for i, (df, _) in enumerate(histories)
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged
        )
        self._files = DatePartitionedFiles(
            combined,
            F.coalesce(*(time_col for _, time_col in histories)),
            days_per_batch,
        )
        self._appends = False
        source = self._files.stream()
        self.streams = [
            source.filter(F.col("_history") == i).select(*df.columns)
            for i, (df, _) in enumerate(histories)
        ]

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        with self._files:
            super().__exit__(exc_type, exc_value, traceback)

    def wait(self) -> None:
        """Process the dates in order, then flush append-mode results finalized by the last date."""
        for day in self._files.dates:
            self._files.release(day)
            self._catch_up()
        if self._appends:
            self._files.mark_end()
            self._catch_up()

    def _catch_up(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def _start(
        self,
        name: str,
        stream: DataFrame,
        writer: DataStreamWriter,
        empty_batches: bool,
    ) -> None:
        # An empty batch between two dates would advance the watermark one batch too early.
        super()._start(name, stream, writer, empty_batches=False)
        self._appends |= empty_batches
