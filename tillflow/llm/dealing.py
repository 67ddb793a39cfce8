"""Assign labels and sequence numbers to rows from a run-length plan, without a global window."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import unique_column_name
from tillflow.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


class LabelRun(NamedTuple):
    """A run of ``n_rows`` consecutive rows that share a label and are numbered from ``first_number``."""

    n_rows: int
    label: int
    first_number: int


class RangePartitionedRows:
    """Globally sorted, materialized rows, range-partitioned so that even a hot key is split."""

    def __init__(self, df: DataFrame, order_by: Sequence[str]):
        self._place = unique_column_name(df, "place")
        partitioned = df.withColumn(
            self._place, F.spark_partition_id()
        ).repartitionByRange(*order_by, self._place)
        with_row_ids = partitioned.sortWithinPartitions(*order_by).withColumn(
            self._place, F.monotonically_increasing_id()
        )
        self._rows = materialize(with_row_ids, "sorted")

    def counts(self, value: Column) -> dict[int, int]:
        """Collect the row count per value. The caller must ensure ``value`` has low cardinality."""
        return dict(
            self._rows.select(value.alias("value")).groupBy("value").count().collect()
        )

    def deal(self, runs: Sequence[LabelRun], label: str, number: str) -> DataFrame:
        """Assign rows to ``runs`` in order, adding bigint columns named by ``label`` and ``number``."""
        sizes = self.counts(F.shiftright(self._place, _ROW_BITS))
        partition_starts = np.cumsum(
            [0, *(sizes.get(part, 0) for part in range(max(sizes, default=0)))]
        )
        n_rows, labels, first_numbers = np.array(runs, dtype=np.int64).reshape(-1, 3).T
        run_starts = np.cumsum(n_rows) - n_rows

        @F.arrow_udf("label bigint, number bigint")
        def assign_labels(row_ids: pa.Array) -> pa.Array:
            partition, position = np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS)
            rank = partition_starts[partition] + position
            run_index = np.searchsorted(run_starts, rank, side="right") - 1
            numbers = first_numbers[run_index] + rank - run_starts[run_index]
            return pa.StructArray.from_arrays(
                [labels[run_index], numbers], ["label", "number"]
            )

        temp_col = F.col(self._place)
        labelled = self._rows.withColumn(self._place, assign_labels(temp_col))
        return labelled.withColumns(
            {label: temp_col["label"], number: temp_col["number"]}
        ).drop(self._place)
