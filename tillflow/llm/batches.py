"""Helpers that limit the memory used by text columns in Parquet scans and Python tasks."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillflow.session import config_defaults

_SLICE_BYTES = 2 * 1024**2


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes, rather than dozens, for jobs run in this context."""
    return config_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * _SLICE_BYTES)}
    )


def limit_scan_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small Parquet reader batches in this context. Spark's default of 4,096 suits narrow rows."""
    return config_defaults(spark, {"spark.sql.parquet.columnarReaderBatchSize": "128"})


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices holding about two megabytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode texts to Python strings. Nulls become empty, and invalid UTF-8 is replaced."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )
