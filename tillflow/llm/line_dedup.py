"""Deduplicate lines across documents by hash, producing a bitmap of lines to keep per document.

Line hashes are range-partitioned and sorted by hash, document and position. A single pass over each
partition sees every line's first document before the others, so that is the only state it needs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import bind_once
from tillflow.llm.corpus import ROW_KEY_TYPE, join_on_row_key, row_key
from tillflow.scratch import materialize, materialize_with_cleanup

# Number of lines a task buffers and deduplicates locally before the shuffle.
_LOCAL_DEDUP_LINES = 200_000


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compute the lines to keep for each distinct row of ``docs`` (doc_id, text). No text is shuffled.

    Text is split on newlines, and lines are compared after trimming ASCII whitespace and lowercasing
    ASCII letters. A line of at least ``min_chars`` code points is kept only in the lowest-id document
    that contains it, including any repeats within that document. Shorter lines are always kept.

    The result has ``row`` (see ``row_key``), ``n_lines``, ``n_dropped`` and ``keep_bitmap``, which is
    run-length encoded as the ``start`` and ``length`` of each run of kept lines.

    Null or empty text counts as one empty line. Rows that share an id count as one document, as do
    all rows with a null id, which sort last. Texts are never truncated, empty input returns no rows,
    and other columns are ignored.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _build_bitmaps(docs, min_chars), "bitmaps"
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the other columns from ``compute_keep_bitmaps``.

    All rows are preserved, null text stays null, and existing columns with the same names are replaced.
    """

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            "keep_bitmap", lambda run: F.slice(lines, run.start + 1, run.length)
        )
        return F.array_join(F.flatten(runs), "\n")

    deduped_text = F.when(
        F.col("n_dropped") > 0, bind_once(F.split("text", "\n"), join_kept_lines)
    ).otherwise(F.col("text"))
    return join_on_row_key(docs, bitmaps).withColumn("text", deduped_text)


def _build_bitmaps(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.select(row_key(), "text")
    schema = f"row {ROW_KEY_TYPE}, position int, digest binary, dropped boolean"
    lines = materialize(
        texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), schema), "lines"
    )

    candidates = lines.filter(F.col("digest").isNotNull() & ~F.col("dropped"))
    sorted_lines = candidates.repartitionByRange("digest").sortWithinPartitions(
        "digest", "row", "position"
    )
    resolved = lines.filter(F.col("digest").isNull() | F.col("dropped"))
    run_ends = resolved.unionByName(
        sorted_lines.mapInArrow(_iter_duplicate_lines, schema)
    )
    per_document = run_ends.groupBy("row").agg(
        F.sort_array(F.collect_set("position")).alias("stops")
    )
    return per_document.select(
        "row",
        F.element_at("stops", -1).cast("long").alias("n_lines"),
        (F.size("stops") - 1).cast("long").alias("n_dropped"),
        _build_keep_runs(F.col("stops")).alias("keep_bitmap"),
    )


def _build_keep_runs(run_ends: Column) -> Column:
    """Build the runs of kept lines from an array of dropped line positions followed by the line count."""

    def build_run(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(run_ends, index - 1) + 1, F.lit(0))
        return F.struct(start.alias("start"), (end - start).alias("length"))

    return F.filter(F.transform(run_ends, build_run), lambda run: run.length > 0)


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row per line eligible for deduplication, plus a null-digest end marker per document."""
    for batch in batches:
        lines = []
        for doc_index, text in enumerate(batch["text"].cast(pa.large_binary())):
            keys = [line.strip() for line in (text.as_py() or b"").lower().split(b"\n")]
            lines += [
                (doc_index, position, xxhash.xxh3_128_digest(key))
                for position, key in enumerate(keys)
                if len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ]
            lines.append((doc_index, len(keys), None))
            if len(lines) >= _LOCAL_DEDUP_LINES or doc_index == batch.num_rows - 1:
                yield _mark_local_duplicates(batch["row"], lines)
                lines = []


def _mark_local_duplicates(row_keys: pa.Array, lines: list[tuple]) -> pa.RecordBatch:
    """Flag duplicates within the local buffer, so few copies of a very common line are shuffled."""
    doc_indices, positions, digests = zip(*lines)
    columns = {
        "row": row_keys.take(pa.array(doc_indices)),
        "position": pa.array(positions, pa.int32()),
        "digest": pa.array(digests, pa.binary()),
    }
    sort_keys = pa.table(
        {"digest": columns["digest"], "id": columns["row"].field("id")}
    )
    order = pc.sort_indices(sort_keys, [("digest", "ascending"), ("id", "ascending")])
    sorted_lines = pa.record_batch(columns).take(order)
    return sorted_lines.append_column(
        "dropped", pa.array(_mark_duplicate_lines(sorted_lines)[0])
    )


def _mark_duplicate_lines(lines: pa.RecordBatch) -> tuple[np.ndarray, int]:
    """Return a mask of lines seen in an earlier document, and the start index of the last digest.

    ``lines`` must be sorted by digest and document id.
    """
    digests, row_keys = lines["digest"], lines["row"]
    is_new_digest = (
        pc.not_equal(digests[1:], digests[:-1])
        .fill_null(True)
        .to_numpy(zero_copy_only=False)
    )
    group_starts = np.maximum.accumulate(
        np.r_[True, is_new_digest] * np.arange(len(digests))
    )
    ids = row_keys.field("id").fill_null(0).to_numpy()
    no_id = row_keys.field("no_id").to_numpy(zero_copy_only=False)
    return (ids != ids[group_starts]) | (no_id != no_id[group_starts]), group_starts[-1]


def _iter_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition and yield the lines to drop. One line is carried over between batches."""
    carryover = []
    for batch in batches:
        lines = pa.concat_batches([*carryover, batch])
        is_duplicate, last_start = _mark_duplicate_lines(lines)
        carryover = [lines.take([last_start])]
        yield lines.filter(is_duplicate)
