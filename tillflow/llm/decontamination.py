"""Detect benchmark contamination in documents with a prefix-filtered set join, in pure Spark SQL.

A *window* is a word n-gram from a benchmark item. A document that contains a window contains all of
its shingles, so probing for one is enough: for full containment, the required prefix is a single
shingle. Choosing the rarest one in the corpus minimizes candidates. Each candidate determines the
window's start position and is verified by comparing the words there.

Documents are scanned against the index and never shuffled; only their hits are.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import ascii_lower, join_on_row_key, null_to_empty, row_key
from tillflow.operators.lookup import lookup_join
from tillflow.scratch import materialize

# Words are delimited by non-alphanumeric ASCII characters. These are listed individually because
# Java tests listed characters with a bit set, which is far faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Memory overhead of broadcast entries, excluding the text of their words.
_BYTES_PER_SHINGLE = 48
_BYTES_PER_WINDOW = 128
_BYTES_PER_WORD = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    block_bytes: int = 128 * 1024**2,
) -> DataFrame:
    """Report the overlap of each row of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    An item with fewer than ``window_words`` words forms a single window. The result has ``doc_id``,
    ``n_words``, ``n_hit`` (words covered by any matching window), ``spans`` (those words as
    ranges of word positions, end exclusive), ``item_ids`` (ascending) and ``contaminated``.

    The index is broadcast in blocks of about ``block_bytes``, with one corpus scan per block.

    Null and empty texts have no words: such documents are clean, and such items have no windows.
    Texts are never truncated. Duplicate documents each get a row, and duplicate item ids count once.
    An item with a null id produces hits but is omitted from ``item_ids``. An empty benchmark leaves
    all documents clean, an empty corpus returns no rows, and other columns are ignored.
    """
    hits, item_windows = _find_hits(
        docs, benchmark, window_words, shingle_words, block_bytes
    )
    items = lookup_join(
        hits.select("row", "window").distinct(), item_windows, ["window"], "inner"
    )
    item_ids = items.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    n_words = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    word_counts = docs.select(row_key(), "doc_id", n_words.alias("n_words"))
    return word_counts.join(
        _merge_hit_spans(hits).join(item_ids, "row"), "row", "left"
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    block_bytes: int = 128 * 1024**2,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` reports as clean, keeping all columns."""
    hits, _ = _find_hits(docs, benchmark, window_words, shingle_words, block_bytes)
    return join_on_row_key(
        docs, materialize(hits.select("row").distinct(), "contaminated"), "anti"
    )


def _words() -> Column:
    """Tokenize ``text``. The result is non-nullable, so no pushed-down null check reruns the regex."""
    matches = F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(WORD_PATTERN), 0
    )
    return F.coalesce(matches, F.array()).alias("words")


def _hash_shingle(position: Column, width: Column, max_width: int) -> Column:
    """Hash ``width`` words from ``position``. Collisions only add candidates that fail verification."""
    words = (
        F.when(width > offset, F.get("words", position + offset))
        for offset in range(max_width)
    )
    return F.xxhash64(*words).alias("shingle")


def _explode_start_positions(length: Column) -> Column:
    """Emit one row for each position in ``words`` where an n-gram of ``length`` words can start."""
    last_start = F.size("words") - length
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window_words))
    exploded = items.withColumn("start", _explode_start_positions(length))
    windows = exploded.select(
        "item_id", F.slice("words", F.col("start") + 1, length).alias("words")
    )
    return windows.withColumn("window", F.unhex(F.md5(F.array_join("words", " "))))


def _build_document_shingles(
    docs: DataFrame, widths: list[int], max_width: int
) -> DataFrame:
    tokenized = docs.select(row_key(), _words())
    with_width = tokenized.withColumn(
        "width", F.explode(F.lit(widths).cast("array<int>"))
    )
    exploded = with_width.withColumn(
        "position", _explode_start_positions(F.col("width"))
    )
    return exploded.select(
        "row",
        "words",
        "position",
        _hash_shingle(exploded.position, exploded.width, max_width),
    )


def _scan_broadcast_blocks(
    table: DataFrame,
    entry_bytes: Column,
    block_bytes: int,
    scan: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Broadcast ``table`` in size-bounded blocks and union the materialized ``scan`` result of each."""
    table = materialize(table, "index")
    [total_bytes] = table.agg(F.zeroifnull(F.sum(entry_bytes))).first()
    n_blocks = 1 + total_bytes // block_bytes
    block_id = F.pmod(F.xxhash64(*table.columns), F.lit(n_blocks))
    results = (
        materialize(scan(F.broadcast(table.filter(block_id == n))), "found")
        for n in range(n_blocks)
    )
    return reduce(DataFrame.union, results)


def _build_prefix_index(
    windows: DataFrame, shingles: DataFrame, probes: DataFrame, block_bytes: int
) -> DataFrame:
    """Index each distinct window by its least frequent shingle in ``probes``."""
    frequencies = _scan_broadcast_blocks(
        shingles.select("shingle").distinct(),
        F.lit(_BYTES_PER_SHINGLE),
        block_bytes,
        lambda block: probes.join(block, "shingle", "semi").groupBy("shingle").count(),
    )
    sort_key = F.struct(F.zeroifnull("count"), "shingle", "offset")
    with_frequency = shingles.join(frequencies, "shingle", "left")
    prefixes = with_frequency.groupBy("window").agg(F.min(sort_key).alias("prefix"))
    texts = windows.select("window", F.col("words").alias("wanted")).distinct()
    return texts.join(prefixes, "window").select(
        "window", "wanted", "prefix.shingle", "prefix.offset"
    )


def _verify_candidates(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return exact matches of the indexed windows. A probe's words are not copied within this stage."""
    start = F.col("position") - F.col("offset")
    length = F.size("wanted")
    within_bounds = (length <= F.size("words")) & start.between(
        0, F.size("words") - length
    )
    is_match = F.when(
        within_bounds, F.slice("words", start + 1, length) == F.col("wanted")
    )
    matches = probes.join(index, "shingle").filter(is_match)
    return matches.select(
        "row", "window", start.alias("start"), (start + length).alias("end")
    )


def _find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    block_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return all hits (row, window, start, end) and the mapping from windows to item ids."""
    if min(window_words, shingle_words, block_bytes) < 1:
        raise ValueError("window_words, shingle_words and block_bytes must be positive")
    windows = materialize(_build_benchmark_windows(benchmark, window_words), "windows")
    with_width = windows.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    )
    shingles = with_width.withColumn(
        "offset", _explode_start_positions(with_width.width)
    ).select(
        "window",
        "offset",
        _hash_shingle(F.col("offset"), with_width.width, shingle_words),
    )
    [widths] = with_width.agg(F.collect_set("width")).first()
    probes = _build_document_shingles(docs, widths, shingle_words)

    index = _build_prefix_index(windows, shingles, probes, block_bytes)
    word_bytes = (
        F.octet_length(F.array_join("wanted", "")) + F.size("wanted") * _BYTES_PER_WORD
    )
    hits = _scan_broadcast_blocks(
        index,
        word_bytes + _BYTES_PER_WINDOW,
        block_bytes,
        partial(_verify_candidates, probes),
    )
    return hits, windows.select("window", "item_id")


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's hits into spans. Aggregation state is bounded by the document's length."""
    ranges = F.collect_set(F.struct("start", "end"))
    positions = F.flatten(
        F.transform(ranges, lambda hit: F.sequence(hit.start, hit.end - 1))
    )
    coverage = hits.groupBy("row").agg(
        F.sort_array(F.array_distinct(positions)).alias("hit")
    )

    def find_boundaries(direction: int) -> Column:
        return F.filter(
            "hit",
            lambda pos, i: ~F.get("hit", i + direction).eqNullSafe(pos + direction),
        )

    spans = F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return coverage.select(
        "row", F.size("hit").cast("long").alias("n_hit"), spans.alias("spans")
    )
