"""Document-level and host-level quality filtering in pure Spark SQL.

Each document is checked against a set of rules. If most of a host's documents fail, the whole host
is rejected, since its passing documents are suspect too. Each host's failure rate is first shrunk
towards a beta prior fitted to all hosts, so a small host is not rejected over a few chance failures.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import bind_once
from tillflow.llm.corpus import join_on_row_key, null_to_empty, row_key
from tillflow.operators.lookup import lookup_join
from tillflow.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document and its host."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.3
    max_duplicate_line_share: float = 0.5
    max_capital_share: float = 0.5
    max_host_failure_rate: float = 0.5

    def tests(self) -> dict[str, Column]:
        """Map each rule name to a condition that is true when the quality signals violate the rule."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
            "shouting": F.col("n_capitals")
            > self.max_capital_share * F.col("word_chars"),
        }


class BetaPrior(NamedTuple):
    """A beta prior on host failure rates, given by its mean and its strength as a document pseudo-count."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality of each row of ``docs`` (doc_id, text, and its domain in ``host_column``).

    The result has ``doc_id``, ``host``, the signals from ``compute_quality_signals``, ``failed_rules``,
    the smoothed ``host_failure_rate``, ``host_rejected`` and ``kept``.

    Null or empty text has no words and fails as too short. Texts are never truncated. A document with
    a null host is evaluated on its text alone. A value exactly at a threshold passes. Duplicate rows
    each count towards their host and each produce an output row. Empty input returns an empty result,
    and other columns are ignored.
    """
    return _compute_verdicts(docs, host_column, rules).drop("row")


def drop_low_quality(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` marks as kept, with all their columns."""
    rejected_df = (
        _compute_verdicts(docs, host_column, rules)
        .filter(~F.col("kept"))
        .select("row")
        .distinct()
    )
    return join_on_row_key(
        docs,
        materialize(rejected_df, "rejected"),
        "anti",
        row_key(content=("text", host_column)),
    )


def compute_quality_signals(df: DataFrame, repeat_window: int = 5) -> DataFrame:
    """Replace the ``text`` column with quality signals computed from it, without a shuffle.

    The signals are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and
    ``n_repeat_words`` (words covered by a repeated n-gram of ``repeat_window`` words).
    """
    text = null_to_empty("text")
    temp_columns = {
        "_words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    signals = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words"), repeat_window),
    }
    signal_columns = {name: signal.cast("long") for name, signal in signals.items()}
    return (
        df.withColumns(temp_columns)
        .withColumns(signal_columns)
        .drop("text", *temp_columns)
    )


def _find_duplicate_entries(entries: Column, key) -> Column:
    """Sort an array and return the entries whose ``key(entry)`` equals that of an adjacent entry."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return bind_once(F.sort_array(entries), keep_duplicates)


def _repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a repeated n-gram of ``width`` words.

    Candidates are found by sorting n-gram hashes packed with their positions, then compared by text
    to rule out hash collisions.
    """
    starts = F.when(F.size(words) > width, F.sequence(F.lit(0), F.size(words) - width))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, width)

    def unpack_entry(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.array_join(get_ngram(start), " ").alias("text"), start.alias("start")
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        lengths = F.transform(
            sorted_starts,
            lambda start, i: F.least(F.get(sorted_starts, i + 1) - start, F.lit(width)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    packed_hashes = F.transform(
        starts,
        lambda start: F.shiftleft(
            F.xxhash64(get_ngram(start)), _POSITION_BITS
        ).bitwiseOR(start),
    )
    candidates = _find_duplicate_entries(
        packed_hashes, lambda entry: F.shiftright(entry, _POSITION_BITS)
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, unpack_entry), lambda entry: entry["text"]
    )
    return F.coalesce(
        bind_once(F.sort_array(duplicates["start"]), count_covered_words), F.lit(0)
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``n_docs`` and ``n_failed`` using the method of moments.

    The more overdispersed the hosts' failure rates, the weaker the prior. Its strength is capped at
    the total document count, and is always at least two.
    """
    host_size = F.col("n_docs").cast("double")
    host_failures = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = host_counts.agg(
        F.count("*"),
        F.sum(host_size),
        F.sum(host_failures),
        F.sum(host_size * host_size),
        F.sum(host_failures * host_failures / host_size),
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, 2.0)
    mean = n_failed / n_docs
    bernoulli_var = mean * (1 - mean)
    excess_var = (
        weighted_sum_sq_rates - n_docs * mean**2 - bernoulli_var * (n_hosts - 1)
    )
    max_excess_var = bernoulli_var * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    strength = (
        max_excess_var / excess_var - 1
        if min(excess_var, max_excess_var) > 0
        else n_docs
    )
    return BetaPrior(mean, max(2.0, min(strength, n_docs)))


def evaluate_hosts(host_counts: DataFrame, max_failure_rate: float) -> DataFrame:
    """Add ``host_failure_rate`` and ``host_rejected``, based on per-host ``n_docs`` and ``n_failed``.

    A host is rejected if its smoothed failure rate exceeds the threshold and is also more than two
    standard deviations above the corpus rate. The second condition avoids rejecting average hosts
    when the whole corpus is low quality.
    """
    prior = fit_prior(host_counts)
    posterior_strength = F.col("n_docs") + prior.strength
    smoothed_rate = (
        F.col("n_failed") + prior.mean * prior.strength
    ) / posterior_strength
    stddev = F.sqrt(smoothed_rate * (1 - smoothed_rate) / (posterior_strength + 1))
    is_rejected = (smoothed_rate > max_failure_rate) & (
        smoothed_rate - 2 * stddev > prior.mean
    )
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def _compute_verdicts(
    docs: DataFrame, host_column: str, rules: QualityRules
) -> DataFrame:
    texts_df = docs.select(
        row_key(content=("text", host_column)),
        "doc_id",
        F.col(host_column).alias("host"),
        "text",
    )
    violations = (F.when(condition, name) for name, condition in rules.tests().items())
    evaluated_df = materialize(
        compute_quality_signals(texts_df, rules.repeat_window), "signals"
    ).withColumns(
        {
            "failed_rules": F.array_compact(F.array(*violations)),
            # Use a fixed-width join key so the number of hosts bounds the size of the host table.
            "host_key": F.unhex(F.md5(F.col("host").cast("string"))),
        }
    )
    host_counts_df = (
        evaluated_df.filter(F.col("host").isNotNull())
        .groupBy("host_key")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    hosts_df = evaluate_hosts(
        materialize(host_counts_df, "hosts"), rules.max_host_failure_rate
    )
    joined_df = lookup_join(
        evaluated_df, hosts_df.drop("n_docs", "n_failed"), ["host_key"]
    ).fillna({"host_rejected": False})
    is_kept = (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    return joined_df.withColumn("kept", is_kept).drop("host_key")
