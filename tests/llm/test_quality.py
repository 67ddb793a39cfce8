import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    sample,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillflow.llm.quality import (
    WORD_PATTERN,
    drop_low_quality,
    fit_prior,
    evaluate_documents,
    compute_quality_signals,
)
from tillflow.llm.queries import quality_verdicts

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@pytest.fixture
def hosted(spark):
    return lambda rows: table(spark, "doc_id bigint, text string, source string", rows)


def brute_force_quality_signals(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_match_brute_force(docs):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b ", "A ", "\n", "\t", "\r\n", "#", "é ", "😀 ", " \n"]
    texts = ["".join(rng.choices(parts, k=n % 90)) for n in range(400)]
    texts += [
        None,
        "a a a a a",
        "a a a a a a",
        "x " * 100_000,
        generate_text(100_000, 1, vocabulary=12),
    ]
    actual = collect_sorted_rows(
        compute_quality_signals(docs(enumerate(texts))), "doc_id", *SIGNALS
    )
    assert actual == [
        (n, *brute_force_quality_signals(text)) for n, text in enumerate(texts)
    ]


def test_sample_verdicts_agree_with_human_labels(spark, sample_dir):
    actual = collect_by_id(quality_verdicts(spark, sample_dir))
    for doc_id, text in sample(sample_dir, "documents", "doc_id", "text"):
        row = actual[doc_id]
        assert tuple(row[name] for name in SIGNALS) == brute_force_quality_signals(text)
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = [
        (actual[doc_id], label)
        for doc_id, label in sample(sample_dir, "labels", "doc_id", "quality")
    ]
    agreement = [
        row["kept"] == label for row, label in labels if not row["base_failed"]
    ]
    assert sum(agreement) / len(agreement) > 0.97


def test_failed_rules_are_reported_and_values_at_threshold_pass(hosted):
    phrase = generate_text(5, "refrain")
    expected = {
        generate_text(10, 1): [],
        generate_text(9, 1): ["too_short"],
        f"{phrase} {generate_text(40, 2)} {phrase}": [],
        f"{phrase} {generate_text(39, 2)} {phrase}": ["repetitive"],
        generate_text(20, 3).replace(" ", "## "): ["symbols"],
        generate_text(40, 4) + "\nmenu" * 4: ["duplicate_lines"],
        generate_text(20, 5).replace("w", "SHOUTED"): ["shouting"],
    }
    actual = collect_by_id(
        evaluate_documents(hosted((n, text, None) for n, text in enumerate(expected)))
    )
    assert [actual[n]["failed_rules"] for n in range(len(expected))] == list(
        expected.values()
    )


def test_host_with_high_failure_rate_is_dropped_unless_sample_is_small(hosted):
    hosts = {f"site{n}": (100, 5 + n % 10) for n in range(30)} | {
        "farm": (300, 240),
        "tiny": (3, 2),
    }
    rows = [
        (None, "junk" if n < failures else generate_text(12, n), host)
        for host, (size, failures) in hosts.items()
        for n in range(size)
    ]
    verdicts_df = evaluate_documents(hosted(rows))
    rates = dict(
        collect_sorted_rows(verdicts_df.select("host", "host_failure_rate").distinct())
    )
    assert rates["farm"] == pytest.approx(0.8, abs=0.02) and rates["tiny"] < 0.5
    kept_counts = dict(
        collect_sorted_rows(verdicts_df.filter("kept").groupBy("host").count())
    )
    assert kept_counts == {
        host: size - failures
        for host, (size, failures) in hosts.items()
        if host != "farm"
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng, hosts = random.Random(2), []
    for _ in range(3000):
        size, rate = rng.randint(1, 200), rng.betavariate(3, 12)
        hosts.append((size, sum(rng.random() < rate for _ in range(size))))
    prior = fit_prior(table(spark, "n_docs bigint, n_failed bigint", hosts))
    assert prior == pytest.approx((0.2, 15), rel=0.1)


def test_handles_edge_case_rows_and_keeps_valid_rows_in_low_quality_corpus(hosted):
    valid_text = generate_text(30, 1)
    valid_rows = [
        (1, valid_text, "a"),
        (1, valid_text, "a"),
        (2, valid_text, None),
        (None, valid_text, "a"),
    ]
    input_df = with_conflicting_columns(
        hosted(valid_rows + [(1, "junk", "a"), (3, None, "a"), (4, "", None)] * 9)
    )
    assert evaluate_documents(input_df).count() == 31
    assert (
        collect_sorted_rows(drop_low_quality(input_df), "doc_id", "text", "source")
        == valid_rows
    )
    assert_conflicting_columns_preserved(drop_low_quality(input_df))
    assert collect_sorted_rows(evaluate_documents(hosted([]))) == []


def test_signals_plan_tokenizes_once_without_shuffle_or_python_udf(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(
        compute_quality_signals(spark.read.parquet(f"{sample_dir}/documents.parquet")),
        capsys,
    )
    assert (
        len(re.findall(r"regexp_extract_all\(coalesce\(text#\d+, \), \[\^", plan)) == 1
    )
    assert not re.search("Exchange|Python", plan)
