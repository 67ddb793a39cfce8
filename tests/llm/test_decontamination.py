import re

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm.decontamination import drop_contaminated, find_contamination
from tillflow.operators import lookup


@pytest.fixture
def items(spark):
    return lambda rows: table(spark, "item_id bigint, text string", rows)


def brute_force_contamination(text, benchmark, ngram_size):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in benchmark:
        item_words = tokenize(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words) if size else 0):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("block_bytes, broadcast_rows", [(10**8, 10**6), (6000, 0)])
def test_matches_brute_force_with_single_or_multiple_blocks(
    docs, items, monkeypatch, block_bytes, broadcast_rows
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    corpus = [(n, generate_text(n % 70, n, vocabulary=6)) for n in range(150)]
    benchmark = [
        (n, generate_text(3 + n % 9, -n, vocabulary=6)) for n in range(1, 25)
    ] + [(30, "w0 w0"), (31, "w5")]
    rows_by_id = collect_by_id(
        find_contamination(docs(corpus), items(benchmark), 5, block_bytes=block_bytes)
    )
    for doc_id, text in corpus:
        row = rows_by_id[doc_id]
        matched_positions = [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ]
        assert (
            row["n_words"],
            matched_positions,
            row["item_ids"],
        ) == brute_force_contamination(text, benchmark, 5)
        assert (row["n_hit"], row["contaminated"]) == (
            len(matched_positions),
            bool(matched_positions),
        )


def test_only_ascii_case_and_punctuation_are_ignored(docs, items):
    corpus = [
        (1, "Un_CAFé, 2 thés!"),
        (2, "un CAFÉ 2 thés"),
        (3, "un café 2"),
        (4, "un café\xa02 thés"),
    ]
    result_df = find_contamination(docs(corpus), items([(7, "un café: 2 thés")]))
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit") == [
        (1, 4, 4),
        (2, 4, 0),
        (3, 3, 0),
        (4, 3, 0),
    ]


def test_handles_edge_case_rows(docs, items):
    benchmark_text = generate_text(12, "leak")
    other_text = generate_text(10, "other")
    corpus = [
        (1, None),
        (2, ""),
        (3, benchmark_text),
        (3, benchmark_text),
        (3, "clean"),
        (None, other_text),
    ]
    corpus.append((4, f"{generate_text(200_000, 'long')} {benchmark_text}"))
    benchmark_df = with_conflicting_columns(
        items(
            [
                (1, benchmark_text),
                (1, benchmark_text),
                (2, None),
                (3, "?!"),
                (None, other_text),
            ]
        )
    )
    input_df = with_conflicting_columns(docs(corpus))
    assert collect_sorted_rows(
        find_contamination(input_df, benchmark_df),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    ) == [
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 1, 0, []),
        (3, 12, 12, [1]),
        (3, 12, 12, [1]),
        (4, 200_012, 12, [1]),
        (None, 10, 10, []),
    ]
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
    ]
    assert_conflicting_columns_preserved(clean_df)


def test_handles_empty_corpus_or_benchmark(docs, items):
    assert collect_sorted_rows(find_contamination(docs([]), items([(1, "a b")]))) == []
    assert collect_sorted_rows(find_contamination(docs([(1, "a b")]), items([]))) == [
        (1, 2, 0, [], [], False)
    ]
