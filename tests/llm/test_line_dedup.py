import random

import pyarrow as pa

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm.line_dedup import _hash_lines, apply_bitmaps, compute_keep_bitmaps
from tillflow.session import configured


def run_line_dedup(df):
    return apply_bitmaps(df, compute_keep_bitmaps(df))


def test_matches_brute_force_with_small_arrow_batches(spark, docs):
    rng = random.Random(1)
    lines = [f"line number {n}" for n in range(150)] + [
        "short",
        "",
        "the most common line",
    ] * 30
    corpus = {
        doc_id: rng.choices(lines, k=rng.randint(1, 12))
        for doc_id in rng.sample(range(-50, 500), 120)
    }
    first_doc_by_line = {
        line: doc_id
        for doc_id in sorted(corpus, reverse=True)
        for line in corpus[doc_id]
    }
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line in corpus[doc_id]
                if len(line) < 10 or first_doc_by_line[line] == doc_id
            ),
        )
        for doc_id in sorted(corpus)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result_df = run_line_dedup(
            docs((doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in corpus.items())
        )
        assert collect_sorted_rows(result_df, "doc_id", "text") == expected


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace_and_count_code_points(
    docs,
):
    first = "Some long Line\nééééééééé\nÉcole primaire\n😀😀😀😀😀😀😀😀😀😀"
    second = " \tsome LONG line\r\x0b\x0c\nééééééééé\nécole primaire\nsome long line\xa0\n😀😀😀😀😀😀😀😀😀😀"
    result_df = run_line_dedup(docs([(2, second), (1, first)]))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_lines", "n_dropped", "keep_bitmap"
    ) == [
        (1, 4, 0, [{"start": 0, "length": 4}]),
        (2, 5, 2, [{"start": 1, "length": 3}]),
    ]


def test_handles_edge_case_rows(docs):
    line = "a shared line"
    null_id_line = "a line without an owner"
    rows = [
        (1, None),
        (2, ""),
        (3, f"{line}\n{line}"),
        (3, line),
        (3, line),
        (4, f"{line}\n" * 300_000),
    ]
    result_df = run_line_dedup(
        with_conflicting_columns(
            docs(rows + [(None, f"{line}\n{null_id_line}"), (None, null_id_line)])
        )
    )
    assert set(
        collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_dropped")
    ) == {
        (1, None, 1, 0),
        (2, "", 1, 0),
        (3, f"{line}\n{line}", 2, 0),
        (3, line, 1, 0),
        (4, "", 300_001, 300_000),
        (None, null_id_line, 2, 1),
        (None, null_id_line, 1, 0),
    }
    assert result_df.count() == 8
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted_rows(run_line_dedup(docs([]))) == []


def test_line_shared_by_all_documents_is_shuffled_once_per_batch():
    keys = [
        {"no_id": False, "id": doc_id, "content": 0} for doc_id in range(1000, 0, -1)
    ]
    [lines] = _hash_lines(
        [pa.record_batch({"row": keys, "text": ["all rights reserved"] * 1000})], 10
    )
    candidate_ids = [
        line["row"]["id"]
        for line in lines.to_pylist()
        if line["digest"] and not line["dropped"]
    ]
    assert candidate_ids == [1]
