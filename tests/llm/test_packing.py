import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    sample,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm import tokens
from tillflow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    plan_patterns,
)
from tillflow.llm.queries import TOKENIZER, packed_pieces
from tillflow.llm.tokens import load_encoder, tokenize_into_pieces

FRAGMENTS = [
    *" \n\t.,'éßЖ漢😀\xa0\u2003\u3000\x85aZ1",
    "  ",
    "\n\n",
    "the",
    "'s",
    "...",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)
LENGTH_COUNTS_STRATEGY = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


def get_tokenizer_path(name=TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    encode = load_encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS_STRATEGY)
    def assert_token_ids_match(texts):
        expected = [
            token_ids_to_bytes(
                tokenizer.encode(text or "", add_special_tokens=False).ids
            )
            for text in texts
        ]
        assert encode(pa.array(["sliced off", *texts], pa.string())[1:]) == expected

    assert_token_ids_match()


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS_STRATEGY)
def test_plan_packs_every_piece_once_within_capacity(length_counts):
    packed_counts = Counter()
    for lengths, n_sequences in plan_patterns(length_counts, 40):
        assert 0 < sum(lengths) <= 40 and n_sequences > 0
        packed_counts.update(lengths * n_sequences)
    assert packed_counts == length_counts


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS_STRATEGY)
def test_pattern_based_best_fit_matches_per_piece_best_fit(length_counts):
    gaps = []
    for length in sorted(Counter(length_counts).elements(), reverse=True):
        best_fit_gap = min((gap for gap in gaps if gap >= length), default=None)
        gaps.append(
            (gaps.pop(gaps.index(best_fit_gap)) if best_fit_gap else 40) - length
        )
    assert sorted(
        40 - sum(lengths)
        for lengths, n in best_fit_decreasing(length_counts, 40)
        for _ in range(n)
    ) == sorted(gaps)


def test_exact_fit_uses_fewer_sequences_than_best_fit_at_scale():
    length_counts = {
        length: n * 10**9 for length, n in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert sum(n for _, n in best_fit_decreasing(length_counts, 100)) == 11 * 10**9
    assert sum(n for _, n in plan_patterns(length_counts, 100)) == 9 * 10**9


def test_sample_is_split_and_packed_near_optimally(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in sample(sample_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(token_ids_to_bytes(ids[start:stop])),
                )
            )
    packed_df = packed_pieces(spark, sample_dir)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)

    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(lengths_by_sequence[sequence_id]) <= 2048 - length
        lengths_by_sequence[sequence_id].append(length)
    assert (
        len(lengths_by_sequence)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_edge_case_documents_round_trip_through_packing(docs):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice over"),
        (3, "twice over"),
        (None, "no id"),
        (4, generate_text(30_000, 1)),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(docs(rows)), get_tokenizer_path(), 64, end_id=50256
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64)
    assert_conflicting_columns_preserved(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in assemble_sequences(packed_df).toArrow().to_pylist()
    }

    token_ids_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        sequence = sequences[row.sequence_id]
        assert sequence["doc_ids"][sequence["offsets"].index(row.offset)] == row.doc_id
        token_ids_by_doc[row.doc_id] += np.frombuffer(sequence["ids"], "<u4")[
            row.offset :
        ][: row.length].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert {
        doc_id: tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in token_ids_by_doc.items()
    } == {
        doc_id: f"{text or ''}<|endoftext|>" * count
        for (doc_id, text), count in Counter(rows).items()
    }


def test_empty_input_yields_no_sequences(docs):
    assert (
        collect_sorted_rows(
            pack_pieces(tokenize_into_pieces(docs([]), get_tokenizer_path(), 64), 64)
        )
        == []
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = table(
        spark,
        "doc_id bigint, piece int, length bigint",
        [(1, 0, 65), (2, 0, None), (3, 0, 5)],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 64)


@pytest.mark.parametrize("memo_bytes", [0, 2000, 10**9])
def test_token_ids_are_independent_of_word_cache_size(monkeypatch, memo_bytes):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", memo_bytes)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encode = load_encoder(get_tokenizer_path())
    repeated_texts = [generate_text(200, seed, vocabulary=300) for seed in range(4)]
    for text in ["", "x" * 5000, *repeated_texts, "", *repeated_texts]:
        [ids] = encode(pa.array([text]))
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
