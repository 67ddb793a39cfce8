"""Tests for PII detection and redaction. All addresses, numbers and obfuscated variants are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    sample,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillflow.llm import pii
from tillflow.llm.pii import PII_KINDS, find_pii, find_spans, redact_pii, iter_pii_spans
from tillflow.llm.queries import personal_data

FRAGMENTS = [
    *"@.-+ ()a0éо\n\u200b",
    "1.2",
    "255",
    "256",
    "4111",
    "1111",
    "x@y.z",
    " at ",
    " dot ",
    "one ",
]
OBFUSCATED_FRAGMENTS = [
    *"_[],Ol",
    "AT",
    "At",
    "dot",
    "plus",
    "Fünf",
    "oh ",
    "double ",
    "ÄT",
    "&#64;",
    "%2e",
    "a b @ c ",
]


def passes_luhn(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def brute_force_pii_spans(text):
    rules = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda candidate, digits: True,
        r"[0-9]+(\.[0-9]+){3}": lambda candidate, digits: max(
            map(int, candidate.split("."))
        )
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda candidate, digits: 12 <= len(digits) <= 19
        and passes_luhn(digits),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda candidate, digits: 9 <= len(digits) <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_plain_spans_match_brute_force_and_all_spans_are_in_bounds(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == brute_force_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, *OBFUSCATED_FRAGMENTS])).map("".join))
def test_obfuscation_prefilter_has_no_false_negatives(text):
    if any(transducer.apply(text)[1] for transducer in pii._TRANSDUCERS):
        assert pc.match_substring_regex(text, pii._OBFUSCATION_HINT_PATTERN).as_py()


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(at)example.com"),
        ("email", "jo at mail dot example dot org"),
        ("email", "jo AT example DOT com"),
        ("email", "jo.doe at example.com"),
        ("email", "jo @ example.com"),
        ("email", "jо＠exаmple．cоm"),
        ("email", "jo\u200b@exam\u00adple.com"),
        ("email", "jo  (at)  example  (dot)  com"),
        ("email", "jo-at-example-dot-com"),
        ("email", "jo_at_example_dot_com"),
        ("email", "jo (arroba) example (punto) org"),
        ("email", "jo[ät]example[Punkt]org"),
        ("email", "&#106;o&#x40;example&period;com"),
        ("email", "jo%40example.com"),
        ("email", "j o @ e x a m p l e . c o m"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "l92.0.2.1O"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "４１１１ １１１１ １１１１ 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+49 drei null 5550 1234"),
        ("phone", "+1 two oh two triple five oh one double four"),
        ("phone", "+1 2O2 555 O143"),
        ("phone", "+1 (202) five five five–0143"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, disguised):
    text = f"😀 ﬁrst… two three [dot] write: {disguised}; thanks\u200b!"
    [spans] = iter_pii_spans(pa.array([text]))
    actual = [
        (span.kind, text[span.start : span.end]) for span in spans if span.disguised
    ]
    assert actual == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at home. Read more at example.com, or look at the dot com era.",
        "One or two of the three came at nine on the dot and left at four.",
        "Version 1.2.3 costs 4111 1111 1111 1112 at 999.1.1.1.",
        "Oh, a stay-at-home parent in polka-dot-print paid 100%40 times, double one (point) more.",
        "Он написал адрес на конверте.",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert find_spans(text) == []


def test_word_after_complete_number_is_not_parsed_as_digit():
    assert find_spans("+1 (202) 555-0143 un jour") == [("phone", 0, 17, False)]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "a@",
        "@a",
        "1.",
        "1 ",
        "+1",
        "one ",
        " at ",
        " dot ",
        "(",
        " ",
        "a @ ",
        "1O",
        "&#64;",
    ],
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        find_spans(unit * (400_000 // len(unit)) + "\njo@example.com")[-1].kind
        == "email"
    )
    assert time.process_time() - start_time < 5


def test_sample_matches_brute_force_without_false_positives(spark, sample_dir):
    rows_by_id = collect_by_id(personal_data(spark, sample_dir))
    for doc_id, text in sample(sample_dir, "documents", "doc_id", "text"):
        row, spans = rows_by_id[doc_id], brute_force_pii_spans(text)
        expected = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            expected.count(kind) for kind in PII_KINDS
        ]


def test_handles_edge_case_rows(docs):
    rows = [
        (1, None),
        (2, ""),
        (3, "to jоe@example.com!"),
        (3, "to jоe@example.com!"),
        (None, "10.0.0.1"),
    ]
    input_df = with_conflicting_columns(docs(rows))
    assert [len(row.spans) for row in find_pii(input_df).collect()] == [0, 0, 2, 2, 1]
    redacted_df = redact_pii(input_df)
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        "to [EMAIL]!",
        "to [EMAIL]!",
        "[IP]",
    ]
    assert_conflicting_columns_preserved(redacted_df)
    assert collect_sorted_rows(find_pii(docs([]))) == []
