"""Tests for the message and log line formats. All inputs, including malformed ones, are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_envelope,
    make_dataframe,
    collect_sorted_rows,
    till_records,
)
from tillflow.functions.json_text import MAX_NAME_CHARS
from tillflow.functions.send_log import parse_logged_sales
from tillflow.functions.wire import (
    SALE_COLUMNS,
    decode_sales,
    encode_sale,
    may_have_event_time_after,
)
from tillflow.jobs.payloads import (
    count_field_states,
    find_rejected,
    profile_fields,
    salvage,
)
from tillflow.sources.tables import SENDER_LOG, SHOP_MESSAGES

EVENT_TIME = at("08:50:30.174")
TIMESTAMP_JSON = b'"transactionTimestamp": "2024-10-21 08:50:30.174"'
NULL_SALE = (None,) * 5

# (payload, expected decoded sale), plus the rejection reason if there is no valid event time.
CASES = [
    (
        b'{%s, "shopId": 1, "productId": 2, "amount": 3, "totalCost": 4}'
        % TIMESTAMP_JSON,
        (EVENT_TIME, 1, 2, 3, 4.0),
    ),
    (
        b'\n{ "totalCost" : 1e2, "more": {"shopId": 5},\t%s }\n' % TIMESTAMP_JSON,
        (EVENT_TIME, None, None, None, 100.0),
    ),
    (
        b'{%s, "shopId": "7", "productId": 7.5, "amount": -1}' % TIMESTAMP_JSON,
        (EVENT_TIME, None, None, -1, None),
    ),
    (
        b'{"shopId": 2147483648, "productId": [1], "totalCost": "9.5", %s}'
        % TIMESTAMP_JSON,
        (EVENT_TIME, *NULL_SALE[1:]),
    ),
    (
        b'{"shopId": {"amount": 1}, "totalCost": "NaN", %s}' % TIMESTAMP_JSON,
        (EVENT_TIME, *NULL_SALE[1:]),
    ),
    (
        b'{"shopId": "", "productId": 1e2, "amount": 1.0, %s}' % TIMESTAMP_JSON,
        (EVENT_TIME, *NULL_SALE[1:]),
    ),
    (
        b'{"transactionTimestamp": "2024-10-21T08:50:30.174Z"}',
        (EVENT_TIME, *NULL_SALE[1:]),
    ),
    (b'{"transactionTimestamp": 1729500630}', (at("08:50:30"), *NULL_SALE[1:])),
    (b'{"transactionTimestamp": -1}', (at("1969-12-31 23:59:59"), *NULL_SALE[1:])),
    (
        b'{"transactionTimestamp": "2024-03-10 02:30:00.000"}',
        (at("2024-03-10 02:30"), *NULL_SALE[1:]),
    ),
    (
        b'{"transactionTimestamp": "1729500630", "shopId": 1}',
        (None, 1, None, None, None),
        "bad_time",
    ),
    (b'{"transactionTimestamp": "2024-02-30 08:50:30.174"}', NULL_SALE, "bad_time"),
    (b'{"transactionTimestamp": "2024-10-21 24:00:00.000"}', NULL_SALE, "bad_time"),
    (b'{"transactionTimestamp": "21-10-2024 08:50:30.174"}', NULL_SALE, "bad_time"),
    (b'{"transactionTimestamp": 99999999999999999999999}', NULL_SALE, "bad_time"),
    (b'{"transactionTimestamp": {"at": 1}}', NULL_SALE, "bad_time"),
    (b'{"transactionTimestamp": null}', NULL_SALE, "missing_time"),
    (b"{%s}" % TIMESTAMP_JSON.lower(), NULL_SALE, "missing_time"),
    (b'{%s, "shopId": 1' % TIMESTAMP_JSON, NULL_SALE, "not_object"),
    (b'{%s, "shopId": "one", "amount": 2' % TIMESTAMP_JSON, NULL_SALE, "not_object"),
    (b'{%s, "shopId": "on' % TIMESTAMP_JSON, NULL_SALE, "not_object"),
    (
        b'{%s, "shopId": 7.5, "amount": "two\n}' % TIMESTAMP_JSON,
        NULL_SALE,
        "not_object",
    ),
    (b'{%s, "note": "\xff"}' % TIMESTAMP_JSON, NULL_SALE, "not_object"),
    (b"[1, {%s}]" % TIMESTAMP_JSON, NULL_SALE, "not_object"),
    (b"[{%s}]" % TIMESTAMP_JSON, NULL_SALE, "not_object"),
    (b"null", NULL_SALE, "not_object"),
    (b" ", NULL_SALE, "not_object"),
    (b"", NULL_SALE, "empty"),
    (None, NULL_SALE, "empty"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = (
        make_envelope(offset, case[0], at("09:00")) for offset, case in enumerate(CASES)
    )
    return make_dataframe(spark, SHOP_MESSAGES, rows)


def collect_by_payload(df, *columns):
    return {
        CASES[offset][0]: tuple(values)
        for offset, *values in collect_sorted_rows(df, "msg_offset", *columns)
    }


def test_invalid_field_does_not_affect_other_fields(messages):
    assert collect_by_payload(decode_sales(messages), *SALE_COLUMNS) == {
        case[0]: case[1] for case in CASES
    }


def test_messages_without_event_time_are_rejected_with_reason(messages):
    expected = {payload: tuple(reason) for payload, _, *reason in CASES if reason}
    assert collect_by_payload(find_rejected(messages), "reason") == expected


def test_rejected_messages_are_recovered_or_quarantined(spark, messages, tmp_path):
    recovered = salvage(messages, f"{tmp_path}/saved", f"{tmp_path}/lost")
    recovered_by_payload = collect_by_payload(recovered, "item_no", "transaction_ts")
    assert recovered_by_payload == {
        b"{%s}" % TIMESTAMP_JSON.lower(): (1, EVENT_TIME),
        b"[1, {%s}]" % TIMESTAMP_JSON: (2, EVENT_TIME),
        b"[{%s}]" % TIMESTAMP_JSON: (1, EVENT_TIME),
    }
    quarantined = {
        payload
        for (payload,) in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/lost"), "msg_value"
        )
    }
    assert quarantined == {case[0] for case in CASES if len(case) == 3} - set(
        recovered_by_payload
    )


def test_sale_is_encoded_with_one_field_per_line(spark):
    sales = till_records(
        spark, [(EVENT_TIME, at("08:50:30.174999"), 1, None, 2, 59.849999999999994)]
    )
    assert sales.select(encode_sale()).first()[0].split("\n") == [
        "{",
        '  "transactionTimestamp" : "2024-10-21 08:50:30.174",',
        '  "shopId" : 1,',
        '  "productId" : null,',
        '  "amount" : 2,',
        '  "totalCost" : 59.849999999999994',
        "}",
    ]


def make_messages_df(spark, *payloads):
    return make_dataframe(
        spark,
        SHOP_MESSAGES,
        (
            make_envelope(n, payload.encode(), EVENT_TIME)
            for n, payload in enumerate(payloads)
        ),
    )


def test_duplicate_key_in_extra_field_does_not_drop_record(spark, tmp_path):
    clean_json = '{"transactionTimestamp": 60, "shopId": 1}'
    duplicate_key_json = (
        '{"transactionTimestamp": 60, "shopId": 2, "extra": {"a": 1, "a": 2}}'
    )
    profile = profile_fields(make_messages_df(spark, duplicate_key_json))
    assert dict(collect_sorted_rows(profile, "member_name", "json_kind")) == {
        "transactionTimestamp": "number",
        "shopId": "number",
        "extra": "object",
    }
    recovered = salvage(
        make_messages_df(spark, f"[{clean_json}, {duplicate_key_json}]"),
        f"{tmp_path}/saved",
        f"{tmp_path}/lost",
    )
    assert collect_sorted_rows(recovered, "item_no", "shop_id") == [(1, 1), (2, 2)]


def make_nested_json(depth, leaf="1"):
    return '[0, {"]": "\\"{", "a": ' * (depth // 2) + leaf + "}, []]" * (depth // 2)


# (name, value, JSON type) for extra fields that exceed the limits of Spark's JSON parser.
OVERSIZED_CASES = [
    ("digits", "9" * 1200, "number"),
    ("arrays", "[" * 100_000 + "]" * 100_000, "array"),
    (
        "twins",
        f'{{"a": {make_nested_json(1100)}, "b": {make_nested_json(400)}}}',
        "object",
    ),
    ("n" * 60_000, "true", "boolean"),
    ("inner", '{"%s": 1}' % ("😀\\n" * 30_000), "object"),
]


def test_oversized_extra_field_does_not_drop_sale(spark, tmp_path):
    extras = (f'"{name}": {value}' for name, value, _ in OVERSIZED_CASES)
    payloads = [
        f'{{"transactionTimestamp": 60, {extra}, "shopId": 7}}' for extra in extras
    ]
    messages = make_messages_df(spark, *payloads)
    n = len(payloads)
    assert (
        collect_sorted_rows(decode_sales(messages), "transaction_ts", "shop_id")
        == [(at("1970-01-01 00:01"), 7)] * n
    )
    assert collect_sorted_rows(find_rejected(messages)) == []
    assert ("amount", n) in collect_sorted_rows(
        count_field_states(messages), "field_name", "n_absent"
    )
    json_types = dict(
        collect_sorted_rows(
            profile_fields(messages).filter("NOT in_schema"), "member_name", "json_kind"
        )
    )
    assert json_types == {
        name[:MAX_NAME_CHARS]: json_type for name, _, json_type in OVERSIZED_CASES
    }
    malformed = make_messages_df(
        spark, *map(str.lower, payloads), f"[{','.join(payloads)}]"
    )
    assert (
        collect_sorted_rows(
            salvage(malformed, f"{tmp_path}/saved", f"{tmp_path}/lost"), "shop_id"
        )
        == [(7,)] * 2 * n
    )


def test_oversized_sale_field_does_not_affect_other_fields(spark):
    cost = "1.5" + "0" * 2000
    payload = f'{{"transactionTimestamp": {make_nested_json(3000)}, "shopId": {"9" * 2000}, "totalCost": {cost}}}'
    assert collect_sorted_rows(
        decode_sales(make_messages_df(spark, payload)), *SALE_COLUMNS
    ) == [(*NULL_SALE[1:], 1.5)]
    assert collect_sorted_rows(
        find_rejected(make_messages_df(spark, payload)), "reason"
    ) == [("bad_time",)]


def test_json_validation_matches_reference_parser_at_any_depth(spark):
    def is_valid_json(text):
        try:
            return bool(json.loads(text))
        except ValueError:
            return False

    rng = random.Random(1)
    nested_json = make_nested_json(620)
    positions = (rng.randrange(100, len(nested_json) - 100) for _ in range(300))
    extras = [
        nested_json[:n] + rng.choice(["", " ", *'[{]}",:1\\']) + nested_json[n + 1 :]
        for n in positions
    ]
    extras += [
        '{"%s\\x": 1}' % ("n" * 60_000),
        '{"%s\n": 1}' % ("n" * 60_000),
        make_nested_json(620, "1 2"),
    ]
    payloads = [f'{{"shopId": 7, "extra": {extra}}}' for extra in extras]
    decoded = decode_sales(make_messages_df(spark, *payloads)).select(
        "msg_offset", F.col("shop_id").isNotNull()
    )
    assert collect_sorted_rows(decoded) == list(enumerate(map(is_valid_json, payloads)))
    assert 20 < sum(map(is_valid_json, payloads)) < 280


def test_event_time_prefilter_flags_later_or_ambiguous_timestamps(spark):
    at_cutoff = '"2024-10-21 08:50:30.174"'
    after_cutoff = '"2024-10-21T08:50:30.175Z"'
    expected_flags = {
        f'{{"transactionTimestamp" : {at_cutoff}}}': False,
        '{"shopId": 1}': False,
        f'{{"transactionTimestamp": {after_cutoff}}}': True,
        '{"transactionTimestamp": 1999999999}': True,
        f'{{"extra": {{"transactionTimestamp": {at_cutoff}}}, "transactionTimestamp": {after_cutoff}}}': True,
        f'{{"\\u0074ransactionTimestamp": {after_cutoff}}}': True,
    }
    flags = make_messages_df(spark, *expected_flags).select(
        "msg_offset", may_have_event_time_after(F.col("msg_ts"))
    )
    assert collect_sorted_rows(flags) == list(enumerate(expected_flags.values()))


def test_encode_decode_round_trip(spark):
    sales = [
        (at("2024-03-10 02:30:00.001"), -(2**31), 2**31 - 1, 0, 1e-7),
        (at("1969-12-31 23:59:59.999"), 1, 2, -3, -1.5e300),
        (at("0001-01-01 00:00"), None, None, None, 12.0),
        NULL_SALE,
    ]
    records = till_records(
        spark,
        [(EVENT_TIME, *sale) for sale in [*sales, (EVENT_TIME, 1, 1, 1, math.nan)]],
    )
    encoded = records.select(encode_sale().cast("binary").alias("msg_value"))
    assert set(collect_sorted_rows(decode_sales(encoded), *SALE_COLUMNS)) == {
        *sales,
        (EVENT_TIME, 1, 1, 1, None),
    }


def test_parses_only_well_formed_sender_log_lines(spark):
    line = "INFO [send-2] sent Sale(2024-10-21 08:50:30.174,31,-870,2,12.5)"
    invalid_lines = [
        None,
        f"{line}\n",
        f"WARN {line}",
        line.lower(),
        line.replace("send-2", ""),
        line.replace("12.5", "12"),
        line.replace(",31,", ",1234567890,"),
        line.replace(",31,", ",٣,"),
        line.replace("10-21", "10-32"),
    ]
    log = make_dataframe(
        spark,
        SENDER_LOG,
        ((n, 1, EVENT_TIME, text) for n, text in enumerate([line, *invalid_lines])),
    )
    assert collect_sorted_rows(parse_logged_sales(log), "line_id", *SALE_COLUMNS) == [
        (0, EVENT_TIME, 31, -870, 2, 12.5)
    ]
