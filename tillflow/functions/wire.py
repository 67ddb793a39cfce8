"""Encode and decode the wire format: one UTF-8 JSON object per sale.

Five case-sensitive top-level fields are decoded. A field that is missing, null or of the wrong type
decodes to null without affecting the others; a payload that is not a single JSON object decodes to
five nulls. Other fields are ignored regardless of size or depth. Decoding never fails on any payload.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import all_not_null, bind_once, expand_struct_once
from tillflow.functions.json_text import MAX_DEPTH, truncate_json, parse_strict_json
from tillflow.functions.times import (
    TIME_OF_DAY_PATTERN,
    DATE_PATTERN,
    TIME_FORMAT,
    from_epoch_micros,
)

# JSON fields of a sale, in the order senders serialize them, mapped to their column names.
TIMESTAMP_FIELD = "transactionTimestamp"
FIELD_TO_COLUMN = {
    TIMESTAMP_FIELD: "transaction_ts",
    "shopId": "shop_id",
    "productId": "product_id",
    "amount": "amount",
    "totalCost": "total_cost",
}
SALE_COLUMNS = tuple(FIELD_TO_COLUMN.values())

_PAYLOAD_SCHEMA = (
    f"{TIMESTAMP_FIELD} string, shopId int, productId int, amount int, totalCost double"
)
_TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}(?: {TIME_OF_DAY_PATTERN}|T{TIME_OF_DAY_PATTERN}Z)"
)

# Supported timestamp range: the first second of year 1 to the last second of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


@cache
def message_text() -> Column:
    """Decode the payload as text, applying ``truncate_json`` as needed; null if it is not valid UTF-8."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    return F.when(
        F.octet_length("msg_value") > 2 * MAX_DEPTH, truncate_json(text)
    ).otherwise(text)


def message_digest() -> Column:
    """Return the payload's 32-byte SHA-256 digest, used to compare messages of any size."""
    return F.unhex(F.sha2("msg_value", 256))


def parse_raw_fields(text: Column) -> Column:
    """Parse a message's top-level fields into a string map; null unless it is a single JSON object."""
    return parse_strict_json(text, "map<string,string>")


def json_kind(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    sql_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    return (
        F.when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type == "OBJECT", "object")
        .when(sql_type == "ARRAY", "array")
        .when(sql_type.isNotNull(), "number")
    )


def parse_event_time(text: Column, epoch_seconds: Column) -> Column:
    """Parse the timestamp field from its string value, falling back to integer epoch seconds."""

    def from_epoch_seconds(seconds: Column) -> Column:
        return F.when(
            seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
            from_epoch_micros(seconds * 1_000_000),
        )

    parsed_ts = F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )
    return parsed_ts.otherwise(bind_once(epoch_seconds, from_epoch_seconds))


def may_have_event_time_after(cutoff: Column) -> Column:
    """Check, without parsing the JSON, whether a message's event time could be after ``cutoff``.

    False only if the payload has no escapes and every occurrence of the field is at or before ``cutoff``.
    """
    text = F.col("msg_value").cast("string")
    timestamp_matches = F.regexp_extract_all(
        text, F.lit(rf'"{TIMESTAMP_FIELD}"(?:\s*:\s*"({_TIMESTAMP_PATTERN}))?')
    )
    all_within_cutoff = F.forall(
        timestamp_matches, lambda ts: ts.try_cast("timestamp_ntz") <= cutoff
    )
    return text.contains("\\") | ~all_within_cutoff.eqNullSafe(True)


def decode_sales(messages_df: DataFrame) -> DataFrame:
    """Add the five typed sale columns, decoded from ``msg_value``, to a batch or streaming DataFrame."""
    sale = bind_once(message_text(), _parse_sale)
    return messages_df.select("*", expand_struct_once(sale).alias(*SALE_COLUMNS))


def _parse_sale(text: Column) -> Column:
    def build_sale(payload: Column) -> Column:
        # 1730000000 and "1730000000" are identical when read as strings; only such rows are reparsed.
        raw_ts = payload[TIMESTAMP_FIELD]
        epoch_seconds = F.when(
            ~raw_ts.contains(":"),
            parse_strict_json(text, f"{TIMESTAMP_FIELD} long")[TIMESTAMP_FIELD],
        )
        # Spark can miss malformed syntax while skipping a field of the wrong type.
        all_fields_parsed = all_not_null(*(payload[field] for field in FIELD_TO_COLUMN))
        is_well_formed = all_fields_parsed | parse_raw_fields(text).isNotNull()
        return F.when(
            is_well_formed,
            payload.withField(TIMESTAMP_FIELD, parse_event_time(raw_ts, epoch_seconds)),
        )

    return bind_once(parse_strict_json(text, _PAYLOAD_SCHEMA), build_sale)


def encode_sale() -> Column:
    """Serialize the five sale columns as JSON, one field per line.

    JSON cannot represent NaN or infinity, so non-finite costs are written as null, like missing values.
    """
    values = {field: F.col(column) for field, column in FIELD_TO_COLUMN.items()}
    values["totalCost"] = F.when(
        F.abs("total_cost") < float("inf"), F.col("total_cost")
    )
    return F.to_json(
        F.struct(*(value.alias(field) for field, value in values.items())),
        {
            "pretty": "true",
            "ignoreNullFields": "false",
            "timestampNTZFormat": TIME_FORMAT,
        },
    )
