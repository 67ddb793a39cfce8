"""Profile message payloads, classify rejected messages and recover sales from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import all_not_null, bind_once, expand_struct_once
from tillflow.functions.json_text import parse_strict_json
from tillflow.functions.wire import (
    FIELD_TO_COLUMN,
    SALE_COLUMNS,
    TIMESTAMP_FIELD,
    decode_sales,
    parse_event_time,
    json_kind,
    parse_raw_fields,
    message_text,
)
from tillflow.scratch import materialize
from tillflow.session import configured
from tillflow.sinks.folders import write_new

_FIELD_STATES = ("ok", "absent", "null", "wrong")
_JSON_OBJECT_SCHEMA = "map<string,variant>"


def _materialize_allowing_duplicate_keys(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` with duplicate JSON keys allowed, so they do not invalidate a whole variant."""
    with configured(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        return materialize(df, purpose)


def _filter_missing_event_time(messages: DataFrame) -> DataFrame:
    return (
        decode_sales(messages)
        .filter(F.col("transaction_ts").isNull())
        .drop(*SALE_COLUMNS)
    )


def rejection_reason() -> Column:
    """Return the reason a message has no event time: empty, not_object, missing_time or bad_time."""

    def classify(fields: Column) -> Column:
        return (
            F.when(F.zeroifnull(F.octet_length("msg_value")) == 0, "empty")
            .when(fields.isNull(), "not_object")
            .when(fields[TIMESTAMP_FIELD].isNull(), "missing_time")
            .otherwise("bad_time")
        )

    return bind_once(parse_raw_fields(message_text()), classify)


def find_rejected(messages: DataFrame) -> DataFrame:
    """Return the messages without a valid event time, with their rejection reason and size."""
    return _filter_missing_event_time(messages).select(
        "partition_id",
        "msg_offset",
        "msg_ts",
        rejection_reason().alias("reason"),
        F.zeroifnull(F.octet_length("msg_value")).cast("long").alias("n_bytes"),
    )


def count_field_states(messages: DataFrame) -> DataFrame:
    """Count the JSON objects in which each field is valid, absent, null or invalid, per arrival date.

    Only messages with an unusable field are parsed a second time. Messages are aggregated by their
    combination of field states before unpivoting.
    """
    all_fields_valid = all_not_null(*SALE_COLUMNS)
    fields = F.col("members")
    field_states = [
        F.when(F.col(column).isNotNull(), "ok")
        .when(~F.map_contains_key(fields, field), "absent")
        .when(fields[field].isNull(), "null")
        .otherwise("wrong")
        .alias(field)
        for field, column in FIELD_TO_COLUMN.items()
    ]
    return (
        decode_sales(messages)
        .select(
            "*",
            expand_struct_once(
                F.struct(
                    F.when(~all_fields_valid, parse_raw_fields(message_text())).alias(
                        "members"
                    )
                )
            ),
        )
        .filter(fields.isNotNull() | all_fields_valid)
        .groupBy(F.to_date("msg_ts").alias("arrival_date"), *field_states)
        .count()
        .unpivot(
            ["arrival_date", "count"], list(FIELD_TO_COLUMN), "field_name", "state"
        )
        .groupBy("arrival_date", "field_name")
        .agg(
            *(
                F.sum(
                    F.when(F.col("state") == state, F.col("count")).otherwise(0)
                ).alias(f"n_{state}")
                for state in _FIELD_STATES
            )
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile every top-level field by name and JSON type, including fields outside the fixed schema.

    Field names are truncated to 25,000 characters.
    """
    fields = F.explode(parse_strict_json(message_text(), _JSON_OBJECT_SCHEMA))
    field_stats = (
        messages.select("msg_ts", fields.alias("member_name", "value"))
        .groupBy("member_name", json_kind(F.col("value")).alias("json_kind"))
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("member_name").isin(*FIELD_TO_COLUMN))
    )
    return _materialize_allowing_duplicate_keys(field_stats, "census")


def _parse_sale_leniently(item: Column, position: Column) -> Column:
    """Parse a map of JSON fields into a sale struct, ignoring ASCII case in field names."""

    def get_field(name: str) -> Column:
        matches = F.map_filter(item, lambda key, _: key.rlike(rf"(?i)\A{name}\z"))
        return F.get(F.map_values(matches), 0)

    def parse_integer(value: Column, sql_type: str) -> Column:
        return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))

    event_time, shop_id, product_id, amount, cost = map(get_field, FIELD_TO_COLUMN)
    return F.struct(
        (position + 1).alias("item_no"),
        parse_event_time(
            event_time.try_cast("string"), parse_integer(event_time, "long")
        ).alias("transaction_ts"),
        parse_integer(shop_id, "int").alias("shop_id"),
        parse_integer(product_id, "int").alias("product_id"),
        parse_integer(amount, "int").alias("amount"),
        F.when(json_kind(cost) == "number", cost.try_cast("double")).alias(
            "total_cost"
        ),
    )


def salvage(messages: DataFrame, destination: str, quarantine_path: str) -> DataFrame:
    """Recover sales from rejected messages that are JSON arrays or have differently cased field names.

    Writes the recovered sales to a new table at ``destination`` and returns it. Rejected messages that
    yield no sales are written, bytes unchanged, to a new directory at ``quarantine_path``.
    """
    payload = message_text()
    is_array = payload.rlike(r"\A\s*\[")
    items = F.transform(
        parse_strict_json(payload, "array<variant>"),
        lambda item: item.try_cast(_JSON_OBJECT_SCHEMA),
    )
    objects = F.when(is_array, items).otherwise(
        F.array(parse_strict_json(payload, _JSON_OBJECT_SCHEMA))
    )
    records = F.filter(
        F.transform(objects, _parse_sale_leniently),
        lambda record: record["transaction_ts"].isNotNull(),
    )
    reparsed = _materialize_allowing_duplicate_keys(
        _filter_missing_event_time(messages).withColumn("records", records), "salvage"
    )

    write_new(
        reparsed.filter(F.zeroifnull(F.array_size("records")) == 0).drop("records"),
        quarantine_path,
    )
    return write_new(
        reparsed.select("partition_id", "msg_offset", F.inline("records")), destination
    )
