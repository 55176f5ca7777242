"""Encode readings as JSON messages for the publisher and decode them for consumers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    current_timestamp,
    explode,
    expr,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_filter,
    octet_length,
    overlay,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unix_seconds,
    when,
)

from roadpace.operators.fence import with_pushdown_barrier
from roadpace.operators.readings import REQUIRED_COLUMNS, all_not_null, parse_readings
from roadpace.schemas import READING_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# `from_json` ignores trailing content after the first value. To detect it, the body is parsed as the
# first element of an array and is well formed only if this sentinel is the second and last element.
# The sentinel is random so that producers cannot forge it.
_END_MARKER = uuid.uuid4().hex

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Group 1 is everything up to the next numeric value outside a string; group 2 is that number.
_UNQUOTED_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_JSON_NUMBER_PATTERN})(?=\s*[,}}\]])'
)

# Maps Spark variant types to JSON type names. Any type not listed is a number.
_JSON_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def with_send_time(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add `ts`, the value of `clock` in whole epoch seconds. Defaults to the current timestamp."""
    return df.withColumn(
        "ts", unix_seconds(current_timestamp() if clock is None else clock)
    )


def encode_messages(
    raw_df: DataFrame, clock: Column | None = None, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Encode each row as a message whose `value` holds every field as an unmodified string, plus `ts`.

    Null fields are sent as empty strings. `timestamp` is the record time, taken from the same clock.
    """
    clock = current_timestamp() if clock is None else clock
    fields_sql = ", ".join(
        f"coalesce(string(`{name}`), '') AS `{name}`"
        for name in (*READING_FIELDS, *extra_fields)
    )
    body = expr(f"binary(to_json(struct({fields_sql}, ts)))")
    return with_send_time(raw_df, clock).select(
        clock.alias("timestamp"), body.alias("value")
    )


def encode_entries(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Encode each row's `entries`, a map of strings, as a JSON message. The send time overwrites any `ts` entry."""
    clock = current_timestamp() if clock is None else clock
    entries_json = to_json(map_filter("entries", lambda key, _: key != "ts"))
    suffix = when(entries_json == "{}", "}").otherwise(
        overlay(entries_json, lit(","), 1)
    )
    body = concat(lit('{"ts":'), unix_seconds(clock).cast("string"), suffix)
    return df.select(clock.alias("timestamp"), body.cast("binary").alias("value"))


def with_payload(
    messages: DataFrame, extra_fields: Sequence[str] = (), verbatim: bool = False
) -> DataFrame:
    """Add `payload`, a struct of the body's fields as strings, or null if the body is not a single JSON object.

    Keys must match exactly and unknown keys are ignored. The message's `timestamp` is renamed to
    `record_time` to avoid a collision with the reading's.

    The parser normalises an unquoted 1.50 to 1.5 and -0 to 0. This is harmless for measurements but changes
    an id or type, so the few bodies that may be affected are reparsed with their numbers quoted.
    `verbatim` does this for every body, which also preserves the formatting of measurements but is slower.
    """
    fields = (*READING_FIELDS, *extra_fields)
    text = col("value").cast("string")
    verbatim_parts = _parse_json_fields(
        regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"'), fields
    )
    parsed = messages.withColumn(
        "parts",
        when(
            is_valid_utf8(text),
            verbatim_parts if verbatim else _parse_json_fields(text, fields),
        ),
    )
    body = get("parts", 0)
    if not verbatim:
        needs_reparse = concat_ws("", body["id"], body["type"]).rlike(r"\.|Infinity")
        needs_reparse |= ((body["id"] == "0") | (body["type"] == "0")) & text.rlike(
            r":\s*-0\s*[,}]"
        )
        parsed = parsed.withColumn(
            "parts", when(needs_reparse, verbatim_parts).otherwise(col("parts"))
        )

    is_well_formed = expr(f"size(parts) = 2 AND get(parts, 1)._end = '{_END_MARKER}'")
    payload_df = parsed.withColumn("payload", when(is_well_formed, body)).drop("parts")
    return with_pushdown_barrier(payload_df, ["payload"]).withColumnRenamed(
        "timestamp", "record_time"
    )


def decode_messages(
    messages: DataFrame, extra_fields: Sequence[str] = (), verbatim: bool = False
) -> DataFrame:
    """Flatten the payload into string columns alongside the message envelope, and add a `well_formed` flag."""
    field_exprs = [
        f"payload.`{name}` AS `{name}`" for name in (*READING_FIELDS, *extra_fields)
    ]
    payload_df = with_payload(messages, extra_fields, verbatim)
    return payload_df.selectExpr(
        "*", "payload IS NOT NULL AS well_formed", *field_exprs
    ).drop("payload")


def parse_message_readings(
    messages: DataFrame, filtered_on: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Parse each message into a typed reading with both `record_time` and `event_time`."""
    return parse_readings(decode_messages(messages), filtered_on)


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Profile the top-level keys and value types of well-formed bodies, to reveal what the fixed schema omits.

    Returns the key's `name`, its JSON type (`kind`), whether it is a `known` field, the number of `messages`, and
    the `first_seen` and `last_seen` record times. Bodies are parsed as variants, so no schema is required.
    A body with duplicate keys is not a valid variant and is treated as malformed here.
    """
    entries = with_entries(messages).select(
        "timestamp", explode("entries").alias("name", "content")
    )
    kind = json_kind("content")
    return entries.groupBy(
        "name", kind.alias("kind"), col("name").isin(*READING_FIELDS).alias("known")
    ).agg(
        count("*").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def with_entries(messages: DataFrame) -> DataFrame:
    """Keep messages whose body is a single JSON value and add `entries`, a map of variants (null for non-objects)."""
    text = col("value").cast("string")
    parts = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))
    parsed = with_pushdown_barrier(
        messages.withColumn("parts", when(is_valid_utf8(text), parts)), ["parts"]
    )
    valid_df = parsed.filter(try_variant_get("parts", "$[1]", "string") == _END_MARKER)
    return valid_df.withColumn(
        "entries", try_variant_get("parts", "$[0]", "map<string, variant>")
    ).drop("parts")


def json_kind(variant_col: str) -> Column:
    """Return the JSON type of a variant column's value: string, number, boolean, null, array or object."""
    sql_type = substring_index(
        coalesce(schema_of_variant(variant_col), lit("VOID")), "<", 1
    )
    type_map = create_map(*[lit(name) for pair in _JSON_KINDS.items() for name in pair])
    return coalesce(try_element_at(type_map, sql_type), lit("number"))


def unscorable_reason() -> Column:
    """Return the reason a row from `parse_message_readings` cannot be scored, or null if it can."""
    return (
        when(coalesce(octet_length("value"), lit(0)) == 0, "empty")
        .when(~col("well_formed"), "malformed")
        .when(~all_not_null("event_time"), "bad_time")
        .when(~all_not_null("id", "type"), "no_vehicle")
        .when(~all_not_null("latitude", "longitude"), "bad_position")
    )


def _parse_json_fields(text: Column, fields: Sequence[str]) -> Column:
    fields_ddl = ", ".join(f"`{name}`: string" for name in (*fields, "_end"))
    wrapped_json = concat(lit("["), text, lit(f',{{"_end":"{_END_MARKER}"}}]'))
    return from_json(wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)
