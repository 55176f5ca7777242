"""Capture message fields outside the ten-field reading schema, so they can be promoted to columns later.

The topic has limited retention and the archive has a fixed schema. This table stores each body's remaining fields
as one variant column, by message key. Fields need not be declared in advance and never change the table's schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    first,
    lit,
    map_filter,
    size,
    struct,
    to_variant_object,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadpace.operators.messages import json_kind, with_entries
from roadpace.schemas import MESSAGE_KEY, READING_FIELDS
from roadpace.streaming.routing import record_date
from roadpace.streaming.runner import Run

_UNKNOWN_FIELDS_SCHEMA = "topic_partition long, topic_offset long, record_time timestamp, unknown variant, record_date date"


def extract_unknown_fields(messages: DataFrame) -> DataFrame:
    """Return messages that have keys other than `READING_FIELDS` and `ts`, with those fields in the `unknown` variant.

    Matching is case-sensitive, so `ID` is unknown. Nested values are preserved. Messages need not be scorable, but
    bodies that are not a single JSON object or that have duplicate keys are skipped.
    """
    unknown_entries = map_filter(
        "entries", lambda name, _: ~name.isin(*READING_FIELDS, "ts")
    )
    entries_df = with_entries(
        messages.withColumnRenamed("timestamp", "record_time")
    ).withColumn("entries", unknown_entries)
    return entries_df.filter(size("entries") > 0).select(
        *MESSAGE_KEY,
        "record_time",
        to_variant_object("entries").alias("unknown"),
        record_date(),
    )


def start_unknown_field_capture(
    messages: DataFrame, path: str, run: Run
) -> StreamingQuery:
    """Append the stream's unknown fields to a table partitioned by record date, exactly once and without a shuffle."""
    return run.append_to(extract_unknown_fields(messages), path, "record_date")


def read_unknown_fields(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_UNKNOWN_FIELDS_SCHEMA).parquet(path)


def explode_unknown_fields(unknown_fields_df: DataFrame) -> DataFrame:
    """Return one row per message and unknown field, with its `name`, JSON `kind` and any `text` or `number` value."""
    entries_df = unknown_fields_df.select(
        *MESSAGE_KEY, explode(_entries()).alias("name", "content")
    )
    kind = col("kind")
    return entries_df.withColumn("kind", json_kind("content")).select(
        *MESSAGE_KEY,
        "name",
        kind,
        when(kind == "string", try_variant_get("content", "$", "string")).alias("text"),
        when(kind == "number", try_variant_get("content", "$", "double")).alias(
            "number"
        ),
    )


def with_promoted_fields(
    readings: DataFrame, unknown_fields_df: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Left-join unknown fields as columns onto `readings` (such as the archive) by message key, preserving row count.

    `field_types` maps each field name to its SQL type, which may be nested. Values that are missing or cannot be
    cast become null. Field names must not collide with columns of `readings`, ignoring case.
    """
    existing_columns = {name.lower() for name in readings.columns}
    if conflicts := [name for name in field_types if name.lower() in existing_columns]:
        raise ValueError(f"the rows already have columns named like {conflicts}")
    values = [
        try_variant_get(try_element_at(_entries(), lit(name)), "$", sql_type)
        for name, sql_type in field_types.items()
    ]
    promoted_struct = struct(
        *[value.alias(name) for value, name in zip(values, field_types)]
    )
    deduped_df = unknown_fields_df.groupBy(*MESSAGE_KEY).agg(
        first(promoted_struct).alias("_adopted")
    )
    return readings.join(deduped_df, list(MESSAGE_KEY), "left").select(
        *readings.columns, "_adopted.*"
    )


def _entries() -> Column:
    return try_variant_get("unknown", "$", "map<string, variant>")
