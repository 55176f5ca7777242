"""Parse the ten raw string fields of a reading into typed columns and validate the resulting rows.

A reading is *complete*, and usable for training, when no field is missing and its time, position and
speed parse. It is *scorable* when it has a time, an id, a type and a position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

from roadpace.functions.geo import has_valid_location
from roadpace.functions.times import parse_time
from roadpace.functions.values import is_present, null_if_empty, parse_number
from roadpace.operators.fence import with_pushdown_barrier
from roadpace.schemas import CONGESTED_BELOW_KMH, MEASURES, READING_FIELDS

TYPED_FIELDS = ("event_time", "id", "type", *MEASURES)

SPLIT_SEED = 42
TRAIN_PERCENT = 80

# Parsed columns that must be non-null in a complete reading.
REQUIRED_COLUMNS = ("event_time", "latitude", "longitude", "speed_kmh")
# Parsed columns that must be non-null in a scorable reading.
SCORING_COLUMNS = ("event_time", "id", "type", "latitude", "longitude")


def parse_readings(
    raw_df: DataFrame, filtered_on: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Parse the ten raw string fields, keeping every row and setting unparsable values to null.

    `timestamp` becomes `event_time`, `all_fields` is true when no raw field was missing, and other
    columns pass through. The columns in `filtered_on` are parsed exactly once, however many filters
    follow; the others are read and parsed only if a downstream step uses them.
    """
    parsed_df = raw_df.withColumns(
        {
            "all_fields": is_present(*READING_FIELDS),
            "event_time": parse_time("timestamp"),
            "id": null_if_empty("id"),
            "type": null_if_empty("type"),
            **{name: parse_number(name) for name in MEASURES},
        }
    ).drop("timestamp")
    return with_pushdown_barrier(parsed_df, filtered_on) if filtered_on else parsed_df


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def is_complete() -> Column:
    return col("all_fields") & all_not_null(*REQUIRED_COLUMNS)


def is_scorable() -> Column:
    return all_not_null(*SCORING_COLUMNS)


def is_congested() -> Column:
    return col("speed_kmh") < CONGESTED_BELOW_KMH


def congestion_flag() -> Column:
    """Return 1 for a congested reading and 0 otherwise, including when the speed is null."""
    return when(is_congested(), 1).otherwise(0)


def parse_complete_readings(raw_df: DataFrame) -> DataFrame:
    return parse_readings(raw_df).filter(is_complete()).drop("all_fields")


def parse_located_readings(raw_df: DataFrame) -> DataFrame:
    """Parse readings and keep the complete ones that have a valid location."""
    return parse_complete_readings(raw_df).filter(has_valid_location())


def with_split(
    df: DataFrame,
    key: str = "row_id",
    seed: int = SPLIT_SEED,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add `bucket` (0 to 99) and `split` ('train' or 'test') from a hash of the row's key.

    Unlike a random split, the assignment is independent of partitioning and of the other rows.
    """
    bucket = expr(
        f"int(bigint(conv(substring(md5(concat('{seed}:', `{key}`)), 1, 8), 16, 10)) % 100)"
    )
    split = expr(f"IF(bucket < {train_percent}, 'train', 'test')")
    return df.withColumn("bucket", bucket).withColumn("split", split)


def is_training() -> Column:
    return col("split") == "train"


def get_latest_per_instant(
    readings: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the highest `row_id` for each vehicle and event time, with that row's `columns`.

    Using an aggregation combines duplicates map-side, before the shuffle. `extra_aggs` are additional aggregates.
    """
    return readings.groupBy("id", "event_time").agg(
        F.max("row_id").alias("row_id"),
        *[max_by(name, "row_id").alias(name) for name in columns],
        *extra_aggs,
    )
