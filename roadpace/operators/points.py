"""Build, serialise, merge and resample time-series points.

A point is keyed by `vehicle` and `point_time` and has eleven float fields. It is serialised in
InfluxDB line protocol as `measurement,tag=value,... field=value,... epoch_milliseconds`.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    current_timestamp,
    explode,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    str_to_map,
    struct,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from roadpace.functions.geo import has_valid_location
from roadpace.functions.times import micros_between, period_start
from roadpace.functions.values import (
    any_finite,
    finite_or_null,
    is_finite,
    is_present,
    parse_number,
)
from roadpace.operators.timeline import with_previous
from roadpace.schemas import MESSAGE_KEY, POINT_FIELDS, POINT_KEY, TOPIC

# Characters that must be escaped in a tag value, and characters that are not allowed at all.
_TAG_ESCAPE_PATTERN = r"[, =]"
_TAG_UNSAFE_PATTERN = r"[\\\x00-\x1f\x7f]"


def write_time(clock: Column | None = None) -> Column:
    """Truncate `clock` to the second, for points timestamped on write. Defaults to the current timestamp."""
    return period_start(current_timestamp() if clock is None else clock, 1)


def to_points(scored_df: DataFrame, point_time: Column | None = None) -> DataFrame:
    """Convert scored readings to per-vehicle points, using event time unless `point_time` is given.

    With event time, a redelivered reading produces the same point, so writes are idempotent.
    """
    return scored_df.withColumns(
        {
            "vehicle": col("id"),
            "point_time": col("event_time") if point_time is None else point_time,
            "timestamp": unix_millis("event_time") / 1_000,
            "id": parse_number("id"),
            "type": parse_number("type"),
        }
    )


def arrival_order() -> Column:
    """Return the last-write-wins sort key: of two messages for one point, the store keeps the greater."""
    return struct("record_time", *MESSAGE_KEY)


def mark_overwritten(points: DataFrame) -> DataFrame:
    """Add `overwritten`, true if a later message has the same `point_time`, treating all rows as one series.

    The latest messages are joined back on message key, so a hot timestamp is never shuffled to a single task.
    """
    latest_keys = (
        points.groupBy("point_time")
        .agg(F.max(arrival_order()).alias("last"))
        .select(*[col("last")[name].alias(name) for name in MESSAGE_KEY])
        .withColumn("overwritten", lit(False))
    )
    return points.join(latest_keys, list(MESSAGE_KEY), "left").fillna(
        True, ["overwritten"]
    )


def store_rejection_reason() -> Column:
    """Return the reason the store rejects a write, or null if it is accepted."""
    return (
        when(~is_present("vehicle"), "no_vehicle")
        .when(col("point_time").isNull(), "no_time")
        .when(~any_finite(*POINT_FIELDS), "no_field")
    )


def line_rejection_reason() -> Column:
    """Return the reason a write cannot be serialised as line protocol, or null if it can."""
    unsafe_tag_reason = when(
        col("vehicle").rlike(_TAG_UNSAFE_PATTERN), "unsafe_vehicle"
    )
    return coalesce(store_rejection_reason(), unsafe_tag_reason)


def with_line_protocol(points: DataFrame, measurement: str = TOPIC) -> DataFrame:
    """Add `line` and its components `series`, `field_names` and `time_ms` to valid points.

    Non-finite fields are set to null and omitted from the line; the others round-trip to the same double.
    """
    escaped_measurement = re.sub(r"[, ]", r"\\\g<0>", measurement)
    measure_tag = re.sub(_TAG_ESCAPE_PATTERN, r"\\\g<0>", measurement)
    vehicle_tag = regexp_replace("vehicle", _TAG_ESCAPE_PATTERN, r"\\$0")
    field_names_sql = ", ".join(
        f"nvl2(`{field}`, '{field}', NULL)" for field in POINT_FIELDS
    )
    field_set_sql = ", ".join(
        f"concat('{field}=', string(`{field}`))" for field in POINT_FIELDS
    )
    parts = {
        "series": concat(
            lit(f"{escaped_measurement},measure={measure_tag},vehicle="), vehicle_tag
        ),
        "field_names": expr(f"concat_ws(',', {field_names_sql})"),
        "time_ms": unix_millis("point_time"),
    }
    line = expr(
        f"concat_ws(' ', series, concat_ws(',', {field_set_sql}), string(time_ms))"
    )
    return (
        _nullify_non_finite_fields(points).withColumns(parts).withColumn("line", line)
    )


def _nullify_non_finite_fields(points: DataFrame) -> DataFrame:
    return points.withColumns({name: finite_or_null(name) for name in POINT_FIELDS})


def parse_line_protocol(lines: DataFrame) -> DataFrame:
    """Parse points from a `line` column produced by `with_line_protocol`."""
    fields_and_time = split(substring_index("line", " ", -2), " ")
    vehicle_tag = regexp_extract("line", r"(?s),vehicle=(.*) [^ ]+ [^ ]+\z", 1)
    parsed = lines.select(
        replace(vehicle_tag, lit("\\"), lit("")).alias("vehicle"),
        timestamp_millis(fields_and_time[1].cast("long")).alias("point_time"),
        str_to_map(fields_and_time[0], lit(","), lit("=")).alias("fields"),
    )
    return parsed.selectExpr(
        *POINT_KEY, *[f"double(fields['{name}']) AS `{name}`" for name in POINT_FIELDS]
    )


def merge_writes(accepted_df: DataFrame) -> DataFrame:
    """Merge writes into one row per point, with each field's latest finite value and the number of `writes`."""
    latest_values = [
        expr(f"max_by(`{name}`, nvl2(`{name}`, write_id, NULL)) AS `{name}`")
        for name in POINT_FIELDS
    ]
    write_count = count_distinct("write_id").alias("writes")
    return (
        _nullify_non_finite_fields(accepted_df)
        .groupBy(*POINT_KEY)
        .agg(*latest_values, write_count)
    )


def aggregate_per_minute(points: DataFrame) -> DataFrame:
    """Aggregate speeds, predictions and the last valid position per vehicle and minute."""
    speed = finite_or_null("speed_kmh")
    valid_location_time = when(has_valid_location(), col("point_time"))
    minute = period_start("point_time", 60).alias("minute_start")
    return points.groupBy("vehicle", minute).agg(
        count("*").alias("points"),
        avg(speed).alias("mean_speed"),
        F.max(speed).alias("max_speed"),
        avg(finite_or_null("prediction")).alias("mean_prediction"),
        max_by("latitude", valid_location_time).alias("last_latitude"),
        max_by("longitude", valid_location_time).alias("last_longitude"),
    )


def resample_speed(
    points: DataFrame, step_seconds: int = 10, max_gap_seconds: int = 60
) -> DataFrame:
    """Resample each vehicle's speed to a regular time grid, interpolating linearly across short gaps only.

    Each point generates the grid times after the previous point, up to and including its own time.
    """
    step_micros = step_seconds * 1_000_000
    speeds = _keep_grid_boundary_points(
        points.filter(is_finite("speed_kmh")), step_micros
    )
    lagged = with_previous(
        speeds, "vehicle", "point_time", ["speed_kmh"], max_gap_seconds
    )

    time = col("point_time")
    previous = col("previous")
    lower_bound = coalesce(unix_micros(previous["point_time"]), unix_micros(time) - 1)
    grid_start = lower_bound - pmod(lower_bound, lit(step_micros)) + step_micros
    grid = when(
        grid_start <= unix_micros(time),
        sequence(grid_start, unix_micros(time), lit(step_micros)),
    )
    exploded = lagged.withColumn("grid", explode(grid)).withColumn(
        "grid_time", timestamp_micros("grid")
    )

    is_interpolated = col("grid_time") < time
    fraction = micros_between("previous.point_time", "grid_time") / micros_between(
        "previous.point_time", time
    )
    interpolated_speed = (
        previous["speed_kmh"] + (col("speed_kmh") - previous["speed_kmh"]) * fraction
    )
    return exploded.select(
        "vehicle",
        "grid_time",
        when(is_interpolated, interpolated_speed)
        .otherwise(col("speed_kmh"))
        .alias("speed_kmh"),
        is_interpolated.alias("interpolated"),
    )


def _keep_grid_boundary_points(points: DataFrame, step_micros: int) -> DataFrame:
    """Keep each vehicle's first and last point per grid interval, since only those are adjacent to a grid time.

    At most two points per interval remain at any reporting rate, and most others are dropped before the shuffle.
    """
    micros = unix_micros("point_time")
    endpoints = [
        expr(
            f"struct({agg_func}(point_time) AS point_time, {agg_func}_by(speed_kmh, point_time) AS speed_kmh)"
        )
        for agg_func in ("min", "max")
    ]
    intervals = points.groupBy("vehicle", micros + pmod(-micros, lit(step_micros)))
    return intervals.agg(array_distinct(array(*endpoints)).alias("ends")).select(
        "vehicle", inline("ends")
    )
