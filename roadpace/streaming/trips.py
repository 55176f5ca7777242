"""Sessionize each vehicle's readings into trips, which end after five minutes of inactivity.

A late reading can fall anywhere in a trip, so readings are kept in Spark state, keyed by vehicle and five-minute
period. No gap within a period is long enough to end a trip, so each period is one fragment of a single trip.
A micro-batch loads state only for the periods it affects and appends their new summaries, without reading any table.
Fragments are merged into trips on read. A period stores at most one reading per millisecond, even for a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpace.functions.geo import (
    EARTH_RADIUS_M,
    great_circle_metres,
    has_valid_location,
)
from roadpace.functions.times import micros_between, period_index, utc_date
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import is_scorable
from roadpace.schemas import CLOCK_TOLERANCE_SECONDS, MESSAGE_KEY
from roadpace.sources.merge_table import MergeTable
from roadpace.streaming.runner import Run

MAX_GAP_SECONDS = 300

_PERIOD_KEY = ["id", "period"]

# Layout of a reading in state. Times are epoch microseconds, and the first four fields are the sort key.
_SORT_COLUMNS = ["time", "recorded", *MESSAGE_KEY]
_MEASURE_COLUMNS = ["latitude", "longitude", "speed_kmh"]
_READING_DTYPE = np.dtype(
    [(name, "<i8") for name in _SORT_COLUMNS]
    + [(name, "<f8") for name in _MEASURE_COLUMNS]
)

_TRIP_FRAGMENT_SCHEMA = (
    "id string, period long, first_time long, first_latitude double, first_longitude double, last_time long, "
    "last_latitude double, last_longitude double, readings long, speeds long, speed_sum double, metres double"
)


def start_trips(
    messages: DataFrame, path: str, run: Run, lateness: str | None = None
) -> StreamingQuery:
    """Upsert trip fragments into the table at `path`, using the last recorded message per vehicle and event time.

    By default late readings are always accepted. Setting `lateness` (such as "2 days") adds a watermark: older
    readings are dropped, and an event-time timeout evicts each period's state once the watermark passes its end.
    """
    within_clock_tolerance = (
        micros_between("record_time", "event_time")
        <= CLOCK_TOLERANCE_SECONDS * 1_000_000
    )
    valid_df = (
        parse_message_readings(messages)
        .where(is_scorable() & has_valid_location() & within_clock_tolerance)
        .select(
            "id",
            period_index("event_time", MAX_GAP_SECONDS).alias("period"),
            unix_micros("event_time").alias("time"),
            unix_micros("record_time").alias("recorded"),
            *MESSAGE_KEY,
            *_MEASURE_COLUMNS,
        )
    )
    deduped_df = valid_df.mapInPandas(_deduplicate_batches, valid_df.schema)
    if lateness:
        clamped_event_time = timestamp_micros(greatest("time", lit(0)))
        deduped_df = deduped_df.withColumn("clock", clamped_event_time).withWatermark(
            "clock", lateness
        )

    def update_state(
        key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        readings = np.frombuffer(state.get[0] if state.exists else b"", _READING_DTYPE)
        for batch in batches:
            readings = _merge_readings(readings, batch)
        state.update((readings.tobytes(),))
        if lateness:
            period_end_ms = (int(key[1]) + 1) * MAX_GAP_SECONDS * 1_000
            state.setTimeoutTimestamp(
                max(period_end_ms, state.getCurrentWatermarkMs() + 1)
            )
        yield pd.DataFrame(
            [dict(zip(_PERIOD_KEY, key)) | _summarize_readings(readings)]
        )

    timeout = (
        GroupStateTimeout.EventTimeTimeout if lateness else GroupStateTimeout.NoTimeout
    )
    fragments = deduped_df.groupBy(*_PERIOD_KEY).applyInPandasWithState(
        update_state, _TRIP_FRAGMENT_SCHEMA, "readings binary", "update", timeout
    )
    return run.upsert_into(
        fragments.withColumn("day", utc_date(timestamp_micros("first_time"))),
        path,
        _PERIOD_KEY,
    )


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per trip. A trip `is_open` if it ends within `MAX_GAP_SECONDS` of the latest reading overall."""
    fragments = MergeTable(spark, path).read()
    max_gap_micros = MAX_GAP_SECONDS * 1_000_000
    latest_time = fragments.agg(F.max("last_time")).first()[0] or 0
    vehicle_window = Window.partitionBy("id").orderBy("period")
    prev_end_time, *prev_end_position = (
        lag(f"last_{name}").over(vehicle_window)
        for name in ("time", "latitude", "longitude")
    )
    gap_metres = great_circle_metres(
        *prev_end_position, col("first_latitude"), col("first_longitude")
    )
    return (
        fragments.withColumn(
            "way", when(col("first_time") - prev_end_time <= max_gap_micros, gap_metres)
        )
        .withColumn("trip", count_if(col("way").isNull()).over(vehicle_window))
        .groupBy("id", "trip")
        .agg(
            timestamp_micros(F.min("first_time")).alias("start_time"),
            timestamp_micros(F.max("last_time")).alias("end_time"),
            F.sum("readings").alias("readings"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
            F.sum(col("metres") + zeroifnull("way")).alias("metres"),
            *[
                max_by(name, "period").alias(name)
                for name in ("last_latitude", "last_longitude")
            ],
            (latest_time - F.max("last_time") <= max_gap_micros).alias("is_open"),
        )
        .drop("trip")
    )


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate readings within each pandas batch before the shuffle to reduce skew."""
    for batch in batches:
        yield batch.sort_values(_SORT_COLUMNS).drop_duplicates(
            ["id", "time"], keep="last"
        )


def _merge_readings(existing: np.ndarray, batch: pd.DataFrame) -> np.ndarray:
    """Merge a batch into the existing readings in event-time order, keeping the last recorded per event time."""
    incoming = np.rec.fromarrays(
        [batch[name].to_numpy() for name in _READING_DTYPE.names], _READING_DTYPE
    )
    merged = np.concatenate([existing, incoming])
    merged = merged[np.lexsort([merged[name] for name in reversed(_SORT_COLUMNS)])]
    return merged[np.append(np.diff(merged["time"]) > 0, True)]


def _summarize_readings(readings: np.ndarray) -> dict:
    lat_rad = np.radians(readings["latitude"])
    lon_rad = np.radians(readings["longitude"])
    speeds = readings["speed_kmh"]
    cos_lat_product = np.cos(lat_rad[:-1]) * np.cos(lat_rad[1:])
    haversines = (
        np.sin(np.diff(lat_rad) / 2) ** 2
        + cos_lat_product * np.sin(np.diff(lon_rad) / 2) ** 2
    )
    endpoints = {"first": readings[0], "last": readings[-1]}
    return {
        **{
            f"{prefix}_{name}": endpoints[prefix][name]
            for prefix in endpoints
            for name in ("time", "latitude", "longitude")
        },
        "readings": len(readings),
        "speeds": np.count_nonzero(~np.isnan(speeds)),
        "speed_sum": np.nansum(speeds),
        "metres": 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversines.clip(max=1))).sum(),
    }
