"""Per-vehicle trajectory analysis: legs, trips, congestion episodes and harsh driving."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    when,
)

from roadpace.functions.geo import MAX_METRES_PER_SECOND, great_circle_metres
from roadpace.functions.times import micros_between, millis_between, utc_date
from roadpace.operators.readings import is_congested, get_latest_per_instant
from roadpace.operators.timeline import aggregate_runs, with_previous
from roadpace.schemas import CONGESTED_BELOW_KMH


def find_congestion_episodes(
    readings_df: DataFrame, max_gap_seconds: int = 60
) -> DataFrame:
    """Return one row per run of consecutive congested readings for each vehicle."""
    lagged_df = with_previous(
        get_latest_per_instant(readings_df, ["speed_kmh"]),
        "id",
        "event_time",
        ["speed_kmh"],
        max_gap_seconds,
    )
    episodes_df = aggregate_runs(
        lagged_df.filter(is_congested()),
        "id",
        "event_time",
        continues=col("previous.speed_kmh") < CONGESTED_BELOW_KMH,
        sums={"readings": lit(1), "speed_sum": col("speed_kmh")},
    )
    return episodes_df.select("id", "start_time", "end_time", "readings", _mean_speed())


def legs(
    located_df: DataFrame, columns: Sequence[str] = (), max_gap_seconds: int = 300
) -> DataFrame:
    """Deduplicate readings by vehicle and timestamp, and measure the leg from each `previous` reading.

    `leg_metres` and `leg_ms` hold the distance and duration, and `jumped` flags an implausible speed.
    All are null for the first reading of a trip, which has no predecessor within `max_gap_seconds`.
    """
    value_cols = ["latitude", "longitude", *columns]
    lagged_df = with_previous(
        get_latest_per_instant(located_df, value_cols),
        "id",
        "event_time",
        ["row_id", *value_cols],
        max_gap_seconds,
    )
    endpoint_cols = map(
        col, ("previous.latitude", "previous.longitude", "latitude", "longitude")
    )
    legs_df = lagged_df.withColumns(
        {
            "leg_metres": great_circle_metres(*endpoint_cols),
            "leg_ms": millis_between("previous.event_time", "event_time"),
        }
    )
    return legs_df.withColumn(
        "jumped", col("leg_metres") > MAX_METRES_PER_SECOND * col("leg_ms") / 1_000
    )


def sessionize_trips(located_df: DataFrame) -> DataFrame:
    """Split each vehicle's readings into trips at inactivity gaps, with distance and time in congestion."""
    congested_ms = when(
        col("previous.speed_kmh") < CONGESTED_BELOW_KMH, col("leg_ms")
    ).otherwise(0)
    trips_df = _aggregate_trips(
        legs(located_df, ["speed_kmh"]),
        {"speed_sum": col("speed_kmh"), "congested_ms": congested_ms},
    )
    return trips_df.select(
        "id",
        "start_time",
        "end_time",
        "readings",
        _mean_speed(),
        "metres",
        "congested_ms",
    )


def compute_trip_flows(located_df: DataFrame) -> DataFrame:
    """Build an origin-destination matrix between grid cells for trips with more than one reading.

    Endpoints are computed without a join: the origin is the cell of the only reading with no
    predecessor, and the destination is the origin plus the sum of all cell deltas.
    """
    endpoint_exprs = {}
    for axis, coordinate_col in (("y", "latitude"), ("x", "longitude")):
        cell = floor(col(coordinate_col) * 100)
        previous_cell = floor(col(f"previous.{coordinate_col}") * 100)
        endpoint_exprs[f"from_{axis}"] = when(previous_cell.isNull(), cell)
        endpoint_exprs[f"to_{axis}"] = cell - coalesce(previous_cell, lit(0))
    trips_df = _aggregate_trips(legs(located_df), endpoint_exprs).filter("readings > 1")
    return trips_df.groupBy(
        *[col(name).cast("int") for name in ("from_y", "from_x", "to_y", "to_x")]
    ).agg(
        count("*").alias("trips"),
        count_distinct("id").alias("vehicles"),
        avg("metres").alias("mean_metres"),
        avg(micros_between("start_time", "end_time") / 1e6).alias("mean_seconds"),
    )


def summarise_harsh_driving(located_df: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Count harsh braking and acceleration events per vehicle and day, with their rate per 100 km.

    A reading is harsh at a magnitude of `threshold` m/s^2 or more, and consecutive harsh readings
    count as one event. Position jumps are excluded from the distance.
    """

    def count_harsh_events(sign: int) -> Column:
        is_harsh, was_harsh = (
            sign * col(name) >= threshold
            for name in ("acceleration", "previous.acceleration")
        )
        return count_if(is_harsh & ~coalesce(was_harsh, lit(False)))

    by_vehicle_day = legs(located_df, ["acceleration"]).groupBy(
        "id", utc_date("event_time").alias("day")
    )
    daily_totals_df = by_vehicle_day.agg(
        count("*").alias("readings"),
        F.sum(when(~col("jumped"), col("leg_metres") / 1_000).otherwise(0)).alias("km"),
        count_harsh_events(-1).alias("harsh_brakes"),
        count_harsh_events(1).alias("harsh_starts"),
    )
    return daily_totals_df.withColumn(
        "per_100_km", expr("try_divide(100 * (harsh_brakes + harsh_starts), km)")
    )


def _aggregate_trips(legs_df: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
    trip_sums = {"readings": lit(1), "metres": coalesce("leg_metres", lit(0.0)), **sums}
    return aggregate_runs(
        legs_df, "id", "event_time", col("previous").isNotNull(), trip_sums
    )


def _mean_speed() -> Column:
    return (col("speed_sum") / col("readings")).alias("mean_speed")
