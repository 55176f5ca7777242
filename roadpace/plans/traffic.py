"""Traffic analytics computed from the historical readings."""

from pyspark.sql import DataFrame, SparkSession

from roadpace import workspace
from roadpace.jobs import vehicle_counts
from roadpace.models.clusters import cluster_positions
from roadpace.operators import roads, routes, traffic, trips
from roadpace.operators.jams import find_jams
from roadpace.operators.readings import (
    parse_complete_readings,
    is_congested,
    parse_located_readings,
)
from roadpace.operators.route_match import match_routes
from roadpace.plans.dataset import observations, road_segments

# Latitude and longitude of the origin for travel time calculations.
TOWN_CENTRE = (43.62, -100.41)
NUM_CLOSED_SEGMENTS = 10


def congestion_by_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and congestion by grid cell and hour of day."""
    return traffic.build_congestion_map(
        parse_located_readings(observations(spark, data_dir))
    )


def congestion_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten grid cells with the most congested vehicles for each day."""
    return traffic.find_hotspots(parse_located_readings(observations(spark, data_dir)))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's congestion episodes, with their start time and duration."""
    return trips.find_congestion_episodes(
        parse_complete_readings(observations(spark, data_dir))
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings into trips, with their length, speed and time spent in congestion."""
    return trips.sessionize_trips(parse_located_readings(observations(spark, data_dir)))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, distance and duration by origin and destination cell."""
    return trips.compute_trip_flows(
        parse_located_readings(observations(spark, data_dir))
    )


def harsh_driving_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vehicle's harsh braking and acceleration events per day, and per 100 km driven."""
    return trips.summarise_harsh_driving(
        parse_located_readings(observations(spark, data_dir))
    )


def nearby_traffic_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, compute the speed of other vehicles in the same cell over the preceding 30 minutes."""
    return traffic.compute_nearby_speed(
        parse_located_readings(observations(spark, data_dir))
    )


def traffic_jam_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic jams as connected components of congested locations adjacent in space and time."""
    return find_jams(parse_located_readings(observations(spark, data_dir)))


def slow_spot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the congested readings by position and return the eight centroids."""
    return cluster_positions(
        parse_located_readings(observations(spark, data_dir)).filter(is_congested())
    )


def speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles by vehicle type and hour of day."""
    return traffic.compute_speed_quantiles(
        parse_complete_readings(observations(spark, data_dir))
    )


def distinct_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per grid cell, daily and overall, from saved daily sketches."""
    sketches_path = workspace.new_scratch_path(spark, "vehicle-sketches")
    vehicle_counts.save_daily_summaries(
        parse_located_readings(observations(spark, data_dir)), sketches_path
    )
    return vehicle_counts.estimate_vehicles_per_period(spark, sketches_path)


def road_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the speed of the readings matched to each road segment with its speed limit, by hour of day."""
    return roads.compute_segment_speeds(
        parse_located_readings(observations(spark, data_dir)),
        road_segments(spark, data_dir),
    )


def trip_route_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each trip to its most likely sequence of road segments, split into legs where no road connects."""
    return match_routes(
        parse_located_readings(observations(spark, data_dir)),
        road_segments(spark, data_dir),
    )


def road_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the town centre to every junction, using each hour's observed speeds."""
    return routes.compute_travel_times(
        road_segments(spark, data_dir),
        road_segment_speeds(spark, data_dir),
        *TOWN_CENTRE
    )


def road_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from the town centre to every junction, by hour, when the busiest segments are closed."""
    segment_speeds = workspace.spool(road_segment_speeds(spark, data_dir))
    closed_segments = roads.find_busiest_segments(segment_speeds, NUM_CLOSED_SEGMENTS)
    return routes.compute_closure_delays(
        road_segments(spark, data_dir), segment_speeds, closed_segments, *TOWN_CENTRE
    )
