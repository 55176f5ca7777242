"""Match readings to road segments and compute per-segment speed statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    cos,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    hypot,
    inline,
    least,
    lit,
    posexplode,
    radians,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from roadpace import workspace
from roadpace.functions.geo import great_circle_metres
from roadpace.functions.times import utc_hour

METRES_PER_DEGREE = 111_195
MAX_MATCH_METRES = 30

# Segments within this tolerance of the minimum distance are tied; the lowest id breaks the tie.
_TIE_TOLERANCE_METRES = 0.001

# Row height of the spatial index grid. Cells are approximately square at any latitude.
_GRID_DEGREES = 0.002

_POSITION_COLUMNS = ["latitude", "longitude"]


def filter_valid_segments(segments: DataFrame) -> DataFrame:
    """Keep segments with two or more vertices, all with valid coordinates. Set non-positive speed limits to null."""
    is_valid_vertex = "abs(at.latitude) <= 90 AND abs(at.longitude) <= 180 AND (at.latitude != 0 OR at.longitude != 0)"
    valid_df = segments.filter(
        f"size(geometry) >= 2 AND forall(geometry, at -> {is_valid_vertex})"
    )
    return valid_df.withColumn(
        "speed_limit_kmh", when(col("speed_limit_kmh") > 0, col("speed_limit_kmh"))
    )


def segment_edges() -> Column:
    """Return a segment's edges as an array of consecutive vertex pairs, `a` and `b`."""
    return expr(
        "transform(slice(geometry, 2, size(geometry)), (b, at) -> struct(geometry[at] AS a, b AS b))"
    )


def build_road_network(segments: DataFrame) -> DataFrame:
    """Return the valid segments that have a junction at both ends, with their `length` in metres."""
    length = aggregate(
        segment_edges(), lit(0.0), lambda acc, edge: acc + _length(edge["a"], edge["b"])
    )
    return (
        filter_valid_segments(segments)
        .dropna(subset=["from_junction", "to_junction"])
        .withColumn("length", length)
    )


def find_nearest_points(positions: DataFrame, network: DataFrame) -> DataFrame:
    """For each distinct position near the network, collect the nearest point of each nearby segment in `points`.

    `network` is the output of `build_road_network`. Ties within a segment go to the earliest edge. Each point has
    its `segment_id`, its distance in `metres`, the segment's two `junctions`, and the distances to them in `to_ends`.
    """
    junctions = array("from_junction", "to_junction").alias("junctions")
    numbered_edges = network.select(
        "segment_id",
        "length",
        junctions,
        posexplode(segment_edges()).alias("at", "piece"),
    )
    edge_length = _length(col("a"), col("b"))
    preceding_window = (
        Window.partitionBy("segment_id")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    edges = numbered_edges.select("*", "piece.*").withColumn(
        "before", zeroifnull(F.sum(edge_length).over(preceding_window))
    )

    offset = col("before") + col("along") * edge_length
    point = struct(
        "segment_id",
        "metres",
        "junctions",
        array(offset, col("length") - offset).alias("to_ends"),
    )
    sortable_point = struct(
        "segment_id", F.round("metres", 6), "at", point.alias("point")
    )
    sorted_points = sort_array(collect_list(sortable_point)).alias("found")
    candidates = (
        _join_nearby_edges(positions, edges)
        .groupBy(*_POSITION_COLUMNS)
        .agg(sorted_points)
    )
    nearest = F.filter(
        "found",
        lambda x, i: ~x["segment_id"].eqNullSafe(get("found", i - 1)["segment_id"]),
    )
    return candidates.select(*_POSITION_COLUMNS, nearest["point"].alias("points"))


def match_positions(positions: DataFrame, segments: DataFrame) -> DataFrame:
    """Match distinct positions to the nearest valid segment's `segment_id` and `speed_limit_kmh`, dropping unmatched ones."""
    edges = filter_valid_segments(segments).select(
        "segment_id", "speed_limit_kmh", inline(segment_edges())
    )
    candidate_list = collect_list(
        struct("segment_id", "speed_limit_kmh", "metres")
    ).alias("found")
    candidates = (
        _join_nearby_edges(positions, edges)
        .groupBy(*_POSITION_COLUMNS)
        .agg(candidate_list, F.min("metres").alias("least"))
    )
    nearest = array_min(
        F.filter("found", lambda x: x["metres"] <= col("least") + _TIE_TOLERANCE_METRES)
    )
    return candidates.select(*_POSITION_COLUMNS, nearest.alias("nearest")).select(
        *_POSITION_COLUMNS, "nearest.segment_id", "nearest.speed_limit_kmh"
    )


def compute_segment_speeds(
    located_readings: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the reading count, mean speed and speed limit metrics for each segment and hour of day.

    Unmatched readings are grouped under a null `segment_id`. Readings with the same position, hour and speed
    are pre-aggregated before matching.
    """
    reading_counts = workspace.spool(
        located_readings.groupBy(
            *_POSITION_COLUMNS, utc_hour("event_time").alias("hour_of_day"), "speed_kmh"
        ).count()
    )
    matches = workspace.spool(
        match_positions(reading_counts.select(*_POSITION_COLUMNS).distinct(), segments)
    )
    speed_limit = col("speed_limit_kmh")
    n = col("count")
    hourly_stats = (
        reading_counts.join(matches, _POSITION_COLUMNS, "left")
        .groupBy("segment_id", "hour_of_day", speed_limit)
        .agg(
            F.sum(n).alias("readings"),
            (F.sum(n * col("speed_kmh")) / F.sum(n)).alias("mean_speed"),
            (F.sum(n * (col("speed_kmh") > speed_limit).cast("int")) / F.sum(n)).alias(
                "speeding_share"
            ),
        )
    )
    speed_ratio = (col("mean_speed") / speed_limit).alias("speed_ratio")
    return hourly_stats.select(
        "segment_id",
        "hour_of_day",
        "readings",
        "mean_speed",
        speed_limit,
        speed_ratio,
        "speeding_share",
    )


def find_busiest_segments(speeds: DataFrame, count: int) -> DataFrame:
    """Return the top `count` segments from `compute_segment_speeds` by total readings, breaking ties by lowest id."""
    totals = (
        speeds.dropna(subset=["segment_id"])
        .groupBy("segment_id")
        .agg(F.sum("readings").alias("readings"))
    )
    return totals.orderBy(desc("readings"), "segment_id").limit(count)


def _join_nearby_edges(positions: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each position to every edge within `MAX_MATCH_METRES`.

    Adds the distance in `metres` and the projected point's fraction `along` the edge. Each edge is indexed in
    every grid cell within the match radius, so a position only needs to join on its own cell.
    """
    grid_row = floor(col("latitude") / _GRID_DEGREES)
    indexed_positions = positions.withColumns(
        {
            "grid_y": grid_row,
            "grid_x": floor(
                col("longitude") * _min_longitude_scale(grid_row) / _GRID_DEGREES
            ),
        }
    )
    candidates = indexed_positions.join(
        _index_edges_by_cell(edges), ["grid_y", "grid_x"]
    ).withColumns(_project_onto_edge())
    return candidates.filter(col("metres") <= MAX_MATCH_METRES)


def _length(a: Column, b: Column) -> Column:
    return great_circle_metres(
        *[vertex[axis] for vertex in (a, b) for axis in _POSITION_COLUMNS]
    )


def _min_longitude_scale(grid_row: Column) -> Column:
    """Return the minimum length of a degree of longitude within the grid row, relative to a degree of latitude."""
    return greatest(
        cos(radians(greatest(F.abs(grid_row), F.abs(grid_row + 1)) * _GRID_DEGREES)),
        lit(0.0),
    )


def _index_edges_by_cell(edges: DataFrame) -> DataFrame:
    """Explode each edge into the grid cells within the match radius, first by grid row and then by cell in each row."""
    a = col("a")
    b = col("b")
    grid_row = col("grid_y")
    buffer_degrees = 1.001 * MAX_MATCH_METRES / METRES_PER_DEGREE

    def explode_cell_range(start: Column, end: Column) -> Column:
        return explode(
            sequence(
                floor((least(start, end) - buffer_degrees) / _GRID_DEGREES),
                floor((greatest(start, end) + buffer_degrees) / _GRID_DEGREES),
            )
        )

    def interpolate_x(latitude: Column, default_fraction: float) -> Column:
        fraction = coalesce(
            try_divide(latitude - a["latitude"], b["latitude"] - a["latitude"]),
            lit(default_fraction),
        )
        return (
            a["longitude"]
            + _clamp_fraction(fraction) * (b["longitude"] - a["longitude"])
        ) * _min_longitude_scale(grid_row)

    edges_by_row = edges.withColumn(
        "grid_y", explode_cell_range(a["latitude"], b["latitude"])
    )
    return edges_by_row.withColumn(
        "grid_x",
        explode_cell_range(
            interpolate_x(grid_row * _GRID_DEGREES - buffer_degrees, 0.0),
            interpolate_x((grid_row + 1) * _GRID_DEGREES + buffer_degrees, 1.0),
        ),
    )


def _project_onto_edge() -> dict[str, Column]:
    """Project the position onto the edge, using an equirectangular approximation at the position's latitude."""
    longitude_scale = cos(radians("latitude"))
    ax, bx = (
        (col(vertex)["longitude"] - col("longitude")) * longitude_scale
        for vertex in "ab"
    )
    ay, by = (col(vertex)["latitude"] - col("latitude") for vertex in "ab")
    dx, dy = bx - ax, by - ay
    fraction = _clamp_fraction(
        coalesce(try_divide(-(ax * dx + ay * dy), dx * dx + dy * dy), lit(0.0))
    )
    return {
        "along": fraction,
        "metres": METRES_PER_DEGREE * hypot(ax + fraction * dx, ay + fraction * dy),
    }


def _clamp_fraction(fraction: Column) -> Column:
    return greatest(lit(0.0), least(fraction, lit(1.0)))
