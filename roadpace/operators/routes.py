"""Compute shortest travel times over a road network for each hour of the day.

Relaxing one segment per iteration would take as many Spark jobs as the longest route has segments. Instead,
the network is partitioned into regions of bounded size, and each task runs Dijkstra on one region for all hours.
Iterations track times only for boundary junctions ("gates"), which are shared between regions, and search only
regions where one has improved. The iteration count is therefore the number of regions a route crosses.
Interior junctions are computed once, in a final pass.
"""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from roadpace import workspace
from roadpace.functions.geo import great_circle_metres
from roadpace.operators.ordering import with_range_blocks, with_rank, with_running_sum
from roadpace.operators.roads import build_road_network

DEFAULT_KMH = 30.0
MIN_KMH = 5.0

_HOURS_PER_DAY = 24

# A layer is one set of edge weights (travel times) for the network: an hour of the day, with or without closures.
_REACHED_ARROW_TYPE = pa.struct(
    {
        "layer": pa.int32(),
        "junction": pa.int64(),
        "seconds": pa.float64(),
        "is_gate": pa.bool_(),
    }
)
_SEARCH_RESULT_SCHEMA = (
    "layer int, junction long, seconds double, is_gate boolean, found_in long"
)


def compute_travel_times(
    segments: DataFrame,
    speeds: DataFrame,
    latitude: float,
    longitude: float,
    region_degrees: float = 1.0,
    region_segments: int = 2000,
) -> DataFrame:
    """Compute the minimum `seconds` to every reachable `junction` per `hour_of_day`, treating roads as undirected.

    Routes start at the `from_junction` of the segment whose first vertex is nearest to the given coordinates.
    A segment's speed is its `mean_speed` in `speeds` for that hour, falling back to its speed limit and then to
    `DEFAULT_KMH`, with a floor of `MIN_KMH`. An empty network returns no rows.

    Each region lies within one grid cell of size `region_degrees` and has at most `region_segments` segments.
    Neither setting affects the result: smaller regions use less memory but need more iterations.
    """
    roads, start = _build_timed_network(
        segments, speeds, latitude, longitude, region_degrees, region_segments
    )
    return _compute_shortest_times(roads, start, _HOURS_PER_DAY).withColumnRenamed(
        "layer", "hour_of_day"
    )


def compute_closure_delays(
    segments: DataFrame,
    speeds: DataFrame,
    closed: DataFrame,
    latitude: float,
    longitude: float,
) -> DataFrame:
    """Compute the hourly delay from closing the `segment_id`s in `closed`, for each junction in `compute_travel_times`.

    Returns the baseline `seconds`, the `detour_seconds` over the remaining roads and their difference,
    `delay_seconds`. The last two are null where the junction is `cut_off`. Open roads keep their measured speeds.
    """
    roads, start = _build_timed_network(segments, speeds, latitude, longitude)
    closure_weights = closed.select(
        "segment_id", array_repeat(lit(math.inf), _HOURS_PER_DAY).alias("barred")
    ).distinct()
    layered_roads = roads.join(closure_weights, "segment_id", "left").withColumn(
        "seconds", concat("seconds", coalesce("barred", "seconds"))
    )
    layer, seconds = col("layer"), col("seconds")
    times = (
        _compute_shortest_times(layered_roads, start, 2 * _HOURS_PER_DAY)
        .groupBy((layer % _HOURS_PER_DAY).alias("hour_of_day"), "junction")
        .agg(
            F.min(when(layer < _HOURS_PER_DAY, seconds)).alias("seconds"),
            F.min(when(layer >= _HOURS_PER_DAY, seconds)).alias("detour_seconds"),
        )
    )
    return times.withColumns(
        {
            "delay_seconds": col("detour_seconds") - seconds,
            "cut_off": col("detour_seconds").isNull(),
        }
    )


def _build_timed_network(
    segments: DataFrame,
    speeds: DataFrame,
    latitude: float,
    longitude: float,
    region_degrees: float = 1.0,
    region_segments: int = 2000,
) -> tuple[DataFrame, int | None]:
    """Return the network's segments with their `region` and hourly travel `seconds`, and the start junction."""
    first_vertex = {
        axis: col("geometry")[0][axis] for axis in ("latitude", "longitude")
    }
    grid_cell = xxhash64(
        *[floor(degrees / region_degrees) for degrees in first_vertex.values()]
    )
    network = workspace.spool(
        build_road_network(segments)
        .withColumns({**first_vertex, "square": grid_cell})
        .drop("geometry")
    )
    origin_distance = great_circle_metres(
        lit(latitude), lit(longitude), *map(col, first_vertex)
    )
    nearest_segment = network.orderBy(origin_distance, "segment_id").first()

    measured_speeds = (
        speeds.dropna(subset=["segment_id"])
        .groupBy("segment_id")
        .agg(
            map_from_entries(collect_list(struct("hour_of_day", "mean_speed"))).alias(
                "measured"
            )
        )
    )
    fallback_kmh = coalesce("speed_limit_kmh", lit(DEFAULT_KMH))
    hourly_kmh = transform(
        sequence(lit(0), lit(_HOURS_PER_DAY - 1)),
        lambda hour: coalesce(try_element_at("measured", hour), fallback_kmh),
    )
    hourly_seconds = transform(
        hourly_kmh, lambda speed: 3.6 * col("length") / greatest(speed, lit(MIN_KMH))
    )
    roads = (
        _with_regions(network, region_segments)
        .join(measured_speeds, "segment_id", "left")
        .withColumn("seconds", hourly_seconds)
    )
    return roads, nearest_segment and nearest_segment["from_junction"]


def _compute_shortest_times(
    timed_network: DataFrame, start: int | None, num_layers: int
) -> DataFrame:
    """Compute the minimum `seconds` to every reachable `junction` in each `layer`.

    `times` has one row per boundary junction, adjacent region and layer. A row is `fresh` until its region has
    been searched from that junction. The start junction is treated as a boundary junction.
    """
    roads = workspace.spool(
        timed_network.select("region", "from_junction", "to_junction", "seconds")
    )
    is_start = col("junction") == lit(start)
    seconds = col("seconds")
    boundary_junctions = workspace.spool(
        roads.select(
            "region", explode(array("from_junction", "to_junction")).alias("junction")
        )
        .groupBy("junction")
        .agg(collect_set("region").alias("regions"))
        .filter((size("regions") > 1) | is_start)
        .select("junction", explode("regions").alias("region"))
    )

    def search_active_regions(times: DataFrame) -> DataFrame:
        active_regions = times.filter("fresh").select("region").distinct()
        grouped_times, grouped_roads = (
            df.join(active_regions, "region", "left_semi").groupBy("region")
            for df in (times, roads)
        )
        return grouped_times.cogroup(grouped_roads).applyInArrow(
            _dijkstra, _SEARCH_RESULT_SCHEMA
        )

    initial_times = boundary_junctions.withColumns(
        {"seconds": when(is_start, 0.0).otherwise(math.inf), "fresh": is_start}
    )
    times = workspace.spool(
        initial_times.withColumn(
            "layer", explode(sequence(lit(0), lit(num_layers - 1)))
        )
    )
    while not times.filter("fresh").isEmpty():
        improved_times = (
            search_active_regions(times)
            .filter("is_gate")
            .join(boundary_junctions, "junction")
        )
        updates = improved_times.withColumn(
            "fresh", col("region") != col("found_in")
        ).select(*times.columns)
        grouped_candidates = (
            times.withColumn("fresh", lit(False))
            .union(updates)
            .groupBy("junction", "region", "layer")
        )
        min_times = grouped_candidates.agg(
            F.min(struct("seconds", "fresh")).alias("least")
        )
        times = workspace.spool(min_times.select("*", "least.*").drop("least"))

    final_times = times.withColumn("fresh", seconds < math.inf)
    boundary_times = (
        final_times.filter("fresh")
        .groupBy("layer", "junction")
        .agg(F.min(seconds).alias("seconds"))
    )
    return boundary_times.union(
        search_active_regions(final_times)
        .filter(~col("is_gate"))
        .select(*boundary_times.columns)
    )


def _with_regions(segments: DataFrame, max_segments: int) -> DataFrame:
    """Partition each grid cell into latitude strips, then by longitude into regions of at most `max_segments` segments.

    Splits are based on rank, so the limit holds even when many segments start at the same point.
    """
    latitude_order = ["latitude", "segment_id"]
    ranked_by_latitude = with_running_sum(
        with_range_blocks(segments, ["square", *latitude_order]),
        ["square"],
        latitude_order,
        lit(1),
    )
    strip_size = max_segments * ceil(sqrt(col("total") / max_segments))
    strips = ranked_by_latitude.select(
        *segments.columns, floor(col("before") / strip_size).alias("strip")
    )
    ranked_by_longitude = with_rank(
        strips, ["square", "strip"], ["longitude", "segment_id"], "place"
    )
    return ranked_by_longitude.select(
        *segments.columns,
        xxhash64("square", "strip", floor(col("place") / max_segments)).alias("region"),
    )


def _dijkstra(gates: pa.Table, roads: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra in each layer from one region's `fresh` boundary junctions.

    The search stops at boundary junctions whose times it does not improve.
    """
    adjacency = defaultdict(list)
    boundary_times = defaultdict(dict)
    queues = defaultdict(list)
    for a, b, seconds in zip(
        *(
            roads[name].to_pylist()
            for name in ("from_junction", "to_junction", "seconds")
        )
    ):
        adjacency[a].append((b, seconds))
        adjacency[b].append((a, seconds))
    for layer, junction, seconds, is_fresh in zip(
        *(gates[name].to_pylist() for name in ("layer", "junction", "seconds", "fresh"))
    ):
        boundary_times[layer][junction] = seconds
        if is_fresh:
            heapq.heappush(queues[layer], (seconds, junction))

    results = []
    for layer, queue in queues.items():
        initial_times, best_times = boundary_times[layer], dict(boundary_times[layer])
        while queue:
            seconds, junction = heapq.heappop(queue)
            for neighbour, edge_seconds in (
                adjacency[junction] if seconds == best_times[junction] else ()
            ):
                if (arrival := seconds + edge_seconds[layer]) < best_times.get(
                    neighbour, math.inf
                ):
                    best_times[neighbour] = arrival
                    heapq.heappush(queue, (arrival, neighbour))
        results += [
            (layer, node, seconds, node in initial_times)
            for node, seconds in best_times.items()
            if seconds != initial_times.get(node)
        ]
    result_table = pa.Table.from_struct_array(pa.array(results, _REACHED_ARROW_TYPE))
    return result_table.append_column(
        "found_in", pa.repeat(gates["region"][0], len(results))
    )
