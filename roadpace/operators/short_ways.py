"""Precompute a table of distance-bounded shortest paths from given junctions (Yang and Gidófalvi, 2018).

Each task searches from the junctions in one grid cell, using the roads of that cell and its neighbours. Roads
connect by junction id regardless of location, so a search may reach a junction whose roads the task has not loaded.
It is then retried with the cells around that junction added. The grid affects only performance, never the result.
"""

import heapq
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, explode, floor, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpace import workspace

_GRID_CELLS_PER_ROW = 2**31
_PATHS_SCHEMA = "task long, source long, junction long, metres double, path array<long>"


def find_bounded_shortest_paths(
    network: DataFrame,
    sources: DataFrame,
    limit_metres: float,
    cell_degrees: float = 0.03,
) -> DataFrame:
    """Find the shortest paths within `limit_metres` from each distinct `junction` in `sources`.

    `network` is the output of `build_road_network`. Each row has the `source`, a reachable `junction`, its distance
    in `metres` and the `path` of segment ids leading to it. The source itself is included at distance 0.
    """

    def directed_edge(
        junction_col: str, neighbour_col: str, vertex_index: int
    ) -> Column:
        y, x = (
            floor(element_at("geometry", vertex_index)[axis] / cell_degrees)
            for axis in ("latitude", "longitude")
        )
        cell_id = (y * _GRID_CELLS_PER_ROW + x).alias("square")
        return struct(
            col(junction_col).alias("junction"),
            col(neighbour_col).alias("neighbour"),
            cell_id,
        )

    def with_neighbouring_cells(cells: DataFrame) -> DataFrame:
        neighbourhood = [
            col("square") + y * _GRID_CELLS_PER_ROW + x
            for y in (-1, 0, 1)
            for x in (-1, 0, 1)
        ]
        return cells.select("task", explode(array(*neighbourhood)).alias("square"))

    both_directions = array(
        directed_edge("from_junction", "to_junction", 1),
        directed_edge("to_junction", "from_junction", -1),
    )
    directed_edges = network.select("segment_id", "length", inline(both_directions))
    junction_cells = workspace.spool(
        directed_edges.groupBy("junction").agg(F.min("square").alias("square"))
    )
    roads = directed_edges.drop("square").join(junction_cells, "junction")
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PATHS_SCHEMA))

    def search(task_sources: pa.Table, task_roads: pa.Table) -> pa.Table:
        results = _run_dijkstra(
            task_sources["source"].to_pylist(), task_roads, limit_metres
        )
        task_id = task_sources["task"][0].as_py()
        return pa.Table.from_struct_array(
            pa.array([(task_id, *row) for row in results], pa.struct(arrow_schema))
        )

    pending_sources = workspace.spool(
        junction_cells.join(sources, "junction", "left_semi").toDF("source", "task")
    )
    loaded_cells = with_neighbouring_cells(
        pending_sources.withColumn("square", col("task"))
    ).distinct()
    completed_paths = []
    while True:
        loaded_cells = workspace.spool(loaded_cells)
        tasks = pending_sources.groupBy("task").cogroup(
            roads.join(loaded_cells, "square").groupBy("task")
        )
        paths = workspace.spool(tasks.applyInArrow(search, _PATHS_SCHEMA))
        completed_paths.append(paths.where(col("metres").isNotNull()).drop("task"))
        unresolved = paths.where(col("metres").isNull())
        if unresolved.isEmpty():
            return reduce(DataFrame.union, completed_paths)
        pending_sources = unresolved.select("source", "task").distinct()
        additional_cells = with_neighbouring_cells(
            unresolved.join(junction_cells, "junction")
        )
        loaded_cells = (
            loaded_cells.join(pending_sources, "task", "left_semi")
            .union(additional_cells)
            .distinct()
        )


def _run_dijkstra(
    sources: list[int], roads: pa.Table, limit_metres: float
) -> list[tuple]:
    """Run Dijkstra from each source.

    A search that reaches junctions with no loaded roads returns only those junctions, with a null distance and path.
    """
    adjacency, results = defaultdict(list), []
    columns = (
        roads[name].to_pylist()
        for name in ("junction", "neighbour", "segment_id", "length")
    )
    for junction, *edge in zip(*columns):
        adjacency[junction].append(edge)
    for source in sources:
        queue, settled = [(0.0, source, ())], {}
        while queue:
            metres, junction, path = heapq.heappop(queue)
            if junction not in settled:
                settled[junction] = (source, junction, metres, path)
                for neighbour, segment_id, length in adjacency.get(junction, ()):
                    if neighbour not in settled and metres + length <= limit_metres:
                        heapq.heappush(
                            queue, (metres + length, neighbour, (*path, segment_id))
                        )
        unresolved = [
            (source, junction, None, None)
            for junction in settled
            if junction not in adjacency
        ]
        results += unresolved or settled.values()
    return results
