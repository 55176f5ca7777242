"""Map-match each trip to its most likely connected road segments with a hidden Markov model (Newson and Krumm, 2009).

A reading's candidates are the nearest points on nearby segments. Spark joins compute the cost of every transition
between candidates of consecutive readings, and Viterbi selects the minimum-cost path. A vehicle may report
continuously, so no task receives a whole trip. Instead, trips are split into time blocks, each solved once per pair
of entry and exit candidates. A second Viterbi pass over those paths, a few rows per block, selects one per block.
Most blocks are small, so each task processes many at a time from its sorted rows, in columnar batches.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise, takewhile
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpace import workspace
from roadpace.functions.geo import MAX_METRES_PER_SECOND, great_circle_metres
from roadpace.functions.times import period_index
from roadpace.operators.ordering import with_running_max
from roadpace.operators.roads import find_nearest_points, build_road_network
from roadpace.operators.short_ways import find_bounded_shortest_paths
from roadpace.operators.trips import legs

MAX_DRIVE_METRES = 2_000

# Extra driving distance allowed beyond what the elapsed time permits, to account for GPS error.
_SLACK_METRES = 100

# Cost scales: the squared distance to a candidate (emission) and the difference between driving and
# great-circle distance (transition) that each add a cost of 1.
_OFF_ROAD_SQUARE_METRES = 50
_DETOUR_METRES = 5

_POSITION_COLUMNS = ["latitude", "longitude"]
_TRIP_KEYS = ["id", "trip"]
_BLOCK_KEYS = [*_TRIP_KEYS, "block"]
_BLOCK_PATHS_SCHEMA = (
    "id string, trip long, block long, course long, source long, target long, unbroken long, cost double, "
    "last_start long, pieces array<struct<start: long, end: long, readings: long, cost: double, route: array<long>>>"
)
_SELECTED_PATHS_SCHEMA = (
    "id string, trip long, block long, course long, open_start long"
)


class _Transitions(NamedTuple):
    """Columnar transitions, each spanning one stage from the candidate on segment `source` to the one on `target`.

    `unbroken` is the number of the stage's readings that continue the leg arriving at `source`.
    """

    stage: list[int]
    source: list[int | None]
    target: list[int]
    unbroken: list[int]
    cost: list[float]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        return cls(*(_to_pylist(batch[name]) for name in cls._fields))

    def total_cost(self, indices: Sequence[int]) -> float:
        return sum(map(self.cost.__getitem__, indices))


def match_routes(
    located_readings: DataFrame, segments: DataFrame, block_seconds: int = 900
) -> DataFrame:
    """Return one row per trip leg: `id`, the trip's `start_time`, `leg_start`, `leg_end`, `readings`, `cost`, `route`.

    Readings with no road within the match radius are skipped. A transition follows the shortest undirected path
    between two candidates and must be feasible in the elapsed time. A leg continues while feasible transitions
    connect some sequence of one candidate per reading. `cost` is the minimum cost of such a sequence, and `route`
    lists its comma-separated segment ids. `block_seconds` bounds a task's share of a trip and does not affect costs.
    """
    network = workspace.spool(build_road_network(segments))
    transitions = _compute_transition_costs(
        workspace.spool(_with_previous_fix(located_readings, network, block_seconds)),
        network,
    )
    block_path_type, selected_path_type = (
        pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))
        for ddl in (_BLOCK_PATHS_SCHEMA, _SELECTED_PATHS_SCHEMA)
    )
    block_paths = workspace.spool(
        _partition_and_sort_by_stage(transitions, _BLOCK_KEYS).mapInArrow(
            partial(_solve_block_paths, block_path_type), _BLOCK_PATHS_SCHEMA
        )
    )
    block_transitions = block_paths.withColumn("stage", col("block")).select(
        *_TRIP_KEYS, *_Transitions._fields, "course", "last_start"
    )
    selected_paths = _partition_and_sort_by_stage(
        block_transitions, _TRIP_KEYS
    ).mapInArrow(
        partial(_select_block_paths, selected_path_type), _SELECTED_PATHS_SCHEMA
    )
    partial_legs = block_paths.join(selected_paths, [*_BLOCK_KEYS, "course"]).select(
        "id", "trip", "open_start", inline("pieces")
    )

    sorted_routes = sort_array(collect_list(struct("end", "route")))["route"]
    start_times = timestamp_micros("trip"), timestamp_micros(
        coalesce("start", "open_start")
    )
    return partial_legs.groupBy(
        "id", start_times[0].alias("start_time"), start_times[1].alias("leg_start")
    ).agg(
        timestamp_micros(F.max("end")).alias("leg_end"),
        F.sum("readings").alias("readings"),
        F.sum("cost").alias("cost"),
        array_join(flatten(sorted_routes).cast("array<string>"), ",").alias("route"),
    )


def _with_previous_fix(
    located_readings: DataFrame, network: DataFrame, block_seconds: int
) -> DataFrame:
    """Pair each `fix` (a reading with its candidates) with the one `before` it in its `trip`. Times are in microseconds."""
    time_micros = unix_micros("event_time")
    readings = workspace.spool(
        legs(located_readings).select(
            "id",
            time_micros.alias("time"),
            *_POSITION_COLUMNS,
            when(col("previous").isNull(), time_micros).alias("departure"),
            period_index("event_time", block_seconds).alias("block"),
        )
    )
    candidates = workspace.spool(
        find_nearest_points(readings.select(*_POSITION_COLUMNS).distinct(), network)
    )
    fix = when(
        col("points").isNotNull(), struct("time", *_POSITION_COLUMNS, "points")
    ).alias("fix")
    fixes = workspace.spool(
        readings.join(candidates, _POSITION_COLUMNS, "left").select(
            *readings.columns, fix
        )
    )
    forward_filled = with_running_max(
        fixes, ["id"], "time", {"trip": "departure", "before": "fix"}
    )
    trip_start = coalesce("departure", "trip")
    previous_fix = when(col("before.time") >= trip_start, col("before")).alias("before")
    return forward_filled.where(col("fix").isNotNull()).select(
        "id", trip_start.alias("trip"), "block", "fix", previous_fix
    )


def _compute_transition_costs(fixes: DataFrame, network: DataFrame) -> DataFrame:
    """Compute the cost of each transition between candidates of consecutive fixes, with the segments between as `path`.

    Infeasible transitions start a new leg, as do transitions into a trip's first fix.
    """
    start, end, fix, previous_fix = map(col, ("start", "end", "fix", "before"))
    max_feasible_metres = (
        _SLACK_METRES
        + MAX_METRES_PER_SECOND * (fix["time"] - previous_fix["time"]) / 1e6
    )
    candidate_pairs = (
        fixes.select(
            *_BLOCK_KEYS,
            fix["time"].alias("stage"),
            least(lit(MAX_DRIVE_METRES), max_feasible_metres).alias("longest"),
            great_circle_metres(
                *[
                    reading[axis]
                    for reading in (previous_fix, fix)
                    for axis in _POSITION_COLUMNS
                ]
            ).alias("straight"),
            previous_fix["points"].alias("starts"),
            explode("fix.points").alias("end"),
        )
        .withColumn("start", explode_outer("starts"))
        .withColumns({"source": start["segment_id"], "target": end["segment_id"]})
    )

    def route_via_junctions(connection: Column) -> Column:
        metres = (
            start["to_ends"][connection["leaves"]]
            + connection["metres"]
            + end["to_ends"][connection["enters"]]
        )
        return when(
            connection.isNotNull(),
            struct(metres.alias("metres"), connection["path"].alias("path")),
        )

    same_segment_metres = F.abs(start["to_ends"][0] - end["to_ends"][0]).alias("metres")
    direct_route = when(
        col("source") == col("target"),
        struct(same_segment_metres, F.array().cast("array<long>").alias("path")),
    )
    # Unrolled to keep codegen: a higher-order array function would make Spark interpret the whole row.
    junction_routes = [route_via_junctions(get("ways", i)) for i in range(4)]
    routed_pairs = candidate_pairs.join(
        _find_connecting_paths(candidate_pairs, network), ["source", "target"], "left"
    ).withColumn("drive", least(direct_route, *junction_routes))
    is_feasible = col("drive.metres") <= col("longest")
    detour = when(is_feasible, F.abs(col("drive.metres") - col("straight"))).otherwise(
        0.0
    )
    return routed_pairs.select(
        *_BLOCK_KEYS,
        "stage",
        "source",
        "target",
        when(is_feasible, 1).otherwise(0).alias("unbroken"),
        (end["metres"] ** 2 / _OFF_ROAD_SQUARE_METRES + detour / _DETOUR_METRES).alias(
            "cost"
        ),
        when(is_feasible, col("drive.path")).alias("path"),
    )


def _find_connecting_paths(candidate_pairs: DataFrame, network: DataFrame) -> DataFrame:
    """Collect up to four shortest paths per segment pair in `ways`, one per exit (`leaves`) and entry (`enters`) endpoint."""
    segment_pairs = (
        candidate_pairs.dropna(subset=["source"])
        .select("source", "target", "start.junctions", "end.junctions")
        .distinct()
    )
    endpoint_pairs = workspace.spool(
        segment_pairs.toDF("from_segment", "to_segment", "exits", "entrances")
        .select("*", posexplode("exits").alias("leaves", "source"))
        .select("*", posexplode("entrances").alias("enters", "junction"))
    )
    shortest_paths = find_bounded_shortest_paths(
        network,
        endpoint_pairs.select(col("source").alias("junction")).distinct(),
        MAX_DRIVE_METRES,
    )
    grouped_paths = endpoint_pairs.join(shortest_paths, ["source", "junction"]).groupBy(
        "from_segment", "to_segment"
    )
    return workspace.spool(
        grouped_paths.agg(
            collect_list(struct("leaves", "enters", "metres", "path"))
        ).toDF("source", "target", "ways")
    )


def _partition_and_sort_by_stage(transitions: DataFrame, keys: list[str]) -> DataFrame:
    return transitions.repartition(*keys).sortWithinPartitions(
        *keys, "stage", "source", "target"
    )


def _solve_block_paths(
    layout: pa.StructType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the best path through each block for each pair of entry and exit candidates, with its partial legs."""
    for batch in _rebatch_by_group(batches, _BLOCK_KEYS):
        transitions, segment_paths, results = (
            _Transitions.of(batch),
            _to_nested_lists(batch["path"]),
            [],
        )
        for key, stages in _iter_group_stages(batch, _BLOCK_KEYS):
            entry_segments = dict.fromkeys(transitions.source[i] for i in stages[0])
            block_paths = (
                block_path
                for entry_segment in entry_segments
                for block_path in _run_viterbi(transitions, stages, entry_segment)
            )
            for path_id, block_path in enumerate(block_paths):
                partial_legs = _pieces(transitions, segment_paths, block_path)
                unbroken = sum(
                    takewhile(bool, map(transitions.unbroken.__getitem__, block_path))
                )
                endpoints = (
                    transitions.source[block_path[0]],
                    transitions.target[block_path[-1]],
                )
                results.append(
                    (
                        *key,
                        path_id,
                        *endpoints,
                        unbroken,
                        transitions.total_cost(block_path),
                        partial_legs[-1][0],
                        partial_legs,
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(results, layout))


def _select_block_paths(
    layout: pa.StructType, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the selected path for each block of each trip, with the start time of the leg open at block entry."""
    for batch in _rebatch_by_group(batches, _TRIP_KEYS):
        transitions = _Transitions.of(batch)
        path_ids = _to_pylist(batch["course"])
        last_starts = _to_pylist(batch["last_start"])
        results = []
        for key, stages in _iter_group_stages(batch, _TRIP_KEYS):
            open_start = None
            for i in min(
                _run_viterbi(transitions, stages, None), key=transitions.total_cost
            ):
                results.append((*key, transitions.stage[i], path_ids[i], open_start))
                open_start = open_start if last_starts[i] is None else last_starts[i]
        yield pa.RecordBatch.from_struct_array(pa.array(results, layout))


def _run_viterbi(
    transitions: _Transitions, stages: list[range], entry_segment: int | None
) -> list[list[int]]:
    """Return the minimum-cost path to each reachable final candidate. A leg ends only if no transition extends it."""
    _, source, target, unbroken, cost = transitions
    states = {entry_segment: (0.0, None, None)}
    for stage in stages:
        max_unbroken, next_states = 0, {}
        for i in stage:
            if unbroken[i] >= max_unbroken and (state := states.get(source[i])):
                if unbroken[i] > max_unbroken:
                    max_unbroken, next_states = unbroken[i], {}
                path_cost = state[0] + cost[i]
                best_state = next_states.get(target[i])
                if not best_state or path_cost < best_state[0]:
                    next_states[target[i]] = (path_cost, i, state)
        states = next_states
    return [_backtrack(state) for state in states.values()]


def _backtrack(state: tuple) -> list[int]:
    indices = []
    while state[2]:
        _, i, state = state
        indices.append(i)
    return indices[::-1]


def _pieces(
    transitions: _Transitions, segment_paths: list[Sequence[int]], block_path: list[int]
) -> list[tuple]:
    """Split a block's path into partial legs.

    The first may continue a leg from an earlier block, in which case it has no start time and omits its entry segment.
    """
    stage, source, target, unbroken, _ = transitions
    leg_offsets = [
        offset for offset, i in enumerate(block_path) if not (offset and unbroken[i])
    ]
    partial_legs = []
    for start, end in pairwise([*leg_offsets, len(block_path)]):
        leg = block_path[start:end]
        head = block_path[start]
        segment_ids = [source[head] if unbroken[head] else None]
        for i in leg:
            segment_ids += segment_paths[i]
            segment_ids.append(target[i])
        route = [segment_id for segment_id, _ in groupby(segment_ids)][1:]
        partial_legs.append(
            (
                None if unbroken[head] else stage[head],
                stage[leg[-1]],
                len(leg),
                transitions.total_cost(leg),
                route,
            )
        )
    return partial_legs


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no group is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        last_group_start = _find_group_starts(batch, keys)[-1]
        if (
            last_group_start
            or buffer
            and any(buffer[0][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_group_stages(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, list[range]]]:
    """Yield each group's key and the row range of each of its stages."""
    group_starts = _find_group_starts(batch, keys)
    stage_starts = _find_group_starts(batch, [*keys, "stage"])
    stage_bounds = [*stage_starts.tolist(), len(batch)]
    group_spans = pairwise(
        [*np.searchsorted(stage_starts, group_starts).tolist(), len(stage_starts)]
    )
    for key, (start, end) in zip(
        zip(*(batch[name].take(group_starts).to_pylist() for name in keys)), group_spans
    ):
        yield key, list(
            map(range, stage_bounds[start:end], stage_bounds[start + 1 : end + 1])
        )


def _find_group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the index of the first row and of every row where a key changes."""
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))


def _to_pylist(array: pa.Array) -> list:
    """Convert a numeric array to a list via NumPy, which is much faster than `to_pylist`."""
    values = array.fill_null(0).to_numpy().tolist()
    for i in pc.indices_nonzero(array.is_null()).to_numpy().tolist():
        values[i] = None
    return values


def _to_nested_lists(list_array: pa.ListArray) -> list[Sequence[int]]:
    """Convert a list array to nested Python sequences, treating null entries as empty."""
    values = _to_pylist(list_array.flatten())
    end_offsets = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy()).tolist()
    return [
        values[start:end] if start < end else ()
        for start, end in pairwise([0, *end_offsets])
    ]
