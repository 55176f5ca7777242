"""Tests for route matching against a whole-trip reference implementation on a synthetic road network."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import unix_seconds
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from roadpace import schemas
from roadpace.operators.readings import parse_located_readings
from roadpace.operators.route_match import match_routes
from tests import samples
from tests.test_roads import make_road_segment


def great_circle(a: tuple, b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = np.radians([a, b])
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


class ReferenceMatcher:
    """Map matcher that uses Floyd-Warshall for junction distances and runs Viterbi over each whole trip."""

    def __init__(self, segments: list[dict]) -> None:
        self.vertices = {
            row["segment_id"]: [tuple(vertex.values()) for vertex in row["geometry"]]
            for row in segments
        }
        self.ends = {
            row["segment_id"]: (row["from_junction"], row["to_junction"])
            for row in segments
        }
        self.lengths = {
            segment_id: sum(map(great_circle, vertices, vertices[1:]))
            for segment_id, vertices in self.vertices.items()
        }
        junctions = {
            junction for endpoints in self.ends.values() for junction in endpoints
        }
        self.ways = {
            (a, b): (0 if a == b else math.inf, [])
            for a in junctions
            for b in junctions
        }
        for segment_id, (a, b) in self.ends.items():
            self.ways[a, b] = self.ways[b, a] = min(
                self.ways[a, b], (self.lengths[segment_id], [segment_id])
            )
        for via, a, b in itertools.product(junctions, repeat=3):
            first = self.ways[a, via]
            second = self.ways[via, b]
            self.ways[a, b] = min(
                self.ways[a, b], (first[0] + second[0], first[1] + second[1])
            )

    def candidates(self, position: tuple) -> list[tuple]:
        """Return the ID, distance and offset along the segment, in metres, for each nearby segment."""
        matches = []
        scale = math.cos(math.radians(position[0]))
        for segment_id, vertices in self.vertices.items():
            projections, offset = [], 0.0
            for edge in itertools.pairwise(vertices):
                a, b = (
                    complex((vertex[1] - position[1]) * scale, vertex[0] - position[0])
                    for vertex in edge
                )
                fraction = min(1, max(0, (-a / (b - a)).real)) if a != b else 0
                projections.append(
                    (
                        111_195 * abs(a + (b - a) * fraction),
                        offset + fraction * great_circle(*edge),
                    )
                )
                offset += great_circle(*edge)
            matches += [(segment_id, *min(projections))] * (min(projections)[0] <= 30)
        return matches

    def drive(self, start: tuple, end: tuple) -> tuple[float, list[int]]:
        exits, entrances = (
            zip(self.ends[segment_id], (offset, self.lengths[segment_id] - offset))
            for segment_id, _, offset in (start, end)
        )
        paths = [
            (exit_metres + self.ways[a, b][0] + entry_metres, self.ways[a, b][1])
            for (a, exit_metres), (b, entry_metres) in itertools.product(
                exits, entrances
            )
        ]
        return min(paths + [(abs(start[2] - end[2]), [])] * (start[0] == end[0]))

    def legs(self, trip: list[tuple]) -> list[tuple]:
        """Return the start second, end second, reading count, cost and route of each leg."""
        legs, states = [], {}
        for second, position in trip:
            next_states = {}
            for (start, (cost, route)), end in itertools.product(
                states.items(), self.candidates(position)
            ):
                metres, path = self.drive(start, end)
                prev_second, prev_position = legs[-1][0][-1]
                if metres <= min(2000, 100 + 70 * (second - prev_second)):
                    total_cost = (
                        cost
                        + end[1] ** 2 / 50
                        + abs(metres - great_circle(prev_position, position)) / 5
                    )
                    next_states[end] = min(
                        next_states.get(end, (math.inf,)),
                        (total_cost, [*route, *path, end[0]]),
                    )
            if not next_states and self.candidates(position):
                next_states = {
                    end: (end[1] ** 2 / 50, [end[0]])
                    for end in self.candidates(position)
                }
                legs.append(([], None))
            if next_states:
                states, legs[-1] = next_states, (
                    [*legs[-1][0], (second, position)],
                    min(next_states.values()),
                )
        return [
            (
                readings[0][0],
                readings[-1][0],
                len(readings),
                cost,
                [segment_id for segment_id, _ in itertools.groupby(route)],
            )
            for readings, (cost, route) in legs
        ]


def match_and_collect(
    spark, trips: list[tuple[str, list]], segments: list[dict], **options
) -> list[tuple]:
    history = samples.history(
        samples.make_reading(
            second, id=vehicle_id, latitude=position[0], longitude=position[1]
        )
        for vehicle_id, trip in trips
        for second, position in trip
    )
    located_df = parse_located_readings(
        samples.make_df(spark, history, schemas.HISTORY)
    )
    legs_df = match_routes(
        located_df, samples.make_df(spark, segments, schemas.ROAD_SEGMENTS), **options
    )
    noon = int(samples.NOON.timestamp())
    seconds_since_noon = {
        name: unix_seconds(name) - noon
        for name in ("start_time", "leg_start", "leg_end")
    }
    return sorted(map(tuple, legs_df.withColumns(seconds_since_noon).collect()))


def test_legs_and_costs_match_reference_implementation(spark):
    rng = random.Random(4)

    def jitter(position: tuple, degrees: float) -> tuple:
        return tuple(
            round(coord + rng.uniform(-degrees, degrees), 7) for coord in position
        )

    junctions = [
        jitter((43.6 + 0.0007 * (n // 4), -100.3 + 0.0009 * (n % 4)), 0.0001)
        for n in range(16)
    ]
    streets = rng.sample(
        [(n, n + 1) for n in range(16) if n % 4 < 3] + [(n, n + 4) for n in range(12)],
        14,
    )
    valid_segments = [
        make_road_segment(
            n, (a, b), 50, junctions[a], jitter(junctions[a], 0.0002), junctions[b]
        )
        for n, (a, b) in enumerate(streets)
    ]
    distant_vertices = (44.9, -100.3), (44.9, -100.301)
    valid_segments += [
        make_road_segment(
            20,
            (90, 91),
            30,
            jitter(junctions[0], 0.0001),
            jitter(junctions[15], 0.0001),
        ),
        make_road_segment(
            21,
            (5, 5),
            30,
            junctions[5],
            junctions[5],
            jitter(junctions[6], 0.0003),
            jitter(junctions[9], 0.0003),
            junctions[5],
        ),
        make_road_segment(22, (streets[0][0], 92), 30, *distant_vertices),
    ]
    trips = []
    for trip_index in range(12):
        second, position, trip = 10_000 * trip_index, rng.choice(junctions), []
        for _ in range(rng.choice([1, 25, 40])):
            second += rng.choice([1, 1, 2, 5, 9, 300])
            position = jitter(
                rng.choice(
                    [position] * 4 + [rng.choice([*junctions, *distant_vertices])]
                ),
                0.0003,
            )
            trip.append((second, position))
        trips.append((str(trip_index % 3), trip))

    matcher = ReferenceMatcher(valid_segments)
    expected = sorted(
        (vehicle_id, trip[0][0], *leg)
        for vehicle_id, trip in trips
        for leg in matcher.legs(trip)
    )
    invalid_segments = [
        make_road_segment(30, (0, None), 50, junctions[0], junctions[15]),
        make_road_segment(31, (0, 15), 50, junctions[0]),
    ]
    actual = match_and_collect(
        spark, trips, valid_segments + invalid_segments, block_seconds=10
    )
    assert len(expected) > 2 * len(trips)
    assert [row[:6] for row in actual] == [pytest.approx(row[:6]) for row in expected]
    # Candidates on a junction tie on cost, so the lowest-cost route is not always unique.
    routes = [list(map(int, row[6].split(","))) for row in actual]
    assert np.mean([route == row[6] for route, row in zip(routes, expected)]) > 0.7
    for a, b in (pair for route in routes for pair in itertools.pairwise(route)):
        assert a != b and set(matcher.ends[a]) & set(matcher.ends[b])


def test_route_prefers_street_over_nearer_service_road_and_fills_gap(spark):
    vertices = [(10 + i / 1_000, 20) for i in range(5)]
    street = [
        make_road_segment(i, (i, i + 1), 50, vertices[i], vertices[i + 1])
        for i in range(4)
    ]
    service_road = make_road_segment(9, (8, 9), 10, (10, 20.0001), (10.001, 20.0001))
    trip = [
        (-5, (11, 20)),
        (0, (10.0002, 20.00009)),
        (5, (10.0007, 20.00009)),
        (30, (10.0035, 20)),
    ]
    ((*leg, _, route),) = match_and_collect(
        spark, [("7", trip)], [*street, service_road]
    )
    assert (leg, route) == (["7", -5, 0, 30, 3], "0,1,2,3")


def test_empty_network_returns_no_legs(spark):
    assert match_and_collect(spark, [("7", [(0, (10, 20))])], []) == []


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_matches_trips_across_arrow_batches_without_per_trip_udf_calls(
    own_session, monkeypatch, batch_rows
):
    own_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    monkeypatch.delattr(PandasGroupedOpsMixin, "applyInArrow")
    vertices = [(10 + i / 1_000, 20) for i in range(5)]
    street = [
        make_road_segment(i, (i, i + 1), 50, vertices[i], vertices[i + 1])
        for i in range(4)
    ]
    trip = [
        (0, (10.0002, 20)),
        (5, (10.0009, 20)),
        (12, (10.0015, 20)),
        (30, (10.0035, 20)),
    ]
    actual = match_and_collect(
        own_session, [(f"{n:03d}", trip) for n in range(100)], street, block_seconds=10
    )
    assert [(*row[:5], row[6]) for row in actual] == [
        (f"{n:03d}", 0, 0, 30, 4, "0,1,2,3") for n in range(100)
    ]
