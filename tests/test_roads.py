"""Tests for map matching and travel times against brute-force results on a synthetic road network."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from roadpace import schemas, workspace
from roadpace.operators import roads, routes
from roadpace.operators.readings import parse_located_readings
from tests import samples
from tests.samples import make_reading


def make_road_segment(segment_id, junctions, speed_limit, *vertices):
    geometry = [
        vertex and dict(zip(("latitude", "longitude"), vertex)) for vertex in vertices
    ]
    return dict(
        zip(
            schemas.ROAD_SEGMENTS.names, (segment_id, *junctions, speed_limit, geometry)
        )
    )


def distance_to_segment_metres(position, segment):
    scale = math.cos(math.radians(position[0]))
    points = [
        complex(
            (vertex["longitude"] - position[1]) * scale,
            vertex["latitude"] - position[0],
        )
        for vertex in segment["geometry"]
    ]
    return 111_195 * min(
        abs(a + (b - a) * (min(1, max(0, (-a / (b - a)).real)) if a != b else 0))
        for a, b in itertools.pairwise(points)
    )


def test_segment_speeds_match_brute_force(spark):
    rng = random.Random(1)

    def jitter(position, degrees):
        return tuple(
            round(coord + rng.uniform(-degrees, degrees), 6) for coord in position
        )

    centres = [(43.6, -100.3), (-0.001, 0.001), (89.9, 170)]
    valid_segments = [
        make_road_segment(
            n,
            (0, 0),
            rng.choice([30, 50, 0, -1, None]),
            *(jitter(centres[n % 3], 0.004) for _ in range(3)),
        )
        for n in range(30)
    ]
    valid_segments += [
        make_road_segment(40, (0, 0), 90, (43.3, -100.9), (43.9, -99.7)),
        make_road_segment(41, (0, 0), 10, (43.9, -99.7), (43.3, -100.9)),
    ]
    valid_segments += [
        make_road_segment(
            42, (0, 0), 50, (43.601, -100.31), (43.601, -100.31), (43.601, -100.29)
        )
    ]
    invalid_segments = [
        make_road_segment(-1, (0, 0), 50),
        make_road_segment(-2, (0, 0), 50, centres[0]),
        *(
            make_road_segment(-3 - n, (0, 0), 50, centres[0], bad_vertex)
            for n, bad_vertex in enumerate([None, (0, 0), (math.nan, 1), (999, 1)])
        ),
    ]
    readings = [
        (jitter(centres[n % 3], 0.005), n % 2, rng.choice([-1, 30, 60]))
        for n in range(1500)
    ]

    speeds_by_segment_hour = defaultdict(list)
    for position, hour, kmh in readings * 2:
        distances = {
            segment["segment_id"]: distance_to_segment_metres(position, segment)
            for segment in valid_segments
        }
        limit = min(30, min(distances.values()) + 0.001)
        speeds_by_segment_hour[
            min(
                (
                    segment_id
                    for segment_id, metres in distances.items()
                    if metres <= limit
                ),
                default=None,
            ),
            12 + hour,
        ].append(kmh)

    history = samples.history(
        make_reading(
            3_600 * hour, latitude=position[0], longitude=position[1], speed_kmh=kmh
        )
        for position, hour, kmh in readings * 2
    )
    segments_df = samples.make_df(
        spark, valid_segments + invalid_segments, schemas.ROAD_SEGMENTS
    )
    actual = roads.compute_segment_speeds(
        parse_located_readings(samples.make_df(spark, history, schemas.HISTORY)),
        segments_df,
    ).collect()
    speed_limits = {
        segment["segment_id"]: segment["speed_limit_kmh"]
        for segment in valid_segments
        if (segment["speed_limit_kmh"] or 0) > 0
    }
    assert sorted((row[:2] for row in actual), key=str) == sorted(
        speeds_by_segment_hour, key=str
    )
    for row in actual:
        speeds, limit = speeds_by_segment_hour[row[:2]], speed_limits.get(
            row.segment_id
        )
        mean = sum(speeds) / len(speeds)
        assert row[2:] == pytest.approx(
            (
                len(speeds),
                mean,
                limit,
                limit and mean / limit,
                limit and sum(kmh > limit for kmh in speeds) / len(speeds),
            )
        )


@pytest.mark.parametrize(
    "region_degrees", [1.0, 0.015], ids=["one region", "several regions"]
)
def test_travel_times_use_hourly_speeds(spark, region_degrees):
    vertices = [(10 + i / 100, 20) for i in range(5)]
    segments = [
        make_road_segment(1, (0, 1), 60, vertices[0], vertices[1]),
        make_road_segment(2, (2, 1), 0, vertices[2], vertices[1]),
        make_road_segment(3, (0, 2), 60, vertices[0], vertices[3], vertices[2]),
        make_road_segment(4, (3, 2), 120, vertices[3], vertices[2]),
        make_road_segment(5, (3, None), 50, vertices[3], vertices[4]),
        make_road_segment(6, (8, 9), 50, vertices[3], vertices[4]),
    ]
    speeds_df = workspace.create_local_df(
        spark,
        [(1, 8, -1.0), (None, 8, 9.0)],
        "segment_id long, hour_of_day int, mean_speed double",
    )
    actual = routes.compute_travel_times(
        samples.make_df(spark, segments, schemas.ROAD_SEGMENTS),
        speeds_df,
        9.9,
        20,
        region_degrees,
    ).collect()

    step_seconds = math.radians(0.01) * 6_371_000 * 3.6 / 60
    expected_steps = {
        hour: (0, 6, 4, 4.5) if hour == 8 else (0, 1, 3, 3.5) for hour in range(24)
    }
    assert len(actual) == 24 * 4
    assert [row.seconds for row in actual] == pytest.approx(
        [step_seconds * expected_steps[row.hour_of_day][row.junction] for row in actual]
    )


def test_dense_grid_cell_is_split_into_bounded_regions(spark, monkeypatch):
    """The network is a chain of 1,200 segments ending at a hub junction with 1,300 spokes."""
    vertices = [(10 + i / 10_000, 20) for i in range(1202)]
    chain = [
        make_road_segment(i, (i, i + 1), 60, vertices[i], vertices[i + 1])
        for i in range(1200)
    ]
    spokes = [
        make_road_segment(i, (1200, i + 1), 60, vertices[1200], vertices[1201])
        for i in range(1200, 2500)
    ]
    original_dijkstra = routes._dijkstra

    def bounded_dijkstra(seeds, segments):
        if len(segments) > 2000:
            raise ValueError(f"one task holds {len(segments)} segments")
        return original_dijkstra(seeds, segments)

    monkeypatch.setattr(routes, "_dijkstra", bounded_dijkstra)
    speeds_df = workspace.create_local_df(
        spark, [], "segment_id long, hour_of_day int, mean_speed double"
    )
    actual = routes.compute_travel_times(
        samples.make_df(spark, chain + spokes, schemas.ROAD_SEGMENTS),
        speeds_df,
        9.9,
        20,
    ).collect()

    step_seconds = math.radians(0.0001) * 6_371_000 * 3.6 / 60
    assert len(actual) == 24 * 2501
    assert [row.seconds for row in actual] == pytest.approx(
        [step_seconds * min(row.junction, 1201) for row in actual]
    )


def test_closing_busiest_segments_delays_or_disconnects_downstream_junctions(spark):
    vertices = [(10 + i / 100, 20) for i in range(4)]
    segments = [
        make_road_segment(1, (0, 1), 60, vertices[0], vertices[1]),
        make_road_segment(2, (0, 2), 60, vertices[0], vertices[2]),
        make_road_segment(3, (2, 1), 60, vertices[2], vertices[1]),
        make_road_segment(4, (2, 3), 60, vertices[2], vertices[3]),
    ]
    speeds_df = workspace.create_local_df(
        spark,
        [
            (1, 8, 60.0, 4),
            (1, 9, 60.0, 4),
            (4, 8, 60.0, 6),
            (2, 8, 60.0, 5),
            (None, 8, 9.0, 99),
        ],
        "segment_id long, hour_of_day int, mean_speed double, readings long",
    )
    segments_df = samples.make_df(spark, segments, schemas.ROAD_SEGMENTS)
    actual = routes.compute_closure_delays(
        segments_df, speeds_df, roads.find_busiest_segments(speeds_df, 2), 9.9, 20
    ).collect()

    step_seconds = math.radians(0.01) * 6_371_000 * 3.6 / 60
    expected_delays = {0: 0, 1: 2 * step_seconds, 2: 0, 3: None}
    assert len(actual) == 24 * 4
    assert [row.delay_seconds for row in actual] == pytest.approx(
        [expected_delays[row.junction] for row in actual], abs=1e-6
    )
    assert {row.junction for row in actual if row.cut_off} == {3}


def test_empty_network_returns_no_travel_times(spark):
    speeds_df = workspace.create_local_df(
        spark, [], "segment_id long, hour_of_day int, mean_speed double"
    )
    assert routes.compute_travel_times(
        samples.make_df(spark, [], schemas.ROAD_SEGMENTS), speeds_df, 1, 1
    ).isEmpty()
