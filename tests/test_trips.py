"""Tests for trip flows and harsh driving metrics, using small inputs that can be verified by hand."""

import pytest

from roadpace import schemas
from roadpace.operators import trips
from roadpace.operators.readings import parse_located_readings
from tests import samples
from tests.samples import make_reading

METRES_PER_DEGREE = 111_194.93


def make_located_readings(spark, *rows):
    return parse_located_readings(
        samples.make_df(spark, samples.history(rows), schemas.HISTORY)
    )


def test_flow_links_origin_and_destination_of_multi_hour_trip(spark):
    northbound_trip = [
        make_reading(300 * n, latitude=43.605 + 0.001 * n, longitude=-100.305)
        for n in range(31)
    ]
    equator_waypoints = ((0, -0.005), (60, 0.005), (90, -0.005))
    round_trip = [
        make_reading(second, id="8", latitude=lat, longitude=0.005)
        for second, lat in equator_waypoints
    ]
    flows = trips.compute_trip_flows(
        make_located_readings(
            spark, *northbound_trip, *round_trip, make_reading(id="parked")
        )
    ).collect()
    assert sorted(row[:6] for row in flows) == [
        (-1, 0, -1, 0, 1, 1),
        (4360, -10031, 4363, -10031, 1, 1),
    ]
    assert sorted(row.mean_seconds for row in flows) == [90, 9_000]


def test_consecutive_harsh_readings_count_as_one_event_and_gps_jumps_add_no_distance(
    spark,
):
    accelerations = (-2, -3, "n/a", -2.5, 0, 2, 1.99)
    rows = [
        make_reading(10 * n, acceleration=a, latitude=43.6 + 0.001 * n)
        for n, a in enumerate(accelerations)
    ]
    (summary,) = trips.summarise_harsh_driving(
        make_located_readings(spark, *rows, make_reading(70, latitude=50))
    ).collect()
    assert (summary.readings, summary.harsh_brakes, summary.harsh_starts) == (8, 2, 1)
    assert summary.km == pytest.approx(0.006 * METRES_PER_DEGREE / 1_000)
    assert summary.per_100_km == pytest.approx(300 / summary.km)
