"""Tests for raw text parsing, the congestion label, timestamp formats and the train/test split."""

import re
from datetime import UTC, datetime
from itertools import product

from pyspark.sql.functions import col, lit, unix_millis

from roadpace import schemas, workspace
from roadpace.functions import times
from roadpace.functions.geo import great_circle_metres, has_valid_location
from roadpace.functions.values import parse_number
from roadpace.operators import readings
from roadpace.plans import preparation
from tests import samples
from tests.samples import make_reading


def parse_and_collect(spark, rows, *columns):
    parsed_df = readings.parse_readings(
        samples.make_df(spark, samples.history(rows), schemas.HISTORY)
    )
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in parsed_df.orderBy("row_id").select(*columns).collect()
    ]


def test_only_finite_decimals_parse_as_numbers(spark):
    texts = [
        *samples.EDGE_CASE_NUMBERS,
        *samples.BAD_NUMBERS,
        "\t5",
        "1" * 5_000 + "x",
        "1e-999",
    ]
    actual = parse_and_collect(
        spark,
        [make_reading(speed_kmh=text, pos=text) for text in texts],
        "speed_kmh",
        "pos",
    )
    expected = [
        12.5,
        3.0,
        10.0,
        0.5,
        5.0,
        0.0,
        *[None] * (len(samples.BAD_NUMBERS) + 2),
        0.0,
    ]
    assert actual == list(zip(expected, expected, strict=True))


def test_parse_number_matches_decimal_grammar_for_all_short_strings(spark):
    decimal_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product("-+.1e d", repeat=length)
    ]
    df = workspace.create_local_df(spark, [(text,) for text in texts], "text string")
    actual = dict(df.select("text", parse_number("text")).collect())
    assert actual == {
        text: float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    }


def test_timestamp_parsing_requires_exact_format_and_valid_date(spark):
    valid = {
        "2024-01-01T01:02:03.456-07:00": datetime(2024, 1, 1, 8, 2, 3, 456_000, UTC),
        "2024-02-29T01:02:03.4Z": datetime(2024, 2, 29, 1, 2, 3, 400_000, UTC),
        "2025-03-09T02:30:00.00+00:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    invalid = [
        *samples.BAD_TIMES,
        "2025-01-01T10:00:60.0Z",
        "2025-01-01T10:00:00.0+05:60",
    ]
    actual = parse_and_collect(
        spark,
        [make_reading(timestamp=text) for text in [*valid, *invalid]],
        unix_millis("event_time"),
    )
    assert actual == [round(dt.timestamp() * 1_000) for dt in valid.values()] + [
        None
    ] * len(invalid)


def test_dates_hours_and_labels_are_utc_regardless_of_session_time_zone(spark):
    """The second timestamp falls in the spring daylight saving gap of the session time zone."""
    texts = [
        "1969-12-31T23:59:59.999Z",
        "2025-03-09T02:30:00.0Z",
        "2024-12-31T18:00:00.0-06:00",
    ]
    time_col = col("event_time")
    columns = (
        times.utc_date(time_col).cast("string"),
        times.utc_hour(time_col),
        times.format_utc_timestamp(time_col),
        times.format_second_label(time_col),
    )
    assert parse_and_collect(
        spark, [make_reading(timestamp=text) for text in texts], *columns
    ) == [
        ("1969-12-31", 23, "1969-12-31 23:59:59", "12-31-1969 23:59:59"),
        ("2025-03-09", 2, "2025-03-09 02:30:00", "03-09-2025 02:30:00"),
        ("2025-01-01", 0, "2025-01-01 00:00:00", "01-01-2025 00:00:00"),
    ]


def test_congestion_flag_compares_speed_numerically(spark):
    speeds = ["14.999", "15", "1e0", "9", "100", "n/a"]
    assert parse_and_collect(
        spark, [make_reading(speed_kmh=s) for s in speeds], readings.congestion_flag()
    ) == [1, 0, 1, 1, 0, 0]


def test_completeness_scorability_and_location_checks_are_distinct(spark):
    rows = [
        make_reading(),
        make_reading(odometer="junk"),
        make_reading(odometer=""),
        make_reading(speed_kmh="junk"),
        make_reading(type=""),
        make_reading(latitude=0, longitude=0),
        make_reading(latitude=-90, longitude=180),
        make_reading(latitude=90.001),
    ]
    assert parse_and_collect(
        spark,
        rows,
        readings.is_complete(),
        readings.is_scorable(),
        has_valid_location(),
    ) == [
        (True, True, True),
        (True, True, True),
        (False, True, True),
        (False, True, True),
        (False, False, True),
        (True, True, False),
        (True, True, True),
        (True, True, False),
    ]


def test_split_depends_only_on_row_id(spark):
    keys_df = spark.range(-500, 4_500).withColumnRenamed("id", "row_id")
    for input_df in (keys_df, keys_df.filter("row_id % 3 = 0").repartition(7)):
        rows = readings.with_split(input_df).collect()
        assert all(row.bucket == samples.bucket(row.row_id) for row in rows)
        assert all((row.split == "train") == (row.bucket < 80) for row in rows)
        assert 0.76 < sum(row.split == "train" for row in rows) / len(rows) < 0.84


def test_great_circle_distance_handles_antimeridian_antipodes_and_nulls(spark):
    def distance_metres(*degrees):
        return great_circle_metres(*[lit(value).cast("double") for value in degrees])

    row = (
        spark.range(1)
        .select(
            distance_metres(0, 179.5, 0, -179.5),
            distance_metres(10, 20, -10, -160),
            distance_metres(None, 0, 0, 0),
        )
        .first()
    )
    assert (round(row[0]), round(row[1]), row[2]) == (111_195, 20_015_087, None)


def test_preview_returns_five_source_rows_unchanged(spark, odd_dir, odd_tables):
    preview = [
        row.asDict() for row in preparation.preview_rows(spark, odd_dir).collect()
    ]
    assert len({row["row_id"] for row in preview}) == 5
    assert all(row in odd_tables["observations"] for row in preview)
