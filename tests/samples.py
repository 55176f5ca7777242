"""Sample data builders for the tests. All ids, readings and malformed values are synthetic."""

import csv
import hashlib
import io
import json
import math
import os
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpace import schemas
from roadpace.schemas import MEASURES, POINT_FIELDS, READING_FIELDS

TABLE_SCHEMAS = {
    "observations": schemas.HISTORY,
    "csv_lines": schemas.CSV_LINES,
    "topic_messages": schemas.MESSAGES,
    "stored_points": schemas.POINTS,
    "point_writes": schemas.POINT_WRITES,
    "repaired_bodies": schemas.REPAIRS,
}

NOON = datetime(2025, 1, 6, 12, tzinfo=UTC)

# Similar ids that must stay distinct, and ids that need quoting or escaping when serialized.
IDS = (
    "7",
    "07",
    "7 ",
    "van-7",
    "VAN-7",
    "taxi,7",
    "unit=7",
    "🚐",
    "ｚ",
    'say "hi"',
    "back\\slash",
    "tab\t7",
)
TYPES = ("1", "1", "1", "10", "9", "bus", "1.0")
BAD_NUMBERS = (
    None,
    "",
    " ",
    "n/a",
    "12,5",
    "NaN",
    "Infinity",
    "-inf",
    "1d",
    "0x1p3",
    "1e999",
    "٣",
    "5\n",
)
EDGE_CASE_NUMBERS = (" 12.5 ", "+3", "1e1", ".5", "5.", "-0.0")
BAD_TIMES = (
    None,
    "",
    "2024-02-30T10:00:00.000Z",
    "2025-01-01T24:00:00.000Z",
    "2025-01-01T10:00:00Z",
    "2025-01-01 10:00:00.000Z",
    "2025-01-01T10:00:00.000",
    "2025-01-01T10:00:00.000123Z",
    "2025-01-01t10:00:00.000z",
    "2025-01-01T10:00:00.000+0530",
    "2025-01-01T10:00:00.000Z\n",
)
SKEWED_CLOCK_TIMES = (
    "1969-12-31T23:59:59.5Z",
    "1970-01-01T00:00:00.0+05:30",
    "2036-02-07T06:28:16.00Z",
)
BAD_BODIES = (
    None,
    b"",
    b"{}",
    b"[1, 2]",
    b"null",
    b"ok",
    b'{"id": "7"',
    b'{"id": "7"} x',
    b'{"id": "\xff"}',
)

# Gaps in seconds, including values at and just past the thresholds that the jobs use.
GAP_SECONDS = (
    0.001,
    1,
    2,
    5,
    5,
    5,
    10,
    10,
    10,
    10,
    29.999,
    30,
    60,
    60.001,
    300,
    300.001,
    1800,
    1800.001,
)


def format_timestamp(time: datetime, offset_minutes: int = 0) -> str:
    local_time = time.astimezone(timezone(timedelta(minutes=offset_minutes)))
    return local_time.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def make_reading(seconds: float = 0, **overrides: object) -> dict:
    """Build a complete reading timestamped `seconds` after NOON, with `overrides` replacing the defaults."""
    defaults = {
        "timestamp": format_timestamp(NOON + timedelta(seconds=seconds)),
        "id": "7",
        "type": "1",
        "latitude": "43.6",
        "longitude": "-100.3",
        "speed_kmh": "40",
        "acceleration": "0.1",
        "distance": "5",
        "odometer": "1000",
        "pos": "2",
    }
    return defaults | {
        name: None if value is None else str(value) for name, value in overrides.items()
    }


def history(readings: Iterable[dict]) -> list[dict]:
    return [{"row_id": row_id, **reading} for row_id, reading in enumerate(readings)]


def bucket(row_id: int) -> int:
    """Return the row's hash bucket for the train/test split. Buckets below 80 are the training set."""
    return int(hashlib.md5(f"42:{row_id}".encode()).hexdigest()[:8], 16) % 100


def make_message(
    offset: int, body: dict | bytes | None, seconds: float = 0, partition: int = 0
) -> dict:
    """Build a topic message whose record timestamp is `seconds` after NOON."""
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "timestamp": NOON + timedelta(seconds=seconds),
        "value": json.dumps(body).encode() if isinstance(body, dict) else body,
    }


def format_csv_line(
    values: Sequence[str | None], quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    cells = [(value or "").replace("\n", "") for value in values]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
    return buffer.getvalue()


def make_df(spark: SparkSession, rows: Sequence[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_csv(
    path: Path,
    rows: Iterable[dict],
    header: Sequence[str] = READING_FIELDS,
    landed: int = 1_700_000_000,
) -> None:
    path.parent.mkdir(exist_ok=True)
    lines = [
        format_csv_line(header),
        *(format_csv_line([row.get(name) for name in header]) for row in rows),
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    os.utime(path, (landed, landed))


def write_dataset(folder: Path, parts: int = 1, **tables: Sequence[dict]) -> str:
    """Write each table to `folder` as `parts` Parquet files and return the path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        for part in range(parts):
            write_table(
                folder / f"{name}.parquet" / f"{part}.parquet",
                tables.get(name, [])[part::parts],
                schema,
            )
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small reading and point tables with many duplicates, malformed values and boundary values."""
    rng = random.Random(7)
    past_readings = [
        reading
        for _, reading in _generate_readings(
            rng, NOON - timedelta(days=10), days=10, trips=70
        )
    ]
    live_readings = list(_generate_readings(rng, NOON, days=3, trips=45))
    stored_points = _generate_points(rng, trips=30)
    tables = {
        "observations": history(past_readings),
        "csv_lines": _generate_csv_lines(
            rng,
            [reading for _, reading in live_readings[:200]]
            + rng.sample(past_readings, 80),
        ),
        "topic_messages": _generate_messages(rng, live_readings, past_readings),
        "stored_points": stored_points,
        "point_writes": _generate_writes(rng, stored_points),
    }
    bodies = [row["value"] for row in tables["topic_messages"]]
    repairs = [
        row | {"value": rng.choice(bodies)} for row in tables["topic_messages"][::2]
    ]
    return tables | {"repaired_bodies": repairs + repairs[:20]}


def _generate_trips(
    rng: random.Random, first_day: datetime, days: int, trips: int
) -> Iterator[tuple[str, list[datetime]]]:
    """Yield (vehicle id, timestamps) for trips starting just before a day or hour boundary. A third belong to id 0."""
    midnight = first_day.replace(hour=0)
    for trip_index in range(trips):
        time = midnight + timedelta(
            days=rng.randrange(days), hours=rng.choice((12, 13, 24)), seconds=-60
        )
        times = []
        for _ in range(rng.randint(1, 30)):
            times.append(time)
            time += timedelta(seconds=rng.choice(GAP_SECONDS))
        yield "0" if trip_index % 3 == 0 else rng.choice(IDS), times


def _generate_readings(
    rng: random.Random, first_day: datetime, days: int, trips: int
) -> Iterator[tuple[datetime, dict]]:
    for vehicle_id, times in _generate_trips(rng, first_day, days, trips):
        vehicle_type = rng.choice(TYPES)
        odometer = 1000.0
        is_congested = rng.random() < 0.4
        latitude = rng.choice((43.598, 43.609, 43.65))
        longitude = rng.choice((-100.302, -100.35))
        for time in times:
            latitude += rng.choice((0, 0.0004, 0.001))
            longitude += rng.choice((0, 0.0004, -0.0004))
            odometer += rng.choice((0, 20, 20, 20, -5))
            is_congested ^= rng.random() < 0.15
            speed = (
                rng.choice((0, 5.5, 14.999))
                if is_congested
                else 15 + 500 * (latitude - 43.598)
            )
            reading = make_reading(
                timestamp=format_timestamp(time, rng.choice((0, -360, 330))),
                id=vehicle_id,
                type=vehicle_type,
                latitude=f"{latitude:.4f}",
                longitude=f"{longitude:.4f}",
                speed_kmh=f"{speed:.3f}",
                acceleration=f"{rng.uniform(-2, 2):.2f}",
                distance=rng.randrange(900),
                odometer=odometer,
            )
            yield time, _corrupt_fields(rng, reading)
            if rng.random() < 0.08:
                overrides = rng.choice(
                    (
                        {},
                        {"speed_kmh": "15"},
                        {"type": "9"},
                        {"timestamp": format_timestamp(time, 60)},
                    )
                )
                yield time, reading | overrides


def _corrupt_fields(rng: random.Random, reading: dict) -> dict:
    if rng.random() > 0.15:
        return reading
    return reading | rng.choice(
        (
            {rng.choice(MEASURES): rng.choice(BAD_NUMBERS)},
            {rng.choice(MEASURES): rng.choice(BAD_NUMBERS)},
            {rng.choice(MEASURES[2:]): rng.choice(EDGE_CASE_NUMBERS)},
            {"timestamp": rng.choice(BAD_TIMES + SKEWED_CLOCK_TIMES)},
            {rng.choice(("id", "type")): rng.choice((None, ""))},
            rng.choice(
                (
                    {"latitude": "0", "longitude": "0.0"},
                    {"latitude": "999"},
                    {"longitude": "-180"},
                )
            ),
            rng.choice(
                ({"speed_kmh": "255"}, {"speed_kmh": "-1"}, {"pos": "DIAG " * 2_000})
            ),
        )
    )


def _generate_csv_lines(rng: random.Random, readings: Sequence[dict]) -> list[dict]:
    headers = (
        READING_FIELDS,
        READING_FIELDS[::-1],
        ("lane", *READING_FIELDS),
        READING_FIELDS[:-1],
        ("Timestamp", " id", *READING_FIELDS[2:]),
        READING_FIELDS,
    )
    lines_by_file = {
        file_index: ["", "  "][: file_index % 3] + [format_csv_line(header)]
        for file_index, header in enumerate(headers)
    }
    for reading in [*readings, *readings[:30]]:
        file_index = rng.choice((0, 0, 0, 1, 1, 2, 3, 4))
        values = [reading.get(name, "left, outer") for name in headers[file_index]]
        values = rng.choice(
            [values] * 20
            + [values[:4], [*values, "surplus"], headers[file_index], [" "]]
        )
        lines_by_file[file_index].append(
            format_csv_line(
                values, csv.QUOTE_ALL if file_index == 1 else csv.QUOTE_MINIMAL
            )
        )
    rows = [
        {"file_id": 50 + file_index, "line_no": 1 + 2 * line_index, "line": line}
        for file_index, lines in lines_by_file.items()
        for line_index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_messages(
    rng: random.Random,
    live_readings: Sequence[tuple[datetime, dict]],
    past_readings: Sequence[dict],
) -> list[dict]:
    lags = (
        0,
        0,
        0.0005,
        0.25,
        0.25,
        1,
        2,
        2,
        45,
        600,
        600.000001,
        -600,
        -600.000001,
        7_200,
    )
    timed_bodies: list[tuple[float, dict | bytes | None]] = []
    for time, reading in live_readings:
        seconds = (time - NOON).total_seconds()
        body = rng.choice(
            [reading] * 12
            + [
                {
                    name: value
                    for name, value in reading.items()
                    if name != rng.choice(READING_FIELDS)
                },
                {name.upper(): value for name, value in reading.items()},
                {"meta": {"id": "gateway", "speed_kmh": "0"}, **reading},
                reading | {"id": 7, "speed_kmh": 12.25},
                reading | {"id": "new", "type": "tram"},
            ]
        )
        timed_bodies += [
            (seconds + rng.choice(lags), body)
            for _ in range(rng.choice((1, 1, 1, 1, 2)))
        ]
    timed_bodies += [
        (rng.randrange(-9_000, 90_000), body)
        for body in [*BAD_BODIES, *rng.sample(past_readings, 60)]
    ]

    # Offsets have gaps, start far apart across partitions and only roughly follow record timestamp order.
    next_offsets = [2**20 - 60, 0, 2**40]
    rows = []
    for seconds, body in sorted(
        timed_bodies, key=lambda item: item[0] + rng.choice((0, 0, 0, 500))
    ):
        partition = rng.choice((0, 0, 1, 2))
        rows.append(make_message(next_offsets[partition], body, seconds, partition))
        next_offsets[partition] += rng.choice((1, 1, 1, 1, 2, 9))
    return rows


def _generate_points(rng: random.Random, trips: int) -> list[dict]:
    points = {}
    for vehicle_id, times in _generate_trips(
        rng, NOON - timedelta(days=3), days=2, trips=trips
    ):
        for time in times:
            time += timedelta(microseconds=rng.choice((0, 0, 0, 0, 1, -1)))
            values = {name: rng.uniform(-1e3, 1e9) for name in POINT_FIELDS} | {
                "type": rng.choice((1.0, 2.0, -0.0, 0.0)),
                "latitude": rng.choice((43.6, 43.61, 0.0, 999.0, -0.004)),
                "longitude": rng.choice((-100.3, 0.0)),
                "speed_kmh": rng.choice((0.0, 14.999, 15.0, 255.0, rng.uniform(0, 80))),
                "prediction": rng.choice(
                    (-0.1, 0.0, 5.0, 15.0, 60.0, 61.0, rng.uniform(-10, 70))
                ),
            }
            for name in rng.sample(POINT_FIELDS, rng.choice((0, 0, 1, 3))):
                values[name] = rng.choice((None, math.nan, math.inf, -math.inf))
            points[vehicle_id, time] = {
                "vehicle": vehicle_id,
                "point_time": time,
                **values,
            }
    before_epoch = datetime(1969, 12, 31, 23, 59, 45, 500, tzinfo=UTC)
    near_epoch_points = [
        points[key]
        | {"vehicle": "early", "point_time": before_epoch + n * timedelta(seconds=11)}
        for n, key in enumerate(list(points)[:4])
    ]
    return [*points.values(), *near_epoch_points]


def _generate_writes(rng: random.Random, stored_points: Sequence[dict]) -> list[dict]:
    targets = rng.sample(stored_points, 40) + stored_points[-2:]
    rows = []
    for write_id in range(2**32 - 100, 2**32 + 100):
        target = rng.choice(targets)
        key = {
            "vehicle": target["vehicle"],
            "point_time": target["point_time"],
        } | rng.choice(
            [{}] * 6
            + [{"point_time": NOON + timedelta(seconds=write_id % 9)}] * 3
            + [
                {"vehicle": rng.choice((None, "", "line\nfeed", "next line"))},
                {"point_time": None},
            ]
        )
        finite_fields = rng.sample(POINT_FIELDS, rng.choice((0, 1, 4, 11)))
        values = {
            name: rng.choice(
                (1e21, 5e-324, 0.1 + 0.2, 1e7, 42.0)
                if name in finite_fields
                else (None, math.nan, math.inf)
            )
            for name in POINT_FIELDS
        }
        rows += [{"write_id": write_id, **key, **values}] * rng.choice((1, 1, 1, 2))
    return rng.sample(rows, len(rows))


def make_skewed_history(count: int) -> list[dict]:
    """Build `count` history rows for two vehicle types, heavily skewed across twelve cells and four hours."""
    rng, readings = random.Random(11), []
    for _ in range(count):
        vehicle_id, cell, hour = (
            int(cardinality * rng.random() ** 3) for cardinality in (40, 12, 4)
        )
        typical_speed = 10 + 5 * (vehicle_id % 3) + 7 * ((cell + hour) % 4)
        readings.append(
            make_reading(
                3_600 * hour,
                id=str(vehicle_id),
                type=str(vehicle_id % 2),
                latitude=43.601 + cell / 100,
                speed_kmh=rng.randrange(2 * typical_speed),
            )
        )
    return history(readings)
