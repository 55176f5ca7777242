"""Tests for line protocol export, delivery and the point store jobs. URLs and tokens are fake."""

import gzip
import io
import math
import re
import time
import urllib.error
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, format_string, lit, unix_micros

from roadpace import schemas
from roadpace.jobs import point_store
from roadpace.operators import points
from roadpace.operators.readings import parse_readings
from roadpace.plans import points as plans
from roadpace.schemas import POINT_FIELDS
from roadpace.sources.receivers import (
    AppendingFolderReceiver,
    DeliveryError,
    DeliveryPolicy,
    FolderReceiver,
    InfluxReceiver,
    ContentRejectedError,
    RetryableError,
    deliver,
)
from tests import samples
from tests.networks import RejectingReceiver, FlakyReceiver
from tests.samples import NOON, make_reading

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NO_BACKOFF_OPTIONS = {"first_pause_seconds": 0}


def make_writes_df(spark, *rows):
    defaults = {"vehicle": "7", "point_time": NOON}
    return samples.make_df(
        spark, [defaults | row for row in rows], schemas.POINT_WRITES
    )


def read_requests(folder: Path) -> list[list[str]]:
    return [
        path.read_text(encoding="utf-8").splitlines() for path in folder.glob("*.txt")
    ]


def test_export_renders_each_valid_write_once(spark, odd_dir, odd_tables):
    expected = {}
    for write in odd_tables["point_writes"]:
        fields = {
            n: write[n]
            for n in POINT_FIELDS
            if write[n] is not None and math.isfinite(write[n])
        }
        vehicle = write["vehicle"]
        if (
            fields
            and write["point_time"]
            and vehicle
            and not re.search(r"[\\\x00-\x1f\x7f]", vehicle)
        ):
            series = "vehicles_topic,measure=vehicles_topic,vehicle=" + re.sub(
                "([, =])", r"\\\1", vehicle
            )
            expected[write["write_id"]] = (
                series,
                fields,
                (write["point_time"] - EPOCH) // timedelta(milliseconds=1),
            )

    rows = plans.point_export(spark, odd_dir).collect()
    assert sorted(row.write_id for row in rows) == sorted(expected)
    for row in rows:
        series, fields, time_ms = expected[row.write_id]
        series_key, field_set, timestamp = row.line.rsplit(" ", 2)
        assert (row.series, row.field_names, row.time_ms) == (
            series,
            ",".join(fields),
            time_ms,
        )
        assert (series_key, timestamp) == (series, str(time_ms))
        pairs = [field.split("=") for field in field_set.split(",")]
        assert [(name, float(value)) for name, value in pairs] == list(fields.items())


def test_export_writes_text_and_saves_rejects_with_reason(spark, tmp_path):
    writes_df = make_writes_df(
        spark,
        {"write_id": 1, "vehicle": "żuraw 7", "pos": 1.0},
        {"write_id": 2, "vehicle": "", "pos": 1.0},
        {"write_id": 2, "vehicle": "", "pos": 1.0},
        {"write_id": 3, "point_time": None, "pos": 1.0},
        {"write_id": 4, "pos": math.nan},
        {"write_id": 5, "vehicle": "a\\b", "pos": 1.0},
    )
    for attempt in ("first", "second"):
        point_store.export_lines(
            writes_df, str(tmp_path / attempt), str(tmp_path / "rejects"), "my topic"
        )
    lines = [line for request in read_requests(tmp_path / "second") for line in request]
    assert lines == [
        r"my\ topic,measure=my\ topic,vehicle=żuraw\ 7 pos=1.0 1736164800000"
    ]
    rejects = (
        spark.read.parquet(str(tmp_path / "rejects")).orderBy("write_id").collect()
    )
    assert [row.reason for row in rejects] == [
        "no_vehicle",
        "no_time",
        "no_field",
        "unsafe_vehicle",
    ]


def test_scored_reading_converts_to_point_without_non_numeric_fields(spark):
    raw_df = samples.make_df(
        spark,
        samples.history([make_reading(0.25, id="van-7", odometer=None)]),
        schemas.HISTORY,
    )
    scored_df = parse_readings(raw_df).withColumn("prediction", lit(-1.5))
    assert points.with_line_protocol(points.to_points(scored_df)).first().line == (
        "vehicles_topic,measure=vehicles_topic,vehicle=van-7 timestamp=1.73616480025E9,type=1.0,latitude=43.6,"
        "longitude=-100.3,speed_kmh=40.0,acceleration=0.1,distance=5.0,pos=2.0,prediction=-1.5 1736164800250"
    )


def test_write_time_defaults_to_current_time_truncated_to_seconds(spark):
    before = int(time.time())
    micros = spark.range(1).select(unix_micros(points.write_time())).first()[0]
    assert micros % 1_000_000 == 0
    assert before <= micros / 1_000_000 <= time.time()


@pytest.mark.parametrize(
    ("limits", "largest"), [({"max_lines": 7}, 7), ({"max_bytes": 50}, 5)]
)
def test_delivery_respects_request_limits_and_is_at_least_once(
    spark, tmp_path, limits, largest
):
    lines_df = spark.range(100, 200, numPartitions=2).select(
        format_string("line %04d", "id").alias("line")
    )
    receiver = FlakyReceiver(FolderReceiver(str(tmp_path)))
    stats = deliver(lines_df, receiver, DeliveryPolicy(**limits, **NO_BACKOFF_OPTIONS))

    requests = read_requests(tmp_path)
    received = [line for request in requests for line in request]
    assert set(received) == {f"line {n:04d}" for n in range(100, 200)}
    assert len(received) > stats.lines == 100
    assert stats.resent > 0
    assert max(map(len, requests)) == largest


def test_delivery_fails_when_retries_are_exhausted(spark, tmp_path):
    failing_receiver = FlakyReceiver(FolderReceiver(str(tmp_path)), period=1)
    lines_df = spark.range(1).select(lit("a").alias("line"))
    with pytest.raises(PythonException, match="failed 3 times"):
        deliver(
            lines_df, failing_receiver, DeliveryPolicy(attempts=3, **NO_BACKOFF_OPTIONS)
        )


def test_rejected_line_is_dead_lettered_once_and_others_are_delivered(spark, tmp_path):
    writes_df = make_writes_df(
        spark, *({"write_id": n, "pos": float(n)} for n in range(256))
    )
    receiver = FlakyReceiver(
        RejectingReceiver(FolderReceiver(f"{tmp_path}/inbox"), b"pos=77.0")
    )
    for _ in range(2):
        stats = point_store.send_writes(
            writes_df,
            receiver,
            f"{tmp_path}/rejects",
            DeliveryPolicy(**NO_BACKOFF_OPTIONS),
        )
        assert (stats.lines, stats.refused) == (255, 1) and stats.requests < 16

    received = {
        line.split()[1]
        for request in read_requests(tmp_path / "inbox")
        for line in request
    }
    assert received == {f"pos={n}.0" for n in range(256) if n != 77}
    (rejected,) = point_store.read_refused_lines(spark, f"{tmp_path}/rejects").collect()
    assert (rejected.line.split(" ")[1:], rejected.reason) == (
        ["pos=77.0", "1736164800000"],
        "cannot take pos=77.0",
    )


def test_splits_of_rejected_requests_append_to_one_file_per_task(spark, tmp_path):
    lines_df = spark.range(1_000, numPartitions=2).select(
        format_string("line %d.", "id").alias("line")
    )
    receiver = AppendingFolderReceiver(str(tmp_path))
    rejected = []
    stats = deliver(
        lines_df,
        RejectingReceiver(receiver, b"7."),
        set_aside=lambda df: rejected.extend(df.collect()),
    )
    assert stats.requests > 200 and len(list(tmp_path.iterdir())) == 2
    assert sorted(row.line for row in receiver.lines(spark).collect()) == sorted(
        f"line {n}." for n in range(1_000) if n % 10 != 7
    )
    assert {row.line for row in rejected} == {f"line {n}." for n in range(7, 1_000, 10)}


def test_appended_files_roll_over_and_partial_requests_are_ignored(spark, tmp_path):
    receiver = AppendingFolderReceiver(str(tmp_path), file_bytes=10)
    for body in (b"a\nb\n", b"c\n", b"d\n"):
        receiver.send(body)
    assert sorted(file.stat().st_size for file in tmp_path.iterdir()) == [5, 12]
    for file in tmp_path.iterdir():
        # Simulate the partial write left by a task that crashes mid-request.
        file.write_bytes(file.read_bytes() + b"whole line\nhalf a li")
    assert sorted(row.line for row in receiver.lines(spark).collect()) == list("abcd")


def test_rejected_line_fails_delivery_without_dead_letter_handler(spark, tmp_path):
    lines_df = spark.range(9).select(col("id").cast("string").alias("line"))
    with pytest.raises(PythonException, match="cannot take 7"):
        deliver(lines_df, RejectingReceiver(FolderReceiver(str(tmp_path)), b"7"))


@pytest.mark.parametrize(
    ("status", "blames_lines"),
    [(400, True), (413, True), (422, True), (401, False), (404, False)],
)
def test_only_payload_errors_raise_content_rejected(status, blames_lines):
    error = urllib.error.HTTPError(
        "url", status, "", {}, io.BytesIO(b"field type conflict")
    )
    with patch("urllib.request.urlopen", side_effect=error), pytest.raises(
        DeliveryError
    ) as exc_info:
        InfluxReceiver("https://store.invalid", "org", "bucket", "made-up-token").send(
            b""
        )
    assert (
        isinstance(exc_info.value, ContentRejectedError)
        == ("field type conflict" in str(exc_info.value))
        == blames_lines
    )


def test_influx_request_uses_connection_settings():
    receiver = InfluxReceiver(
        "https://store.invalid/", "my org", "fleet", "made-up-token"
    )
    with patch("urllib.request.urlopen") as urlopen:
        receiver.send(b"a b=1 2\n")
    request = urlopen.call_args.args[0]
    assert (
        request.full_url
        == "https://store.invalid/api/v2/write?org=my+org&bucket=fleet&precision=ms"
    )
    assert request.get_header("Authorization") == "Token made-up-token"
    assert gzip.decompress(request.data) == b"a b=1 2\n"
    assert "made-up-token" not in repr(receiver)


@pytest.mark.parametrize(
    ("status", "outcome"),
    [
        (503, RetryableError),
        (429, RetryableError),
        (None, RetryableError),
        (401, DeliveryError),
    ],
)
def test_only_transient_influx_failures_are_retryable(status, outcome):
    error = (
        urllib.error.HTTPError("url", status, "", {}, None)
        if status
        else TimeoutError()
    )
    with patch("urllib.request.urlopen", side_effect=error), pytest.raises(outcome):
        InfluxReceiver("https://store.invalid", "org", "bucket", "made-up-token").send(
            b""
        )


def test_reapplying_writes_produces_same_store(spark, tmp_path):
    store_path = str(tmp_path / "store")
    rejects_path = str(tmp_path / "rejects")
    stored_df = make_writes_df(
        spark, {"pos": 1.0, "speed_kmh": 2.0, "odometer": 3.0}
    ).drop("write_id")
    writes_df = make_writes_df(
        spark,
        {"write_id": 2, "pos": math.inf, "speed_kmh": 20.0},
        {"write_id": 1, "pos": 10.0, "speed_kmh": 19.0},
        {"write_id": 1, "pos": 10.0, "speed_kmh": 19.0},
        {"write_id": 3, "vehicle": "8", "pos": 5.0},
        {"write_id": 4},
    )
    for _ in range(2):
        point_store.create_store(stored_df, store_path)
        merged_df = point_store.apply_writes(
            writes_df, store_path, rejects_path
        ).orderBy("vehicle")
        actual = merged_df.select(
            "pos", "speed_kmh", "odometer", "writes", "is_new"
        ).collect()
        assert [tuple(row) for row in actual] == [
            (10, 20, 3, 2, False),
            (5, None, None, 1, True),
        ]
    assert spark.read.parquet(rejects_path).count() == 1


def test_resampling_dense_burst_uses_points_adjacent_to_each_grid_time(spark):
    burst = [
        {"point_time": NOON + timedelta(seconds=n * 0.8), "speed_kmh": float(n * n)}
        for n in range(-3, 30)
    ]
    resampled = (
        points.resample_speed(make_writes_df(spark, *burst))
        .orderBy("grid_time")
        .collect()
    )
    assert [(row.speed_kmh, row.interpolated) for row in resampled] == [
        (0, False),
        (156.5, True),
        (625, False),
    ]


def test_downsampling_overwrites_only_dates_in_input(spark, tmp_path):
    next_day_point = {"point_time": NOON + timedelta(days=1), "speed_kmh": 9.0}
    point_store.downsample(
        make_writes_df(spark, {"speed_kmh": 1.0}, next_day_point), str(tmp_path)
    )
    for _ in range(2):
        downsampled_df = point_store.downsample(
            make_writes_df(spark, {"speed_kmh": 2.0}), str(tmp_path)
        )
        assert sorted(row.mean_speed for row in downsampled_df.collect()) == [2, 9]


def test_copy_delivers_or_rejects_every_point(spark, tmp_path):
    rows = [
        {"vehicle": "7", "speed_kmh": 1.0},
        {"vehicle": "", "speed_kmh": 1.0},
        {"vehicle": "8", "speed_kmh": math.nan},
    ]
    stored_df = samples.make_df(
        spark, [{"point_time": NOON} | row for row in rows], schemas.POINTS
    )
    for _ in range(2):
        assert (
            point_store.copy_points(
                stored_df, FolderReceiver(f"{tmp_path}/inbox"), f"{tmp_path}/rejects"
            ).lines
            == 1
        )
        rejected = spark.read.parquet(f"{tmp_path}/rejects").collect()
        assert sorted(row.vehicle for row in rejected if row.reason) == ["", "8"]
