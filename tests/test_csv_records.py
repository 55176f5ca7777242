"""Tests for multiline quoted CSV values, with Python's `csv` module as the reference. All test data is synthetic."""

import csv
import io
import json
import random

import pytest

from roadpace import cli, schemas
from roadpace.schemas import READING_FIELDS
from tests import samples

COLUMN_NAMES = ("a", "b", "c", "d")


def parse_with_csv_module(text: str) -> list[tuple]:
    """Return the starting line number and first four values of each data record."""
    reader = csv.reader(io.StringIO(text, newline=None))
    records = []
    start_line_no = 1
    for values in reader:
        if values and start_line_no > 1:
            records.append(
                (start_line_no, *(value or None for value in [*values, "", "", ""][:4]))
            )
        start_line_no = reader.line_num + 1
    return records


def test_train_publish_and_ingest_preserve_multiline_records(spark, tmp_path, capsys):
    embedded_csv_line = samples.format_csv_line(
        ["", *samples.make_reading(id="decoy").values()]
    )
    rows = [
        {
            "note": f'said "slow",\n{embedded_csv_line}\n{n}',
            **samples.make_reading(n, speed_kmh=n),
        }
        for n in range(30)
    ]
    (tmp_path / "csv").mkdir()
    with open(tmp_path / "csv" / "a.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, ("note", *READING_FIELDS))
        writer.writeheader()
        writer.writerows(rows)

    def run_cli(command: str) -> str:
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    report = json.loads(run_cli("train-speed --history @csv --model @model"))
    assert sum(metrics["n"] for metrics in report["errors"].values()) == 30
    assert json.loads(
        run_cli(
            "ingest --landed @csv --output @table --rejects @bad --checkpoint @seen"
        )
    ) == {"accepted": 30}
    run_cli(
        "publish --history @csv --broker @ --all-columns --rejects @short --clock 1970-01-01T00:00:09Z"
    )
    bodies = [
        json.loads(row.value)
        for row in spark.read.parquet(f"{tmp_path}/{schemas.TOPIC}").collect()
    ]
    assert sorted(bodies, key=lambda body: body["timestamp"]) == [
        row | {"ts": 9} for row in rows
    ]


def parse_with_line_fallback(
    lines: list[str], max_record_lines: int
) -> list[tuple[int, str]]:
    """Group lines into records with the `csv` module, emitting oversized or unterminated records line by line."""
    reader = csv.reader(f"{line}\n" for line in [*lines, "past the end"])
    records = []
    lines_consumed = 0
    for _ in reader:
        record_lines = lines[lines_consumed : reader.line_num]
        has_stray_quote = len(record_lines) > max_record_lines or reader.line_num > len(
            lines
        )
        records += enumerate(
            record_lines if has_stray_quote else ["\n".join(record_lines)],
            lines_consumed + 1,
        )
        lines_consumed = reader.line_num
    return records


def test_ingest_quarantines_only_the_line_with_a_stray_quote(spark, tmp_path, capsys):
    rows = [
        samples.format_csv_line(samples.make_reading(n).values())
        + (',"two\nlines"' if n < 3 else ",")
        for n in range(20)
    ]
    rows[5] = f'"{rows[5]}'
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "\n".join([",".join([*samples.make_reading(), "note"]), *rows])
    )
    command = "ingest --landed @csv --output @table --rejects @bad --checkpoint @seen --stray-after 50"
    cli.main(command.replace("@", f"{tmp_path}/").split())
    assert json.loads(capsys.readouterr().out) == {"accepted": 19, "bad_time": 1}
    assert spark.read.parquet(f"{tmp_path}/bad").select(
        "line_no", "line"
    ).collect() == [(10, rows[5])]
