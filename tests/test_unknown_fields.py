"""Tests for capturing stream fields outside the ten-field schema and promoting them to columns, using synthetic data."""

import json

import pytest

from roadpace import cli, schemas
from roadpace.streaming import unknown_fields
from tests import samples

EXTRA_FIELDS = [
    {"lane": 2, "tyres": {"bar": [2.5, 2.25], "winter": True}},
    {"lane": "3", "a.b[0]": "dotted", "": None},
    {"lane": "left", "ID": "🚐"},
    {},
]


def make_messages_with_extras(start_offset: int = 0) -> list[dict]:
    return [
        samples.make_message(
            start_offset + n, samples.make_reading(start_offset + n) | extra
        )
        for n, extra in enumerate(EXTRA_FIELDS)
    ]


def test_preserves_unknown_field_values_and_skips_other_messages(spark):
    bodies = [
        *samples.BAD_BODIES,
        b'{"lane": 1, "lane": 2}',
        b'{"lane": 1}, "x"',
        b'{"ts": 1}',
    ]
    other_messages = [
        samples.make_message(10 + n, body) for n, body in enumerate(bodies)
    ]
    unknown_df = unknown_fields.extract_unknown_fields(
        samples.make_df(
            spark,
            make_messages_with_extras() + other_messages,
            samples.TABLE_SCHEMAS["topic_messages"],
        )
    )
    actual = unknown_df.selectExpr("topic_offset", "to_json(unknown)").collect()
    assert {offset: json.loads(text) for offset, text in actual} == dict(
        enumerate(EXTRA_FIELDS[:3])
    )


def test_fields_captured_across_restart_are_promoted_to_archive_columns(
    spark, tmp_path
):
    def run_cli(command: str) -> None:
        cli.main(command.replace("@", f"{tmp_path}/").split())

    (tmp_path / schemas.TOPIC).mkdir()
    for start_offset in (0, 4):
        part_file = tmp_path / schemas.TOPIC / f"{start_offset}.parquet"
        samples.write_table(
            part_file,
            make_messages_with_extras(start_offset),
            samples.TABLE_SCHEMAS["topic_messages"],
        )
        run_cli(
            "keep-unknown-fields --broker @ --start earliest --checkpoint @keeping --output @kept"
        )
    run_cli(
        "archive --broker @ --start earliest --checkpoint @archiving --output @archive --rejects @bad"
    )
    run_cli(
        "adopt-fields --archive @archive --kept @kept --output @wider"
        " --field lane=int --field tyres=struct<bar:array<double>> --field a.b[0]=string"
    )

    assert unknown_fields.read_unknown_fields(spark, f"{tmp_path}/kept").count() == 6
    actual = spark.read.parquet(f"{tmp_path}/wider").orderBy("topic_offset").collect()
    expected = [
        (2, ([2.5, 2.25],), None),
        (3, None, "dotted"),
        (None, None, None),
        (None, None, None),
    ]
    assert [(row.lane, row.tyres, row["a.b[0]"]) for row in actual] == expected * 2


def test_rejects_field_name_that_collides_with_existing_column(spark):
    readings_df = spark.range(1)
    with pytest.raises(ValueError, match="ID"):
        unknown_fields.with_promoted_fields(readings_df, readings_df, {"ID": "string"})
