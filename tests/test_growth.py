"""Tests for versioned dictionaries that are extended incrementally by date."""

from datetime import date
from unittest.mock import patch

import pytest

from roadpace import schemas
from roadpace.models.dictionary import Dictionary
from roadpace.models.growth import INITIAL_VERSION, GrowingDictionary
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import parse_complete_readings
from roadpace.sources.versions import Versions
from tests import samples


def make_daily_messages(spark, *ids_per_day: str):
    """Build one parsed message per space-separated id, with one argument per day starting on 6 January."""
    messages = [
        samples.make_message(
            100 * day + i, samples.make_reading(id=vehicle_id), 86_400 * day
        )
        for day, vehicle_ids in enumerate(ids_per_day)
        for i, vehicle_id in enumerate(vehicle_ids.split())
    ]
    return parse_message_readings(samples.make_df(spark, messages, schemas.MESSAGES))


def ids(dictionary: Dictionary) -> list[tuple]:
    rows = dictionary.table.filter("field = 'id'").orderBy("label_index").collect()
    assert [row.label_index for row in rows] == list(range(dictionary.sizes["id"].rows))
    return [
        (row.label, row.frequency, row.added_on and row.added_on.day) for row in rows
    ]


def test_extend_is_append_only_and_idempotent_after_interruption(spark, tmp_path):
    def open_dictionary() -> GrowingDictionary:
        return GrowingDictionary(spark, str(tmp_path))

    with pytest.raises(FileNotFoundError):
        open_dictionary().extend(make_daily_messages(spark, "a"))
    history = samples.make_df(
        spark,
        samples.history(samples.make_reading(id=vehicle_id) for vehicle_id in "bba"),
        schemas.HISTORY,
    )
    open_dictionary().start(Dictionary.learn(parse_complete_readings(history)))
    messages = make_daily_messages(spark, "a a a 9 10 z z", "9 9 9 9 A")
    assert open_dictionary().extend(messages, through=date(2025, 1, 6)) == [
        "2025-01-06"
    ]
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }

    with patch.object(Versions, "commit", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        open_dictionary().extend(messages)
    assert [open_dictionary().extend(messages) for _ in range(2)] == [
        ["2025-01-07"],
        [],
    ]

    assert ids(open_dictionary().version(INITIAL_VERSION)) == [
        ("b", 2, None),
        ("a", 1, None),
    ]
    first_day_entries = [
        ("b", 2, None),
        ("a", 4, None),
        ("z", 2, 6),
        ("10", 1, 6),
        ("9", 1, 6),
    ]
    assert ids(open_dictionary().version("2025-01-06")) == first_day_entries
    assert ids(open_dictionary().version()) == [
        *first_day_entries[:-1],
        ("9", 5, 6),
        ("A", 1, 7),
    ]
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )

    indexed_rows = (
        open_dictionary()
        .version("2025-01-06")
        .index(make_daily_messages(spark, "9 A b"))
        .orderBy("topic_offset")
        .collect()
    )
    assert [(row.id_num, row.timestamp_num) for row in indexed_rows] == [
        (4, 0),
        (5, 0),
        (0, 0),
    ]
