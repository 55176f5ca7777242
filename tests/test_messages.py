"""Tests for encoding, decoding and publishing messages. The malformed bodies are synthetic."""

import json
import time
from collections import Counter
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from roadpace import schemas
from roadpace.jobs.replay import publish_history
from roadpace.operators import messages
from roadpace.plans import messaging
from roadpace.schemas import READING_FIELDS
from roadpace.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests import samples


def decode_bodies(spark, bodies, *columns, **options):
    messages_df = samples.make_df(
        spark,
        [samples.make_message(offset, body) for offset, body in enumerate(bodies)],
        schemas.MESSAGES,
    )
    decoded_df = (
        messages.decode_messages(messages_df, **options)
        .orderBy("topic_offset")
        .select(*columns)
    )
    return [tuple(row) for row in decoded_df.collect()]


@pytest.mark.parametrize("verbatim", [False, True])
def test_well_formed_requires_exactly_one_valid_json_object(spark, verbatim):
    malformed = [
        *(body for body in samples.BAD_BODIES if body != b"{}"),
        b'{"id": "7"}{"id": "8"}',
        b'{"id": "7"}, {"id": "8"}',
        b'{"id": "7"}]',
        b'{"id": "7"}, {"_end": ""}]',
        b'[{"id": "7"}]',
        b'{"id": "7",}',
        b"{'id': '7'}",
        b'{"id": "7", "pos": NaN}',
        b'{"id": 07}',
        b'{"id": 1.2.3}',
        b'{"id": "7", "meta": [1, }',
        b'"7"',
        b"  ",
    ]
    well_formed = [b"{}", b' {"id": "7"}\r\n', b'{"id": "7", "_end": "x"}']
    actual = decode_bodies(
        spark, malformed + well_formed, "well_formed", "id", verbatim=verbatim
    )
    assert actual == [(False, None)] * len(malformed) + [
        (True, None),
        (True, "7"),
        (True, "7"),
    ]


def test_keys_match_case_sensitively_and_only_at_top_level(spark):
    bodies = [
        b'{"ID": "7", "type": null}',
        b'{"meta": {"id": "gateway"}, "type": "1"}',
        b'{"\\u0069d": "\\u017c"}',
    ]
    assert decode_bodies(spark, bodies, "id", "type") == [
        (None, None),
        (None, "1"),
        ("ż", None),
    ]


def test_unquoted_id_and_type_preserve_raw_text(spark):
    bodies = [
        b'{"id": 1.50, "type": 1e2}',
        b'{"meta": {"id": 2.0}, "id": 17, "type":1e999}',
        b'{"id": "\\"id\\": 1.50,"}',
    ]
    assert decode_bodies(spark, bodies, "id", "type") == [
        ("1.50", "1e2"),
        ("17", "1e999"),
        ('"id": 1.50,', None),
    ]


def test_verbatim_decoding_preserves_raw_text_of_measures(spark):
    assert decode_bodies(
        spark, [b'{"odometer": 52358432.30}'], "odometer", verbatim=True
    ) == [("52358432.30",)]


@pytest.mark.parametrize(
    "query", [messaging.encode_messages, messaging.publish_history_job]
)
def test_each_row_is_encoded_as_one_message_with_values_unchanged(
    spark, odd_dir, odd_tables, query
):
    rows = query(spark, odd_dir).collect()
    bodies = [json.loads(row.value) for row in rows]
    assert all(
        set(body) == {*READING_FIELDS, "ts"} and body["ts"] == 1_736_121_600
        for body in bodies
    )
    assert Counter(
        tuple(body[name] for name in READING_FIELDS) for body in bodies
    ) == Counter(
        tuple(row[name] or "" for name in READING_FIELDS)
        for row in odd_tables["observations"]
    )
    for row, body in zip(rows, bodies, strict=True):
        assert all(
            body[name] == value
            for name, value in row.asDict().items()
            if name != "value"
        )


def test_publish_uses_wall_clock_time_and_continues_from_last_offset(spark, tmp_path):
    topic = open_topic(str(tmp_path))
    history = samples.make_df(
        spark, samples.history([samples.make_reading()] * 6), schemas.HISTORY
    ).repartition(2)
    start_time = int(time.time())
    publish_history(history, topic)
    previous_max_offset = topic.read(spark).agg(F.max("topic_offset")).first()[0]
    publish_history(history, topic)

    records = (
        topic.read(spark).withColumn("second", unix_seconds("timestamp")).collect()
    )
    assert (
        len({(record.topic_partition, record.topic_offset) for record in records}) == 12
    )
    assert sum(record.topic_offset > previous_max_offset for record in records) == 6
    assert all(
        start_time <= json.loads(record.value)["ts"] == record.second <= time.time()
        for record in records
    )


def test_open_topic_selects_implementation_by_uri_scheme():
    assert open_topic("kafka://a:9092,b:9092", "t") == KafkaTopic("a:9092,b:9092", "t")
    assert open_topic("hdfs:///topics") == FolderTopic("hdfs:///topics/vehicles_topic")


def test_kafka_topic_subscribes_from_latest_offsets(spark):
    """No broker is available in tests, so this only checks the options passed to the connector."""
    topic = KafkaTopic("broker:9092", options={"maxOffsetsPerTrigger": "10"})
    mock_spark = MagicMock()
    reader = mock_spark.readStream.format.return_value
    reader.options.return_value.load.return_value = spark.createDataFrame(
        [],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert topic.subscribe(mock_spark, "unused").schema == schemas.MESSAGES
    connection_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "10",
    }
    mock_spark.readStream.format.assert_called_once_with("kafka")
    reader.options.assert_called_once_with(
        **connection_options, subscribe="vehicles_topic", startingOffsets="latest"
    )

    mock_df = MagicMock()
    topic.publish(mock_df)
    mock_df.select.assert_called_once_with("value")
    mock_df.select().write.format().options.assert_called_once_with(
        **connection_options, topic="vehicles_topic"
    )
    with pytest.raises(ValueError, match="start must be"):
        topic.subscribe(mock_spark, "unused", start="yesterday")


def test_adversarial_bodies_preserve_raw_text_or_are_flagged_malformed(spark):
    bodies = [
        b'{"id":-0}',
        b'{"\\u0069d":1.50,"type":"a\\":1.0,"}',
        b'{"id":1.50,"other":[1,{"a":-2e3}],"type":7}',
        b'{"id":1.50,2:3}',
        b'{"id":"7"},{"_end":"end-of-body"}] junk',
    ]
    assert decode_bodies(spark, bodies, "well_formed", "id", "type") == [
        (True, "-0", None),
        (True, "1.50", 'a":1.0,'),
        (True, "1.50", "7"),
        (False, None, None),
        (False, None, None),
    ]


def test_subscribe_limits_micro_batch_size_by_default(tmp_path):
    mock_spark = MagicMock()
    with patch("roadpace.sources.topics.F"):
        KafkaTopic("broker:9092").subscribe(mock_spark, "unused")
    FolderTopic(str(tmp_path)).subscribe(mock_spark, "unused", "earliest")
    assert (
        "maxOffsetsPerTrigger"
        in mock_spark.readStream.format().options.call_args.kwargs
    )
    assert (
        "maxBytesPerTrigger" in mock_spark.readStream.schema().options.call_args.kwargs
    )


def test_payload_keys_are_profiled_by_json_type_in_well_formed_bodies_only(spark):
    # The bodies are synthetic, and most are intentionally malformed.
    bodies = [
        rb'{"id": "7", "ID": 1e999, "a.b": null, "": [1], "meta": {"id": 1}, "ok": false}',
        rb' {"id": 7, "ID": -0, "a.b": ""} ',
        *(b'{"id": "7"}' + suffix for suffix in (b" x", b",{}", b"]", b',"y"]')),
        *(
            b'[{"id": "7"}]',
            b"{'id': '7'}",
            b'{"id": NaN}',
            b'"{}"',
            *samples.BAD_BODIES,
        ),
    ]
    messages_df = samples.make_df(
        spark,
        [samples.make_message(i, body, i) for i, body in enumerate(bodies)],
        schemas.MESSAGES,
    )
    profile_rows = messages.profile_payload_keys(messages_df).collect()
    assert sorted(
        (*row[:4], (row.last_seen - row.first_seen).seconds) for row in profile_rows
    ) == [
        ("", "array", False, 1, 0),
        ("ID", "number", False, 2, 1),
        ("a.b", "null", False, 1, 0),
        ("a.b", "string", False, 1, 0),
        ("id", "number", True, 1, 0),
        ("id", "string", True, 1, 0),
        ("meta", "object", False, 1, 0),
        ("ok", "boolean", False, 1, 0),
    ]
