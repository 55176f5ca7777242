"""Plans that encode and publish readings to the topic, and decode and route its messages."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    map_entries,
    octet_length,
    sort_array,
)

from roadpace import workspace
from roadpace.functions.times import format_utc_timestamp
from roadpace.functions.values import null_if_empty
from roadpace.jobs.replay import publish_all_columns, publish_history
from roadpace.operators import messages
from roadpace.operators.readings import parse_readings
from roadpace.plans.dataset import (
    csv_lines,
    open_message_stream,
    observations,
    run_stream_transform,
    topic_messages,
)
from roadpace.schemas import LINE_KEY, MESSAGE_KEY, READING_FIELDS
from roadpace.sources.csv_files import scan_lines
from roadpace.sources.tables import read_partitioned
from roadpace.sources.topics import FolderTopic
from roadpace.streaming import routing
from roadpace.streaming.sinks import ParquetSink

# A fixed send time keeps the published messages deterministic across runs.
REPLAY_CLOCK = datetime(2025, 1, 6, tzinfo=UTC)


def body_bytes() -> Column:
    return octet_length("value").cast("long").alias("body_bytes")


def envelopes(records: DataFrame) -> DataFrame:
    """Select each record's partition, offset, record time and payload size without decoding it."""
    return records.select(
        *MESSAGE_KEY, col("timestamp").alias("record_time"), body_bytes()
    )


def stamp_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's `ts` field, using its event time as the send time."""
    readings = parse_readings(observations(spark, data_dir), filtered_on=())
    return messages.with_send_time(readings, col("event_time")).select("row_id", "ts")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each history row as a JSON message string."""
    encoded = messages.encode_messages(observations(spark, data_dir), lit(REPLAY_CLOCK))
    return encoded.select(col("value").cast("string"))


def publish_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full history to a topic, then read back each message with its decoded fields."""
    topic = FolderTopic(workspace.new_scratch_path(spark, "topic"))
    publish_history(observations(spark, data_dir), topic, lit(REPLAY_CLOCK))
    published = messages.decode_messages(topic.read(spark), ["ts"])
    return published.select(
        col("value").cast("string"), *READING_FIELDS, col("ts").cast("long")
    )


def publish_all_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all columns of the landed files, and return each message with its field names and values."""
    scratch_dir = workspace.new_scratch_path(spark, "publish")
    topic = FolderTopic(f"{scratch_dir}/topic")
    publish_all_columns(
        csv_lines(spark, data_dir), topic, f"{scratch_dir}/rejected", lit(REPLAY_CLOCK)
    )
    payloads = topic.read(spark).selectExpr(
        "string(value) AS value",
        "from_json(string(value), 'map<string, string>') AS body",
    )
    entries = sort_array(
        F.filter(map_entries("body"), lambda entry: entry["key"] != "ts")
    )
    delimited_cols = [
        array_join(entries[field], "|").alias(name)
        for field, name in (("key", "names"), ("value", "texts"))
    ]
    return payloads.select(
        "value", *delimited_cols, col("body")["ts"].cast("long").alias("ts")
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed CSV lines, tagged with file ID and line number, and read the messages back."""
    topic = FolderTopic(workspace.new_scratch_path(spark, "topic"))
    publish_history(
        scan_lines(csv_lines(spark, data_dir)), topic, lit(REPLAY_CLOCK), LINE_KEY
    )
    published = messages.decode_messages(topic.read(spark), LINE_KEY)
    return published.select(
        *[col(name).cast("long") for name in LINE_KEY], "record_time", *READING_FIELDS
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload into ten string fields (null if missing) and flag whether it is a single JSON object."""
    decoded = messages.decode_messages(topic_messages(spark, data_dir), verbatim=True)
    field_cols = [null_if_empty(name).alias(name) for name in READING_FIELDS]
    return decoded.select(*MESSAGE_KEY, "well_formed", *field_cols)


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each well-formed payload into top-level columns of raw values, alongside the record time."""
    payloads = messages.with_payload(topic_messages(spark, data_dir), verbatim=True)
    field_cols = [col("payload")[name].alias(name) for name in READING_FIELDS]
    return payloads.filter(col("payload").isNotNull()).select(
        *MESSAGE_KEY, "record_time", *field_cols
    )


def record_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message's record time as a UTC string with second precision."""
    return topic_messages(spark, data_dir).select(
        *MESSAGE_KEY, format_utc_timestamp("timestamp").alias("datetime")
    )


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return each record's metadata."""
    return run_stream_transform(spark, data_dir, envelopes)


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stream into typed readings with both record time and event time."""
    return run_stream_transform(spark, data_dir, routing.decoded)


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the decoded stream in micro-batches to a restart-safe table partitioned by record date."""
    stream, runner, scratch_dir = open_message_stream(spark, data_dir)
    decoded = routing.decoded(stream).select(
        *MESSAGE_KEY, routing.record_date(), "id", "speed_kmh"
    )
    sink = ParquetSink(f"{scratch_dir}/rows", "record_date")
    sink.declare(decoded)
    runner.each_batch(decoded, [sink]).awaitTermination()
    return sink.read(spark)


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route unscorable messages to a dead-letter table and return them with the rejection reason."""
    stream, runner, scratch_dir = open_message_stream(spark, data_dir)
    routing.start_dead_letters(
        stream, f"{scratch_dir}/dead-letters", runner
    ).awaitTermination()
    dead_letters = read_partitioned(
        spark, f"{scratch_dir}/dead-letters", routing.select_dead_letters(stream).schema
    )
    return dead_letters.select(*MESSAGE_KEY, "record_time", "reason", body_bytes())


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream's readings, dropping retries and replays."""
    stream, runner, scratch_dir = open_message_stream(spark, data_dir)
    routing.start_deduplication(
        stream, f"{scratch_dir}/readings", runner
    ).awaitTermination()
    return ParquetSink(f"{scratch_dir}/readings").read(spark)
