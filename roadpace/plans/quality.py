"""Data quality reports for the history, the landed files and the topic."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpace.functions.times import utc_hour
from roadpace.operators import quality
from roadpace.operators.messages import (
    decode_messages,
    parse_message_readings,
    profile_payload_keys,
)
from roadpace.operators.readings import parse_complete_readings, parse_located_readings
from roadpace.plans.dataset import (
    csv_lines,
    open_message_stream,
    observations,
    topic_messages,
)
from roadpace.sources.csv_files import scan_lines
from roadpace.streaming import unknown_fields
from roadpace.streaming.progress import PartitionProgress


def field_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparsable and valid values per field in each of the three sources."""
    sources = {
        "observations": observations(spark, data_dir),
        "csv_lines": scan_lines(csv_lines(spark, data_dir)),
        "topic_messages": decode_messages(topic_messages(spark, data_dir)),
    }
    reports = [
        quality.profile_field_quality(raw_df).select(lit(name).alias("source"), "*")
        for name, raw_df in sources.items()
    ]
    return reduce(DataFrame.union, reports)


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by vehicle and event time, flagging conflicting duplicates."""
    return quality.deduplicate_readings(
        parse_complete_readings(observations(spark, data_dir))
    )


def topic_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic against the history, reporting replayed, new and resent readings per vehicle."""
    return quality.reconcile(
        observations(spark, data_dir), decode_messages(topic_messages(spark, data_dir))
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing offsets and out-of-order record times."""
    return quality.audit_partitions(topic_messages(spark, data_dir))


def stream_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream partition's record-time progress and identify the slowest partition."""
    stream, runner, scratch_dir = open_message_stream(spark, data_dir)
    progress = PartitionProgress(spark, f"{scratch_dir}/progress")
    runner.each_batch(
        stream.drop("value").withColumnRenamed("timestamp", "record_time"), [progress]
    ).awaitTermination()
    return progress.report()


def payload_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payload key in the topic, with its value types and first and last seen times."""
    return profile_payload_keys(topic_messages(spark, data_dir))


def stream_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the stream's payload fields outside the ten-field schema, and return every captured value."""
    stream, runner, scratch_dir = open_message_stream(spark, data_dir)
    unknown_fields.start_unknown_field_capture(
        stream, f"{scratch_dir}/unknown", runner
    ).awaitTermination()
    return unknown_fields.explode_unknown_fields(
        unknown_fields.read_unknown_fields(spark, f"{scratch_dir}/unknown")
    )


def tracker_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's typical lag from event time to record time to detect tracker clock skew."""
    return quality.compute_clock_skew(
        parse_message_readings(
            topic_messages(spark, data_dir), filtered_on=["event_time"]
        )
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of live positions, speeds and hours against the history's deciles."""
    features = {name: col(name) for name in ("latitude", "longitude", "speed_kmh")}
    return quality.compute_feature_drift(
        parse_located_readings(observations(spark, data_dir)),
        parse_located_readings(decode_messages(topic_messages(spark, data_dir))),
        features | {"hour": utc_hour("event_time")},
    )


def motion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with an impossible position jump or a decreasing odometer."""
    return quality.find_motion_faults(
        parse_located_readings(observations(spark, data_dir))
    )
