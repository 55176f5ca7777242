"""Alerts for sustained congestion, based on spells (sessions) of consecutive congested readings from a vehicle.

Spark's session windows would shuffle all of a vehicle's messages to one task and emit a spell only after it
ends. Instead, the stream only flags which congested readings are new. Each micro-batch pre-aggregates
them into one span per vehicle and minute and appends the spans to a table. Spans are merged during
compaction and on read, so ongoing spells are visible and a late message can still extend
a spell or merge two.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from roadpace.functions.times import micros_between, period_index, utc_date
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import all_not_null, is_congested
from roadpace.sources.merge_table import MergeTable
from roadpace.streaming.dashboards import (
    is_within_clock_tolerance,
    with_optional_watermark,
)
from roadpace.streaming.routing import flag_first_seen
from roadpace.streaming.runner import MicroBatch, Run

MAX_GAP_SECONDS = 60
MIN_ALERT_SECONDS = 30


def start_spells(
    messages: DataFrame, path: str, run: Run, lateness: str | None = None
) -> StreamingQuery:
    """Maintain a table of congestion spans, partitioned by end date. Use `read_alerts` to get the sustained spells."""
    readings_df = parse_message_readings(
        messages, filtered_on=["event_time", "speed_kmh"]
    )
    congested_df = readings_df.filter(
        all_not_null("id") & is_congested() & is_within_clock_tolerance()
    )
    flagged_df = flag_first_seen(
        with_optional_watermark(congested_df, "event_time", lateness),
        ["id", "event_time"],
        F.min("speed_kmh").alias("min_speed"),
    )
    spans_table = MergeTable(messages.sparkSession, path)
    spans_table.create_if_missing(_pieces(flagged_df).schema)

    def append_spans(updates_df: DataFrame, batch: MicroBatch) -> None:
        spans_table.append(
            _pieces(updates_df), batch.name, fold=_merge_overlapping_spans
        )

    return run.each_batch(flagged_df, [append_spans], "update")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the spells lasting at least `MIN_ALERT_SECONDS`, including ongoing ones."""
    duration_micros = micros_between("start_time", "end_time")
    return (
        _merge_overlapping_spans(MergeTable(spark, path).read())
        .filter(duration_micros >= MIN_ALERT_SECONDS * 1_000_000)
        .drop("day")
    )


def _pieces(flagged_df: DataFrame) -> DataFrame:
    """Aggregate readings into one span per vehicle and `MAX_GAP_SECONDS` time bucket.

    Readings in the same bucket are always within the maximum gap, so they belong to the same spell.
    """
    spans = flagged_df.select(
        "id",
        period_index("event_time", MAX_GAP_SECONDS).alias("part"),
        col("event_time").alias("start_time"),
        col("event_time").alias("end_time"),
        col("is_new").cast("long").alias("readings"),
        "min_speed",
    )
    return _compact_spans(spans)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each vehicle's spans that are at most `MAX_GAP_SECONDS` apart. A vehicle has few spans per minute."""
    vehicle_window = Window.partitionBy("id").orderBy("start_time", "end_time")
    previous_max_end = F.max("end_time").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        micros_between(previous_max_end, "start_time") > MAX_GAP_SECONDS * 1_000_000
    )
    sessionized_df = spans.withColumn("apart", exceeds_gap).withColumn(
        "part", count_if("apart").over(vehicle_window)
    )
    return _compact_spans(sessionized_df)


def _compact_spans(spans: DataFrame) -> DataFrame:
    aggregated_df = spans.groupBy("id", "part").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("readings").alias("readings"),
        F.min("min_speed").alias("min_speed"),
    )
    return aggregated_df.drop("part").withColumn("day", utc_date("end_time"))
