"""Plans that prepare raw readings for training, with each step exposed for inspection."""

from pyspark.sql import DataFrame, SparkSession

from roadpace import workspace
from roadpace.functions.times import format_second_label, format_utc_timestamp
from roadpace.jobs import landed_files
from roadpace.operators.readings import (
    TYPED_FIELDS,
    parse_complete_readings,
    congestion_flag,
    is_complete,
    parse_readings,
    with_split,
)
from roadpace.plans.dataset import csv_lines, observations
from roadpace.schemas import MEASURES
from roadpace.sources.csv_files import scan_lines


def _load_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(observations(spark, data_dir), filtered_on=())


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV data lines into ten string fields, using each file's own header."""
    return scan_lines(csv_lines(spark, data_dir)).drop("line")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five raw rows as a preview. The scan stops once the limit is reached."""
    return observations(spark, data_dir).limit(5)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each row's raw vehicle ID and position. All other columns are pruned from the scan."""
    return observations(spark, data_dir).select("row_id", "id", "latitude", "longitude")


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seven measures to double; values that are not finite decimals become null."""
    return _load_typed_readings(spark, data_dir).select("row_id", *MEASURES)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's event time; malformed timestamps become null."""
    return _load_typed_readings(spark, data_dir).select("row_id", "event_time")


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event time as a dictionary label and a sortable string, in UTC with second precision."""
    return _load_typed_readings(spark, data_dir).select(
        "row_id",
        format_second_label("event_time").alias("event_second"),
        format_utc_timestamp("event_time").alias("datetime"),
    )


def congestion_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's speed and congestion flag."""
    return _load_typed_readings(spark, data_dir).select(
        "row_id", "speed_kmh", congestion_flag().alias("congested")
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that have every field, a valid timestamp, and a numeric position and speed."""
    return parse_complete_readings(observations(spark, data_dir)).select(
        "row_id", *TYPED_FIELDS
    )


def prepare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and label every row, flagging those that are complete enough for training."""
    return _load_typed_readings(spark, data_dir).select(
        "row_id",
        "event_time",
        format_second_label("event_time").alias("event_second"),
        "id",
        "type",
        *MEASURES,
        congestion_flag().alias("congested"),
        is_complete().alias("complete"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete rows to an 80/20 train/test split that is deterministic across runs and clusters."""
    return with_split(parse_complete_readings(observations(spark, data_dir))).select(
        "row_id", "bucket", "split"
    )


def history_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a table, merge the landed files into it, and return the merged readings."""
    table_path = workspace.new_scratch_path(spark, "history")
    landed_files.merge_history(observations(spark, data_dir), table_path)
    landed_files.merge_lines(csv_lines(spark, data_dir), table_path)
    merged = landed_files.read_merged_history(spark, table_path)
    return merged.select("id", "event_time", "type", *MEASURES, "origin")
