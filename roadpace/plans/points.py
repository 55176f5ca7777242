"""Plans that write points to the time-series store and downsample or resample the stored points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from roadpace import workspace
from roadpace.jobs import point_store
from roadpace.operators import points
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import is_scorable
from roadpace.plans.dataset import point_writes, stored_points, topic_messages
from roadpace.schemas import MESSAGE_KEY
from roadpace.sources.receivers import FolderReceiver


def stamp_write_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag points that would be overwritten if timestamped at write time (a series keeps one point per second).

    Each message's record time is used as its write time.
    """
    scorable = parse_message_readings(topic_messages(spark, data_dir)).filter(
        is_scorable()
    )
    timestamped = scorable.select(
        *MESSAGE_KEY,
        "record_time",
        points.write_time(col("record_time")).alias("point_time"),
    )
    return points.mark_overwritten(workspace.spool(timestamped)).select(
        *MESSAGE_KEY,
        "point_time",
        unix_millis("point_time").alias("time_ms"),
        "overwritten",
    )


def point_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid queued points as line protocol, and return each line with its components."""
    scratch_dir = workspace.new_scratch_path(spark, "export")
    lines = point_store.export_lines(
        point_writes(spark, data_dir), f"{scratch_dir}/lines", f"{scratch_dir}/rejected"
    )
    return lines.select("write_id", "series", "field_names", "time_ms", "line")


def influx_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored points to a directory that simulates another store, and read them back."""
    scratch_dir = workspace.new_scratch_path(spark, "copy")
    receiver = FolderReceiver(f"{scratch_dir}/inbox")
    point_store.copy_points(
        stored_points(spark, data_dir), receiver, f"{scratch_dir}/rejected"
    )
    return point_store.read_received_points(spark, receiver)


def point_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the queued writes into a copy of the store, using last-write-wins per point and field."""
    scratch_dir = workspace.new_scratch_path(spark, "store")
    point_store.create_store(stored_points(spark, data_dir), f"{scratch_dir}/points")
    updated_points = point_store.apply_writes(
        point_writes(spark, data_dir),
        f"{scratch_dir}/points",
        f"{scratch_dir}/rejected",
    )
    return updated_points.drop("day")


def point_downsample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the stored points to one row per vehicle and minute for long-term dashboards."""
    return point_store.downsample(
        stored_points(spark, data_dir), workspace.new_scratch_path(spark, "minutes")
    ).drop("day")


def point_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each vehicle's speed at ten-second intervals, interpolating gaps of up to a minute."""
    return points.resample_speed(stored_points(spark, data_dir))
