"""Jobs for the time-series store: export, deliver, upsert and downsample points."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpace.functions.times import utc_date
from roadpace.operators import points
from roadpace.schemas import POINT_FIELDS, POINT_KEY, TOPIC
from roadpace.sources import files
from roadpace.sources.merge_table import MergeTable
from roadpace.sources.receivers import (
    DeliveryStats,
    DeliveryPolicy,
    FolderReceiver,
    Receiver,
    deliver,
    get_rejected_lines_path,
)
from roadpace.sources.tables import read_partitioned, overwrite_partitions

log = logging.getLogger(__name__)


def export_lines(
    writes: DataFrame, lines_path: str, rejects_path: str, measurement: str = TOPIC
) -> DataFrame:
    """Export valid, deduplicated queued writes as line protocol to `lines_path`, which must not exist yet.

    Returns the writes with their `line` column.
    """
    lines = _to_line_protocol(writes, rejects_path, measurement)
    lines.select("line").write.text(lines_path)
    return lines


def send_writes(
    writes: DataFrame,
    receiver: Receiver,
    rejects_path: str,
    policy: DeliveryPolicy = DeliveryPolicy(),
    measurement: str = TOPIC,
) -> DeliveryStats:
    """Send valid queued writes to the store, raising if a request still fails after retries.

    Lines rejected by the store are saved with its reason at `get_rejected_lines_path(rejects_path)`.
    """
    lines = _to_line_protocol(writes, rejects_path, measurement)
    stats = deliver(lines, receiver, policy, partial(_save_refused_lines, rejects_path))
    log.info("%s", stats)
    return stats


def copy_points(
    stored: DataFrame, receiver: Receiver, rejects_path: str
) -> DeliveryStats:
    """Copy stored points to another store, quarantining those that cannot be encoded as line protocol."""
    valid_df = _quarantine_rejects(
        stored, points.line_rejection_reason(), rejects_path, POINT_KEY
    )
    return deliver(
        points.with_line_protocol(valid_df),
        receiver,
        set_aside=partial(_save_refused_lines, rejects_path),
    )


def read_refused_lines(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Read each `line` the store rejected, and its `reason`, for jobs that use this `rejects_path`."""
    return read_partitioned(
        spark, get_rejected_lines_path(rejects_path), "line string, reason string"
    ).select("line", "reason")


def read_received_points(spark: SparkSession, receiver: FolderReceiver) -> DataFrame:
    """Read the points delivered to a folder receiver, dropping duplicates as the store would."""
    files.make_folder(spark, receiver.path)
    return points.parse_line_protocol(receiver.lines(spark)).distinct()


def create_store(stored: DataFrame, store_path: str) -> None:
    """Initialize the store table from existing points. Does nothing if the table already exists."""
    store = MergeTable(stored.sparkSession, store_path)
    if not store.exists:
        store.replace(
            _to_store_rows(
                stored.withColumn("writes", lit(0).cast("long")), is_new=False
            )
        )


def apply_writes(writes: DataFrame, store_path: str, rejects_path: str) -> DataFrame:
    """Upsert queued writes into the store and return its contents. The last write wins per point and field.

    The `writes` column counts a point's writes in the latest merge that touched it, and `is_new` marks
    points inserted from the queue. Reapplying the same writes is idempotent.
    """
    valid_df = _quarantine_rejects(
        writes, points.store_rejection_reason(), rejects_path
    )
    store = MergeTable(writes.sparkSession, store_path)
    store.merge(
        _to_store_rows(points.merge_writes(valid_df), is_new=True), _upsert_points
    )
    return store.read()


def downsample(stored: DataFrame, table_path: str) -> DataFrame:
    """Aggregate points by vehicle and minute into a date-partitioned table, and return that table.

    Only the partitions for dates present in the input are overwritten.
    """
    per_minute_df = points.aggregate_per_minute(stored).withColumn(
        "day", utc_date("minute_start")
    )
    overwrite_partitions(per_minute_df, table_path, "day")
    return read_partitioned(stored.sparkSession, table_path, per_minute_df.schema)


def _to_line_protocol(
    writes: DataFrame, rejects_path: str, measurement: str
) -> DataFrame:
    valid_df = _quarantine_rejects(writes, points.line_rejection_reason(), rejects_path)
    return points.with_line_protocol(valid_df.dropDuplicates(["write_id"]), measurement)


def _quarantine_rejects(
    df: DataFrame,
    reason: Column,
    rejects_path: str,
    key_columns: Sequence[str] = ("write_id",),
) -> DataFrame:
    """Append rejected rows and their reason to `rejects_path`, deduplicated across runs; return the valid rows."""
    rejected_df = (
        df.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .dropDuplicates(list(key_columns))
    )
    existing_keys = read_partitioned(
        df.sparkSession, rejects_path, df.select(*key_columns).schema
    )
    rejected_df.join(existing_keys, list(key_columns), "left_anti").write.mode(
        "append"
    ).parquet(rejects_path)
    return df.filter(reason.isNull())


def _save_refused_lines(rejects_path: str, refused: DataFrame) -> None:
    _quarantine_rejects(
        refused, col("reason"), get_rejected_lines_path(rejects_path), ["line"]
    )


def _to_store_rows(df: DataFrame, is_new: bool) -> DataFrame:
    day = utc_date("point_time").alias("day")
    return df.select(
        *POINT_KEY, *POINT_FIELDS, "writes", lit(is_new).alias("is_new"), day
    )


def _upsert_points(stored: DataFrame, changes: DataFrame) -> DataFrame:
    joined_df = stored.alias("stored").join(
        changes.alias("changed"), [*POINT_KEY, "day"], "full"
    )
    merge_exprs = [
        f"coalesce(changed.{name}, stored.{name}) AS {name}"
        for name in (*POINT_FIELDS, "writes")
    ]
    return joined_df.selectExpr(
        *POINT_KEY,
        *merge_exprs,
        "coalesce(stored.is_new, changed.is_new) AS is_new",
        "day",
    )
