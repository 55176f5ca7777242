"""Idempotent micro-batch sinks: replaying a batch leaves the output unchanged."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from roadpace import workspace
from roadpace.functions.times import utc_date
from roadpace.operators import points
from roadpace.schemas import MESSAGE_KEY, POINT_FIELDS, POINT_KEY, TOPIC
from roadpace.sources import files
from roadpace.sources.merge_table import MergeTable
from roadpace.sources.receivers import (
    DeliveryPolicy,
    Receiver,
    deliver,
    get_rejected_lines_path,
)
from roadpace.sources.tables import read_partitioned, overwrite_partitions
from roadpace.streaming.runner import MicroBatch


@dataclass(frozen=True)
class ParquetSink:
    """Writes a Parquet table partitioned by an optional column and then by batch."""

    path: str
    partition_by: str | None = None

    def __call__(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.declare(rows)
        if self.partition_by:
            batch_df = rows.withColumn("batch", lit(batch.name))
            overwrite_partitions(batch_df, self.path, self.partition_by, "batch")
        else:
            rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch.name}")

    def declare(self, rows: DataFrame) -> None:
        """Save the schema if it is missing, so the table can be read while empty."""
        if not files.exists(rows.sparkSession, self._schema_path):
            files.create_json(
                rows.sparkSession, self._schema_path, rows.schema.jsonValue()
            )

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(files.read_json(spark, self._schema_path))
        return read_partitioned(spark, self.path, schema).select(*schema.names)

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_schema.json"


@dataclass(frozen=True)
class LineFileSink:
    """Writes scored readings to text files in line protocol. Readings that cannot be encoded go to `rejects`."""

    path: str
    rejects: str
    measurement: str = TOPIC
    at_write_time: bool = False

    def __call__(self, scored: DataFrame, batch: MicroBatch) -> None:
        with workspace.cached(scored):
            lines = _to_line_protocol(
                scored, batch, self.rejects, self.measurement, self.at_write_time
            )
            lines.write.mode("overwrite").text(f"{self.path}/batch={batch.name}")


@dataclass(frozen=True)
class TimeSeriesStoreSink:
    """Sends scored readings to the time-series store in line protocol.

    Readings that cannot be encoded go to `rejects`; lines the store rejects go to `get_rejected_lines_path(rejects)`.
    `at_write_time` timestamps points with wall-clock time instead of event time. In that mode the sink is not
    idempotent: a replayed batch adds points, and a vehicle's points within one batch overwrite each other.
    """

    receiver: Receiver
    rejects: str
    policy: DeliveryPolicy = DeliveryPolicy()
    measurement: str = TOPIC
    at_write_time: bool = False

    def __call__(self, scored: DataFrame, batch: MicroBatch) -> None:
        with workspace.cached(scored):
            lines = _to_line_protocol(
                scored, batch, self.rejects, self.measurement, self.at_write_time
            )
            deliver(
                lines,
                self.receiver,
                self.policy,
                partial(
                    ParquetSink(get_rejected_lines_path(self.rejects)), batch=batch
                ),
            )


class PointTable:
    """Writes scored readings to a table with one point per vehicle and event time.

    If several messages map to the same point, the latest by record time is kept, regardless of arrival order.
    Each batch appends only its own points.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self._table: MergeTable | None = None

    def __call__(self, scored: DataFrame, batch: MicroBatch) -> None:
        self.add(scored)

    def add(self, scored: DataFrame, repaired: bool = False) -> None:
        """Add scored readings idempotently. `repaired` flags readings whose message body was replaced."""
        payload = struct("record_time", *MESSAGE_KEY, *POINT_FIELDS)
        latest_df = (
            points.to_points(scored)
            .groupBy(*POINT_KEY)
            .agg(max_by(payload, points.arrival_order()).alias("latest"))
        )
        updates_df = latest_df.select(
            *POINT_KEY,
            utc_date("point_time").alias("day"),
            "latest.*",
            lit(repaired).alias("repaired"),
        )
        self._table = self._table or MergeTable(scored.sparkSession, self.path)
        self._table.create_if_missing(
            updates_df.schema, POINT_KEY, order=["record_time", *MESSAGE_KEY]
        )
        self._table.append(updates_df)

    def read(self, spark: SparkSession) -> DataFrame:
        return MergeTable(spark, self.path).read()


def _to_line_protocol(
    scored: DataFrame,
    batch: MicroBatch,
    rejects_path: str,
    measurement: str,
    at_write_time: bool,
) -> DataFrame:
    points_df = points.to_points(scored, points.write_time() if at_write_time else None)
    reason = points.line_rejection_reason()
    rejected_df = points_df.withColumn("reason", reason).filter(
        col("reason").isNotNull()
    )
    if not rejected_df.isEmpty():
        ParquetSink(rejects_path)(rejected_df, batch)
    return points.with_line_protocol(
        points_df.filter(reason.isNull()), measurement
    ).select("line")
