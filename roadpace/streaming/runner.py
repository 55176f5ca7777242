"""Start streaming queries with a checkpoint, a trigger and an output mode."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpace import workspace
from roadpace.sources import files
from roadpace.sources.merge_table import MergeTable

# With RocksDB, state size is limited by disk rather than by executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. The name is unchanged if Spark replays the batch after a failure."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number:010d}"


Sink = Callable[[DataFrame, MicroBatch], None]


@dataclass(frozen=True)
class Run:
    """Starts a streaming query with the given checkpoint location and trigger interval.

    Without an `interval` (such as "10 seconds"), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def append_to(self, df: DataFrame, path: str, *partition_by: str) -> StreamingQuery:
        """Append the stream to a Parquet table. The exactly-once guarantee holds only for Spark readers."""
        writer = df.writeStream.format("parquet").option("path", path)
        return self._start(
            df.sparkSession,
            writer.partitionBy(*partition_by) if partition_by else writer,
        )

    def each_batch(
        self, df: DataFrame, sinks: Sequence[Sink], mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to the sinks in order. Sinks must be idempotent, as a batch may be replayed."""
        stream_id = self._stream_id(df.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with workspace.cached(batch_df) if len(sinks) > 1 else nullcontext():
                for sink in sinks:
                    sink(batch_df, MicroBatch(stream_id, batch_id))

        return self._start(
            df.sparkSession, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def upsert_into(
        self,
        aggregates: DataFrame,
        path: str,
        keys: Sequence[str],
        partition_by: str = "day",
    ) -> StreamingQuery:
        """Keep a `MergeTable` in sync with a streaming aggregation by upserting the groups that change."""
        table = MergeTable(aggregates.sparkSession, path, partition_by)
        table.create_if_missing(aggregates.schema, keys)
        return self.each_batch(
            aggregates, [lambda updates_df, _: table.upsert(updates_df, keys)], "update"
        )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _apply_state_store_defaults(spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _stream_id(self, spark: SparkSession) -> str:
        """Get or create the checkpoint's id, which prevents output collisions as batch ids restart per checkpoint."""
        path = f"{self.checkpoint}/stream-id.json"
        if not files.exists(spark, path):
            files.create_json(spark, path, f"s{uuid.uuid4().hex[:12]}")
        return files.read_json(spark, path)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies the session config when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
