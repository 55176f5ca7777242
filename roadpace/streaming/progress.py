"""Per-partition record-time watermarks for the topic, and the low watermark across all partitions.

Spark's watermark follows the latest record in any partition, so records from a lagging partition appear late. Here
each partition has its own watermark, and the topic's is their minimum. Producers set the record time, so a partition's
watermark is the minimum time of its last few records, which prevents an outlier timestamp from advancing it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, unix_seconds
from pyspark.sql.types import StructType

from roadpace.functions.times import millis_between
from roadpace.operators.ordering import top_k_per_group
from roadpace.schemas import MESSAGE_KEY
from roadpace.sources.merge_table import MergeTable
from roadpace.streaming.runner import MicroBatch

_TAILS_SCHEMA = (
    "topic_partition long, topic_offset long, record_time timestamp, part int"
)


class PartitionProgress:
    """A sink that stores the message key and `record_time` of the last `tail_size` records in each topic partition.

    Results are unaffected by batch boundaries, replayed batches and restarts.
    """

    def __init__(self, spark: SparkSession, path: str, tail_size: int = 8) -> None:
        self._table = MergeTable(spark, path, "part")
        self._tail = tail_size
        self._table.create_if_missing(StructType.fromDDL(_TAILS_SCHEMA))

    def __call__(self, records_df: DataFrame, batch: MicroBatch) -> None:
        latest_df = self._tails(
            records_df.select(*MESSAGE_KEY, "record_time", lit(0).alias("part"))
        )
        self._table.merge(
            latest_df,
            lambda existing_df, updates_df: self._tails(
                existing_df.unionByName(updates_df).distinct()
            ),
            batch.name,
        )

    def report(self) -> DataFrame:
        """Return each partition's `last_offset`, its watermark (`reached`), its lag behind the leading partition
        (`behind_ms`), and whether it determines the low watermark (`holds_watermark`).
        """
        topic_window = Window.partitionBy("part")
        return (
            self._partitions()
            .withColumns(
                {
                    "behind_ms": millis_between(
                        "reached", F.max("reached").over(topic_window)
                    ),
                    "holds_watermark": col("reached")
                    == F.min("reached").over(topic_window),
                }
            )
            .drop("part")
        )

    def low_watermark(self, min_partitions: int = 1) -> int | None:
        """Return the low watermark in epoch seconds, or None until at least `min_partitions` partitions have records."""
        partition_count, watermark_seconds = (
            self._partitions().agg(count("*"), unix_seconds(F.min("reached"))).first()
        )
        return watermark_seconds if partition_count >= min_partitions else None

    def _partitions(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy("part", "topic_partition")
            .agg(
                F.max("topic_offset").alias("last_offset"),
                F.min("record_time").alias("reached"),
            )
        )

    def _tails(self, records_df: DataFrame) -> DataFrame:
        return top_k_per_group(
            records_df, "topic_partition", [desc("topic_offset")], self._tail
        ).drop("position")
