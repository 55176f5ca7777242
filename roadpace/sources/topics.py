"""Message topics backed by Kafka or by a folder of Parquet files with the same records.

Both produce rows of `topic_partition`, `topic_offset`, `timestamp` (the record time) and
`value` (the message body), so jobs are independent of the backend.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from roadpace import schemas
from roadpace.operators.lookup import LookupTable
from roadpace.sources import files
from roadpace.sources.tables import read_snapshot, save_snapshot

STARTING_OFFSETS = ("latest", "earliest")

# Default limits on micro-batch size when catching up on a backlog. A topic's options override them.
_KAFKA_DEFAULT_OPTIONS = {"maxOffsetsPerTrigger": "5000000"}
_FOLDER_DEFAULT_OPTIONS = {"maxBytesPerTrigger": str(2**30)}


def _validate_start(start: str) -> None:
    if start not in STARTING_OFFSETS:
        raise ValueError(f"start must be one of {STARTING_OFFSETS}, not {start!r}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger` or security settings.
    """

    servers: str
    name: str = schemas.TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, spark: SparkSession, checkpoint_path: str, start: str = "latest"
    ) -> DataFrame:
        """Stream the messages. Spark stores the starting offsets in the query's own checkpoint."""
        _validate_start(start)
        records_df = (
            spark.readStream.format("kafka")
            .options(
                **_KAFKA_DEFAULT_OPTIONS | self._connection(),
                subscribe=self.name,
                startingOffsets=start,
            )
            .load()
        )
        return records_df.select(
            col("partition").cast("long").alias("topic_partition"),
            col("offset").alias("topic_offset"),
            "timestamp",
            "value",
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's `value` without a key. Kafka sets the record time."""
        writer = messages.select("value").write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. `options`, such as `maxBytesPerTrigger`, are passed to the file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""
        return spark.read.schema(schemas.MESSAGES).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, checkpoint_path: str, start: str = "latest"
    ) -> DataFrame:
        """Stream the messages from the earliest offsets, or from the end offsets as of the first run.

        The end offsets are saved under `checkpoint_path`, so a restart resumes instead of skipping ahead again.
        """
        _validate_start(start)
        if not files.exists(spark, self.path):
            files.make_folder(spark, self.path)
        default_options = (
            {} if "maxFilesPerTrigger" in self.options else _FOLDER_DEFAULT_OPTIONS
        )
        reader = spark.readStream.schema(schemas.MESSAGES).options(
            **{**default_options, **self.options}
        )
        records_df = reader.parquet(self._stream_path(spark))
        if start == "earliest":
            return records_df
        offset_lookup = LookupTable.of(
            self._first_ends(spark, checkpoint_path), ["topic_partition"], "backlog"
        )
        end_offset = col("end_offset")
        is_new = end_offset.isNull() | (col("topic_offset") > end_offset)
        return (
            offset_lookup.join(records_df, ["end_offset"])
            .filter(is_new)
            .drop("end_offset")
        )

    def publish(self, messages: DataFrame) -> None:
        """Append rows of `value` and `timestamp`. Each Spark task writes to one topic partition."""
        spark = messages.sparkSession
        files.make_folder(spark, self.path)
        next_offset = 0
        if files.list_names(spark, self.path):
            next_offset = (
                self.read(spark).agg(F.max("topic_offset") + 1).first()[0] or 0
            )
        # The lower 33 bits of this ID are the row index within the Spark partition.
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records_df = messages.select(
            spark_partition_id().cast("long").alias("topic_partition"),
            (row_index + next_offset).alias("topic_offset"),
            "timestamp",
            "value",
        )
        records_df.write.mode("append").parquet(self.path)

    def _stream_path(self, spark: SparkSession) -> str:
        """Return the path to stream from. The file source needs a folder or glob, so a single file becomes a glob."""
        if files.is_file(spark, self.path):
            folder, separator, file_name = self.path.rpartition("/")
            return f"{folder}{separator}{{{file_name}}}"
        return self.path

    def _first_ends(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        snapshot_path = f"{checkpoint_path}/first-ends"
        if read_snapshot(spark, snapshot_path) is None:
            by_partition = self.read(spark).groupBy("topic_partition")
            end_offsets_df = by_partition.agg(
                F.max("topic_offset").alias("end_offset"), count("*").alias("backlog")
            )
            save_snapshot(end_offsets_df, snapshot_path)
        return read_snapshot(spark, snapshot_path)


Topic = KafkaTopic | FolderTopic


def open_topic(
    address: str, name: str = schemas.TOPIC, options: Mapping[str, str] | None = None
) -> Topic:
    """Open the topic `name` at `address`, which is either `kafka://host:port[,host:port]` or a folder path."""
    if address.startswith("kafka://"):
        return KafkaTopic(address.removeprefix("kafka://"), name, options or {})
    return FolderTopic(f"{address}/{name}", options or {})
