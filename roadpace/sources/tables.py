"""Readers and simple writers for the Parquet tables used by jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpace import schemas, workspace
from roadpace.sources import files
from roadpace.sources.versions import Versions


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read raw historical readings: `row_id` and the ten fields as strings."""
    return spark.read.schema(schemas.HISTORY).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table of CSV files, with one row per line."""
    return spark.read.schema(schemas.CSV_LINES).parquet(path)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.POINTS).parquet(path)


def read_point_writes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.POINT_WRITES).parquet(path)


def read_repairs(spark: SparkSession, path: str) -> DataFrame:
    """Read replacement message bodies, keyed by topic partition and offset."""
    return spark.read.schema(schemas.REPAIRS).parquet(path)


def read_roads(spark: SparkSession, path: str) -> DataFrame:
    """Read the road network, with one row per road segment between two junctions."""
    return spark.read.schema(schemas.ROAD_SEGMENTS).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if `path` does not exist yet."""
    if not files.exists(spark, path):
        return workspace.create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite).

    Rebalancing spreads a large partition across many tasks and writes a small one as a single file.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def save_snapshot(df: DataFrame, path: str) -> None:
    """Atomically replace the contents of the table at `path` with `df`."""
    version_log = Versions(df.sparkSession, path)
    write_id = version_log.new_write()
    df.write.parquet(f"{version_log.data}/{write_id}")
    version_log.commit({"write": write_id, "schema": df.schema.jsonValue()})


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest snapshot written by `save_snapshot`, or return None if there is none."""
    version_log = Versions(spark, path)
    if version_log.current is None:
        return None
    schema = StructType.fromJson(version_log.current["schema"])
    return spark.read.schema(schema).parquet(
        f"{version_log.data}/{version_log.current['write']}"
    )
