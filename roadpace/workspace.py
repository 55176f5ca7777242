"""Materialize intermediate results on shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpace.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when the
    application ends.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if context.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="roadpace-")
            files.delete_on_exit(spark, root)
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate the lineage. Suitable for aggregates and iterative algorithms."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table that is deleted when the application exits.

    Suitable for row-level data that is scanned several times and benefits from column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spool")
    rows.write.parquet(path)
    files.delete_on_exit(spark, path)
    spooled_df = spark.read.schema(rows.schema).parquet(path)
    spooled_df._spool_path = path
    return spooled_df


def release(dfs: Iterable[DataFrame]) -> None:
    """Delete the files behind DataFrames returned by `spool`, ignoring any others. Call only after the last read."""
    for df in dfs:
        if path := vars(df).pop("_spool_path", None):
            files.remove(df.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Blocks lost with an executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model weights, that needs no tasks to compute."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
