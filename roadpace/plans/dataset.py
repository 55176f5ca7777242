"""Table readers for a dataset directory, and helpers shared by the named queries."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpace import workspace
from roadpace.models.features import Examples, FeatureSet, NothingToLearn
from roadpace.models.model import fit_classifier, fit_regression
from roadpace.sources import tables
from roadpace.sources.topics import FolderTopic
from roadpace.streaming.runner import Run

Query = Callable[[SparkSession, str], DataFrame]


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw historical readings."""
    return tables.read_history(spark, f"{data_dir}/observations.parquet")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly landed CSV data, one row per line."""
    return tables.read_lines(spark, f"{data_dir}/csv_lines.parquet")


def stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing points in the time-series store."""
    return tables.read_points(spark, f"{data_dir}/stored_points.parquet")


def point_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending writes to the time-series store."""
    return tables.read_point_writes(spark, f"{data_dir}/point_writes.parquet")


def repaired_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payloads that were re-fetched for some of the topic's messages."""
    return tables.read_repairs(spark, f"{data_dir}/repaired_bodies.parquet")


def road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the road network segments."""
    return tables.read_roads(spark, f"{data_dir}/road_segments.parquet")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's records as a batch DataFrame."""
    return _open_folder_topic(data_dir).read(spark)


def open_message_stream(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Run, str]:
    """Return a topic stream from the earliest offset, a runner that drains it, and a new scratch directory."""
    scratch_dir = workspace.new_scratch_path(spark, "stream")
    runner = Run(f"{scratch_dir}/checkpoint")
    return (
        _open_folder_topic(data_dir).subscribe(
            spark, runner.checkpoint, start="earliest"
        ),
        runner,
        scratch_dir,
    )


def run_stream_transform(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stream the whole topic through a stateless transform into a table, and return that table."""
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    transformed_df = transform(stream_df)
    runner.append_to(transformed_df, f"{scratch_dir}/rows").awaitTermination()
    return spark.read.schema(transformed_df.schema).parquet(f"{scratch_dir}/rows")


def train_and_save_model(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSet,
    classifier: str | None = None,
) -> str:
    """Fit the speed regression, or `classifier` if given, on historical data and return the saved model's path."""
    examples = Examples.from_history(observations(spark, data_dir), features)
    model = (
        fit_classifier(examples, classifier) if classifier else fit_regression(examples)
    )
    path = workspace.new_scratch_path(spark, "model")
    model.save(path)
    return path


def empty_if_no_training_data(schema: StructType | str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with `schema` when the training set is empty."""

    def decorator(query: Query) -> Query:
        @functools.wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NothingToLearn:
                return workspace.create_local_df(spark, [], schema)

        return wrapper

    return decorator


def _open_folder_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(f"{data_dir}/topic_messages.parquet")
