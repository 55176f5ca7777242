"""Replay historical data, landed files or repaired dead letters through the streaming pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from roadpace import workspace
from roadpace.jobs.training import train_speed
from roadpace.models.features import PER_SECOND_FEATURES, FeatureSet
from roadpace.models.model import Model
from roadpace.operators.messages import encode_entries, encode_messages
from roadpace.schemas import LINE_KEY, MESSAGE_KEY
from roadpace.sources.csv_files import scan_all_columns
from roadpace.sources.tables import read_partitioned, save_snapshot
from roadpace.sources.topics import FolderTopic, Topic
from roadpace.streaming.routing import select_dead_letters
from roadpace.streaming.runner import Run
from roadpace.streaming.scoring import score_messages, start_scoring
from roadpace.streaming.sinks import LineFileSink, PointTable, ParquetSink

_DEAD_LETTER_SCHEMA = (
    "topic_partition long, topic_offset long, record_time timestamp, value binary"
)


def publish_history(
    history: DataFrame,
    topic: Topic,
    timestamp_col: Column | None = None,
    extra_fields: Sequence[str] = (),
) -> None:
    """Publish every row, valid or not, as a JSON message timestamped with `timestamp_col` or the current time."""
    topic.publish(encode_messages(history, timestamp_col, extra_fields))


def publish_all_columns(
    lines: DataFrame,
    topic: Topic,
    rejects_path: str,
    timestamp_col: Column | None = None,
) -> None:
    """Publish each CSV line with every column in its file's header, including unknown columns.

    Lines with fewer values than their header are not published; they overwrite the snapshot at `rejects_path`.
    """
    parsed_df = scan_all_columns(lines)
    topic.publish(encode_entries(parsed_df.filter(~col("short")), timestamp_col))
    save_snapshot(
        parsed_df.filter("short").select(
            *LINE_KEY, "line", lit("short_line").alias("reason")
        ),
        rejects_path,
    )


def replay_dead_letters(
    dead_letters_path: str,
    repairs: DataFrame,
    model_path: str,
    sink: PointTable,
    unresolved_path: str,
) -> None:
    """Apply repaired payloads to stored dead letters, and write those that can now be scored to the sink.

    Each message keeps its original record time, so it only overwrites points from earlier messages and
    the replay is idempotent. Messages that still fail are saved with their reason as a snapshot at `unresolved_path`.
    """
    spark = repairs.sparkSession
    repaired_payloads = repairs.dropDuplicates(list(MESSAGE_KEY)).select(
        *MESSAGE_KEY, struct("value").alias("repair")
    )
    dead_letters = read_partitioned(spark, dead_letters_path, _DEAD_LETTER_SCHEMA).join(
        repaired_payloads, list(MESSAGE_KEY), "left"
    )
    payload = when(col("repair").isNotNull(), col("repair.value")).otherwise(
        col("value")
    )
    with workspace.cached(
        dead_letters.select(
            *MESSAGE_KEY, col("record_time").alias("timestamp"), payload.alias("value")
        )
    ) as messages:
        sink.add(score_messages(messages, Model.load(spark, model_path)), repaired=True)
        save_snapshot(select_dead_letters(messages), unresolved_path)


def replay_and_score(
    history: DataFrame, output_dir: str, features: FeatureSet = PER_SECOND_FEATURES
) -> DataFrame:
    """Train on the history, publish it, score the resulting stream into points, and return the scored rows.

    The scorer sees only the saved model and the messages, which also carry `row_id`, so its results
    can be checked for training/serving skew. All output is written under `output_dir`.
    """
    spark = history.sparkSession
    train_speed(history, f"{output_dir}/model", features)
    topic = FolderTopic(f"{output_dir}/topic")
    publish_history(history, topic, extra_fields=["row_id"])

    runner = Run(f"{output_dir}/checkpoint")
    scored_sink = ParquetSink(f"{output_dir}/scored")
    sinks = [
        scored_sink,
        LineFileSink(f"{output_dir}/points", f"{output_dir}/rejected"),
    ]
    messages = topic.subscribe(spark, runner.checkpoint, start="earliest")
    start_scoring(
        messages, f"{output_dir}/model", sinks, runner, extra_fields=["row_id"]
    ).awaitTermination()
    return scored_sink.read(spark)
