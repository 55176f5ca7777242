"""Streaming scoring and aggregation queries that process the whole topic and then read back the output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roadpace import workspace
from roadpace.functions.geo import has_valid_location
from roadpace.jobs.point_store import read_received_points
from roadpace.jobs.replay import replay_and_score, replay_dead_letters
from roadpace.models.features import HOURLY_FEATURES, PER_SECOND_FEATURES
from roadpace.plans.dataset import (
    empty_if_no_training_data,
    open_message_stream,
    observations,
    repaired_bodies,
    train_and_save_model,
    run_stream_transform,
)
from roadpace.schemas import MEASURES, MESSAGE_KEY, POINT_KEY, POINTS
from roadpace.sources.merge_table import MergeTable
from roadpace.sources.receivers import FolderReceiver
from roadpace.sources.tables import read_snapshot
from roadpace.streaming import alerts, dashboards, routing, trips
from roadpace.streaming.runner import Run
from roadpace.streaming.scoring import start_scoring
from roadpace.streaming.sinks import (
    LineFileSink,
    PointTable,
    ParquetSink,
    TimeSeriesStoreSink,
)

_MESSAGE_KEY_SCHEMA = "topic_partition long, topic_offset long"
_REPLAY_SCHEMA = f"vehicle string, point_time timestamp, {_MESSAGE_KEY_SCHEMA}, speed_kmh double, prediction double, repaired boolean"
_MEASURES_SCHEMA = ", ".join(f"{name} double" for name in MEASURES)


def _run_stream_to_table(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> DataFrame:
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    start(stream_df, path=f"{scratch_dir}/table", run=runner).awaitTermination()
    table = MergeTable(spark, f"{scratch_dir}/table")
    return table.read().drop(table.partition_by)


def _score_topic(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    scored_sink = ParquetSink(f"{scratch_dir}/scored")
    start_scoring(stream_df, model_path, [scored_sink], runner).awaitTermination()
    return scored_sink.read(spark)


@empty_if_no_training_data(
    f"{_MESSAGE_KEY_SCHEMA}, record_time timestamp, event_time timestamp, id string, type string, {_MEASURES_SCHEMA}, prediction double"
)
def score_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the saved speed model, write one point per message, and return the scored rows."""
    model_path = train_and_save_model(spark, data_dir, PER_SECOND_FEATURES)
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    scored_sink = ParquetSink(f"{scratch_dir}/scored")
    sinks = [
        scored_sink,
        LineFileSink(f"{scratch_dir}/points", f"{scratch_dir}/rejected"),
    ]
    start_scoring(stream_df, model_path, sinks, runner).awaitTermination()
    return scored_sink.read(spark)


@empty_if_no_training_data(POINTS)
def stream_store_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic, send the points to a file-based stub of the time-series store, and read them back."""
    model_path = train_and_save_model(spark, data_dir, HOURLY_FEATURES)
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    receiver = FolderReceiver(f"{scratch_dir}/inbox")
    start_scoring(
        stream_df,
        model_path,
        [TimeSeriesStoreSink(receiver, f"{scratch_dir}/rejected")],
        runner,
    ).awaitTermination()
    return read_received_points(spark, receiver)


@empty_if_no_training_data(
    "row_id long, id string, event_time timestamp, speed_kmh double, prediction double"
)
def replay_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on historical data: train, publish, score the stream and write points."""
    scored_df = replay_and_score(
        observations(spark, data_dir), workspace.new_scratch_path(spark, "replay")
    )
    return scored_df.select(
        col("row_id").cast("long"), "id", "event_time", "speed_kmh", "prediction"
    )


@empty_if_no_training_data(
    f"{_MESSAGE_KEY_SCHEMA}, id string, speed_kmh double, prediction double"
)
def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable message's actual speed and the saved hourly model's prediction."""
    scored_df = _score_topic(
        spark, data_dir, train_and_save_model(spark, data_dir, HOURLY_FEATURES)
    )
    return scored_df.select(*MESSAGE_KEY, "id", "speed_kmh", "prediction")


@empty_if_no_training_data(
    f"{_MESSAGE_KEY_SCHEMA}, id string, probability double, prediction int"
)
def stream_congestion_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved congestion classifier's prediction for each scorable message with a valid location."""
    scored_df = _score_topic(
        spark,
        data_dir,
        train_and_save_model(spark, data_dir, PER_SECOND_FEATURES, "multinomial"),
    )
    return scored_df.filter(has_valid_location()).select(
        *MESSAGE_KEY, "id", "probability", "prediction"
    )


@empty_if_no_training_data(
    "hour_start timestamp, messages long, mean_speed double, mean_prediction double, rmse double, mae double"
)
def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-hour error metrics for the saved hourly model on live messages."""
    model_path = train_and_save_model(spark, data_dir, HOURLY_FEATURES)
    return _run_stream_to_table(
        spark, data_dir, partial(dashboards.start_error_monitor, model_path=model_path)
    )


@empty_if_no_training_data(
    "hour_start timestamp, messages long, true_pos long, false_pos long, false_neg long, true_neg long, accuracy double"
)
def stream_congestion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-hour confusion matrix and accuracy for the saved Gaussian classifier on live messages."""
    model_path = train_and_save_model(spark, data_dir, HOURLY_FEATURES, "gaussian")
    return _run_stream_to_table(
        spark, data_dir, partial(dashboards.start_error_monitor, model_path=model_path)
    )


@empty_if_no_training_data(_REPLAY_SCHEMA)
def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic, replay its dead letters with repaired payloads, and return all points."""
    model_path = train_and_save_model(spark, data_dir, PER_SECOND_FEATURES)
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    sink = PointTable(f"{scratch_dir}/points")
    start_scoring(stream_df, model_path, [sink], runner).awaitTermination()
    routing.start_dead_letters(
        stream_df, f"{scratch_dir}/letters", Run(f"{scratch_dir}/letters-checkpoint")
    ).awaitTermination()
    replay_dead_letters(
        f"{scratch_dir}/letters",
        repaired_bodies(spark, data_dir),
        model_path,
        sink,
        f"{scratch_dir}/still-dead",
    )
    return sink.read(spark).select(
        *POINT_KEY, *MESSAGE_KEY, "speed_kmh", "prediction", "repaired"
    )


def stream_open_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream into per-vehicle trips, which stay open until five minutes of inactivity."""
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    trips.start_trips(stream_df, f"{scratch_dir}/trips", runner).awaitTermination()
    return trips.read_trips(spark, f"{scratch_dir}/trips")


def stream_speed_vs_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live speed with the historical baseline for its cell and hour."""
    return run_stream_transform(
        spark,
        data_dir,
        partial(routing.against_usual, history=observations(spark, data_dir)),
    )


def stream_cell_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's live speed in ten-minute windows, flagging those below half the historical baseline."""
    return _run_stream_to_table(
        spark,
        data_dir,
        partial(dashboards.start_slowdowns, history=observations(spark, data_dir)),
    )


def stream_window_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide speed and congestion in two-second windows."""
    return _run_stream_to_table(spark, data_dir, dashboards.start_fleet_speed)


def stream_cell_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a congestion map over sliding event-time windows, excluding stale and future-dated readings."""
    return _run_stream_to_table(spark, data_dir, dashboards.start_congestion_map)


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest known position, speed and congestion flag."""
    return _run_stream_to_table(spark, data_dir, dashboards.start_vehicle_state)


def stream_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-hour quantiles of ingestion lag, the time readings took to reach the topic."""
    return _run_stream_to_table(spark, data_dir, dashboards.start_lag_monitor)


def stream_top_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's heavy-hitter ids without keeping a count for every vehicle."""
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    dashboards.start_top_senders(
        stream_df, f"{scratch_dir}/senders", runner
    ).awaitTermination()
    return read_snapshot(spark, f"{scratch_dir}/senders")


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per vehicle congestion episode lasting at least 30 seconds."""
    stream_df, runner, scratch_dir = open_message_stream(spark, data_dir)
    alerts.start_spells(stream_df, f"{scratch_dir}/spells", runner).awaitTermination()
    return alerts.read_alerts(spark, f"{scratch_dir}/spells")
