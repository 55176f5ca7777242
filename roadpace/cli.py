"""Run a vehicle telemetry job. Locations are any paths that Spark can read and write."""

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpace.jobs import (
    landed_files,
    point_store,
    promotion,
    replay,
    training,
    vehicle_counts,
)
from roadpace.models import exchange
from roadpace.models.dictionary import CATEGORIES, ON_UNSEEN_MODES, Dictionary
from roadpace.models.features import HOURLY_FEATURES, PER_SECOND_FEATURES
from roadpace.models.growth import GrowingDictionary
from roadpace.models.model import CLASSIFIERS, Model
from roadpace.models.regression import Penalty
from roadpace.operators import roads, routes
from roadpace.operators.messages import parse_message_readings, profile_payload_keys
from roadpace.operators.readings import (
    parse_complete_readings,
    is_complete,
    parse_located_readings,
)
from roadpace.operators.route_match import match_routes
from roadpace.plans.catalog import discover_queries
from roadpace.schemas import MEASURES, TOPIC
from roadpace.sources import csv_files, files, tables
from roadpace.sources.receivers import FolderReceiver, InfluxReceiver, Receiver
from roadpace.sources.topics import STARTING_OFFSETS, FolderTopic, Topic, open_topic
from roadpace.streaming import alerts, dashboards, routing, trips, unknown_fields
from roadpace.streaming.refresh import DailyRefresh
from roadpace.streaming.runner import Run
from roadpace.streaming.scoring import start_scoring
from roadpace.streaming.sinks import (
    LineFileSink,
    PointTable,
    ParquetSink,
    TimeSeriesStoreSink,
)

Option = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Namespace], None]

TOKEN_VARIABLE = "INFLUX_TOKEN"

_FEATURE_SETS = {"per-second": PER_SECOND_FEATURES, "hourly": HOURLY_FEATURES}
_DASHBOARDS = {
    "fleet-speed": dashboards.start_fleet_speed,
    "congestion-map": dashboards.start_congestion_map,
    "lag": dashboards.start_lag_monitor,
    "congestion-spells": alerts.start_spells,
}

_commands: dict[str, tuple[Command, Sequence[Option]]] = {}


def _required_option(flag: str, description: str) -> Option:
    return flag, {"required": True, "help": description}


def _optional_option(flag: str, description: str, **kwargs: Any) -> Option:
    return flag, {"help": description, **kwargs}


def _command(*options: Option) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        _commands[function.__name__.replace("_", "-")] = (function, options)
        return function

    return register


_FORMAT = _optional_option(
    "--format",
    "how the input is stored; in csv quoted values may span lines, in csv-lines every line is a record",
    choices=("csv", "csv-lines", "parquet"),
    default="csv",
)
_STRAY_AFTER = _optional_option(
    "--stray-after",
    "in csv, a quote that is open for more lines than this is a stray one",
    type=int,
)
_HISTORY_OPTIONS = (
    _required_option("--history", "raw readings: header CSV files or a Parquet table"),
    _FORMAT,
    _STRAY_AFTER,
)
_LANDED_OPTIONS = (
    _required_option("--landed", "header CSV files, or a Parquet table of their lines"),
    _FORMAT,
    _STRAY_AFTER,
)
_MODEL = _required_option("--model", "folder of the saved model")
_OUTPUT = _required_option("--output", "folder to write to")
_REJECTS = _required_option("--rejects", "folder for the rows that are set aside")
_WRITES = _required_option("--writes", "Parquet table of queued point writes")
_POINTS = _required_option("--points", "Parquet table of points")
_FEATURES = _optional_option(
    "--features", "feature list", choices=_FEATURE_SETS, default="per-second"
)
_ANY_FEATURES = _optional_option(
    "--features",
    "numbers and categories",
    nargs="+",
    choices=(*MEASURES, *CATEGORIES),
    default=training.WIDE_FEATURES,
)
_CROSSED_FEATURES = "--features", _ANY_FEATURES[1] | {
    "default": training.CROSSED_FEATURES
}
_MESSAGES = _required_option("--messages", "folder of the topic's records")
_PREDICTIONS = _optional_option(
    "--predictions", "folder for the held-out rows, label beside prediction"
)
_ROADS = _required_option("--roads", "Parquet table of road segments")
_LATENESS = _optional_option(
    "--lateness", "bound the state by ignoring messages later than this, e.g. '1 day'"
)
_TOPIC_OPTIONS = (
    _required_option(
        "--broker",
        "kafka://host:port[,host:port], or a folder that holds one folder per topic",
    ),
    _optional_option("--topic", "name of the topic", default=TOPIC),
    _optional_option(
        "--topic-option",
        "KEY=VALUE for Spark's connector; repeatable",
        action="append",
        default=[],
    ),
)
_STREAM_OPTIONS = (
    *_TOPIC_OPTIONS,
    _required_option("--checkpoint", "folder in which the job records its progress"),
    _optional_option(
        "--start",
        "where the very first run begins",
        choices=STARTING_OFFSETS,
        default="latest",
    ),
    _optional_option(
        "--every",
        "keep running at this interval, e.g. '5 seconds'; else stop when caught up",
    ),
)
_STORE_OPTIONS = (
    _optional_option(
        "--store",
        f"InfluxDB URL (token in ${TOKEN_VARIABLE}), or a folder that stands in for it",
    ),
    _optional_option("--org", "InfluxDB organisation"),
    _optional_option("--bucket", "InfluxDB bucket"),
)


@_command(
    *_HISTORY_OPTIONS,
    _MODEL,
    _FEATURES,
    _PREDICTIONS,
    _optional_option(
        "--strength", "strength of the penalty", type=float, default=Penalty.strength
    ),
    _optional_option(
        "--mix", "lasso share of the penalty", type=float, default=Penalty.mix
    ),
)
def train_speed(spark: SparkSession, args: Namespace) -> None:
    """Train and save the speed regression, and print its report."""
    features = _FEATURE_SETS[args.features]
    penalty = Penalty(args.strength, args.mix)
    _print_report(
        training.train_speed(
            _read_history(spark, args), args.model, features, penalty, args.predictions
        ).model.report
    )


@_command(
    *_HISTORY_OPTIONS,
    _MODEL,
    _ANY_FEATURES,
    _PREDICTIONS,
    _optional_option(
        "--penalty",
        "factor on the sum of squared weights",
        type=float,
        default=training.WIDE_PENALTY,
    ),
)
def train_speed_wide(spark: SparkSession, args: Namespace) -> None:
    """Train and save a speed regression with one weight per category value, and print its report."""
    history = _read_history(spark, args)
    _print_report(
        training.train_speed_wide(
            history, args.model, args.features, args.penalty, args.predictions
        ).model.report
    )


@_command(
    *_HISTORY_OPTIONS,
    _MODEL,
    _CROSSED_FEATURES,
    _PREDICTIONS,
    _optional_option(
        "--penalty",
        "factor on the squared weights",
        type=float,
        default=training.WIDE_CONGESTION_PENALTY,
    ),
)
def train_congestion_wide(spark: SparkSession, args: Namespace) -> None:
    """Train and save a congestion classifier with one weight per category value, and print its report."""
    history = _read_history(spark, args)
    result = training.train_congestion_wide(
        history, args.model, args.features, args.penalty, args.predictions
    )
    _print_report(result.model.report)


@_command(*_HISTORY_OPTIONS, _ANY_FEATURES, _OUTPUT)
def write_vectors(spark: SparkSession, args: Namespace) -> None:
    """Write the history with raw and scaled feature vectors for any MLlib estimator to a new directory."""
    training.build_vector_examples(
        _read_history(spark, args), args.features
    ).write.parquet(args.output)


@_command(
    _required_option("--indexer", "folder of a saved StringIndexerModel"),
    _required_option("--scaler", "folder of a saved StandardScalerModel"),
    _required_option(
        "--regression",
        "folder of a saved linear or logistic regression, or multinomial naive Bayes",
    ),
    _FEATURES,
    _MODEL,
)
def import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a saved MLlib indexer, scaler and predictor as the current model for scoring."""
    features = _FEATURE_SETS[args.features]
    exchange.import_model(
        spark, args.indexer, args.scaler, args.regression, features
    ).save(args.model)


@_command(
    _required_option("--pipeline", "folder of a PipelineModel that MLlib saved"), _MODEL
)
def import_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Import a saved MLlib pipeline as the current model, reading the feature list from the pipeline."""
    exchange.import_pipeline(spark, args.pipeline).save(args.model)


@_command(
    _required_option("--pipeline", "folder of a PipelineModel that MLlib saved"), _MODEL
)
def adopt_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Use a saved MLlib pipeline with arbitrary encoders and predictor as the current model, preserving its stages."""
    exchange.adopt_pipeline(spark, args.pipeline).save(args.model)


@_command(
    _MODEL,
    _required_option(
        "--export", "folder for the PipelineModel; an earlier export there is replaced"
    ),
)
def export_model(spark: SparkSession, args: Namespace) -> None:
    """Export the saved speed or congestion model as a PipelineModel of built-in MLlib stages."""
    exchange.export_model(Model.load(spark, args.model), args.export)


@_command(
    _MESSAGES,
    _OUTPUT,
    _optional_option(
        "--history",
        "raw readings for the first version; read only if there is none yet",
    ),
    _FORMAT,
    _STRAY_AFTER,
    _optional_option(
        "--through",
        "the last record date that is finished; else all are",
        type=date.fromisoformat,
    ),
)
def grow_dictionaries(spark: SparkSession, args: Namespace) -> None:
    """Add a dictionary version for each new record date, preserving existing indices."""
    dictionary = GrowingDictionary(spark, args.output)
    if args.history and not dictionary.names:
        dictionary.start(
            Dictionary.learn(parse_complete_readings(_read_history(spark, args)))
        )
    readings = parse_message_readings(FolderTopic(args.messages).read(spark)).filter(
        is_complete()
    )
    _print_report({"added": dictionary.extend(readings, args.through)})


@_command(_MESSAGES, _OUTPUT)
def list_payload_keys(spark: SparkSession, args: Namespace) -> None:
    """Write every payload key in the topic's messages, with its value types, to a new directory."""
    profile_payload_keys(FolderTopic(args.messages).read(spark)).write.parquet(
        args.output
    )


@_command(*_STREAM_OPTIONS, _OUTPUT)
def keep_unknown_fields(spark: SparkSession, args: Namespace) -> None:
    """Capture payload fields outside the ten-field schema in a table partitioned by record date."""
    unknown_fields.start_unknown_field_capture(
        _read_message_stream(spark, args), args.output, _stream_config_from_args(args)
    ).awaitTermination()


@_command(
    _required_option("--archive", "folder that archive wrote"),
    _required_option("--kept", "folder that keep-unknown-fields wrote"),
    _optional_option(
        "--field",
        "KEY=TYPE, such as lane=int; repeatable",
        action="append",
        required=True,
    ),
    _OUTPUT,
)
def adopt_fields(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive to a new directory, adding a typed column per given key, backfilled to its first occurrence."""
    field_types = dict(field.rsplit("=", 1) for field in args.field)
    archive_df = ParquetSink(args.archive).read(spark)
    unknown_fields_df = unknown_fields.read_unknown_fields(spark, args.kept)
    unknown_fields.with_promoted_fields(
        archive_df, unknown_fields_df, field_types
    ).write.parquet(args.output)


@_command(*_HISTORY_OPTIONS, _MODEL)
def train_speed_forest(spark: SparkSession, args: Namespace) -> None:
    """Train and save a random forest speed model, and print its report."""
    _print_report(
        training.train_speed_forest(_read_history(spark, args), args.model).model.report
    )


@_command(
    *_HISTORY_OPTIONS,
    _MODEL,
    _MESSAGES,
    _optional_option(
        "--trial-day",
        "record date to try the models on; else the last with real traffic",
        type=date.fromisoformat,
    ),
)
def promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain the speed model on the history and topic, and promote it if it beats the current one on the trial day."""
    messages = FolderTopic(args.messages).read(spark)
    evaluations = promotion.retrain_and_promote(
        _read_history(spark, args), messages, args.model, args.trial_day
    )
    _print_report([vars(evaluation) for evaluation in evaluations])


@_command(
    *_HISTORY_OPTIONS,
    _MODEL,
    _PREDICTIONS,
    _optional_option(
        "--method", "classifier", choices=CLASSIFIERS, default="multinomial"
    ),
)
def train_congestion(spark: SparkSession, args: Namespace) -> None:
    """Train and save a congestion classifier, and print its report."""
    result = training.train_congestion(
        _read_history(spark, args),
        args.model,
        args.method,
        predictions_path=args.predictions,
    )
    _print_report(result.model.report)


@_command(*_HISTORY_OPTIONS, _MODEL)
def tune_speed(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the hourly speed model's penalty and save the best model."""
    _print_report(
        training.tune_speed(_read_history(spark, args), args.model).model.report
    )


@_command(*_HISTORY_OPTIONS, _OUTPUT)
def train_per_type(spark: SparkSession, args: Namespace) -> None:
    """Save a table with one speed regression per vehicle type."""
    training.train_speed_per_type(_read_history(spark, args), args.output)


@_command(
    *_HISTORY_OPTIONS,
    *_TOPIC_OPTIONS,
    _optional_option("--clock", "fixed ISO send time", type=datetime.fromisoformat),
    _optional_option(
        "--all-columns",
        "send every column of the CSV headers, not only the ten fields",
        action="store_true",
    ),
    _optional_option(
        "--rejects", "with --all-columns, folder for the lines that are too short"
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish historical readings to the topic as JSON messages."""
    send_time = lit(args.clock) if args.clock else None
    if not args.all_columns:
        replay.publish_history(
            _read_history(spark, args), _topic_from_args(args), send_time
        )
    elif args.format != "parquet" and args.rejects:
        lines = csv_files.read_csv_lines(spark, args.history, **_csv_options(args))
        replay.publish_all_columns(
            lines, _topic_from_args(args), args.rejects, send_time
        )
    else:
        raise SystemExit("--all-columns needs CSV files and --rejects")


@_command(
    *_STREAM_OPTIONS,
    *_STORE_OPTIONS,
    _MODEL,
    _REJECTS,
    _optional_option("--lines", "folder for the points as text files"),
    _optional_option(
        "--point-table", "folder for a table of one point per vehicle and instant"
    ),
    _optional_option("--rows", "folder for a table of all scored messages"),
    _optional_option(
        "--at-write-time",
        "stamp lines with the wall clock, not the event time",
        action="store_true",
    ),
    _optional_option(
        "--on-unseen",
        "what to do with labels that the model does not know",
        choices=ON_UNSEEN_MODES,
        default="keep",
    ),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the topic with a saved model and write each prediction as a time-series point."""
    line_options = {"measurement": args.topic, "at_write_time": args.at_write_time}
    sinks = [
        args.store
        and TimeSeriesStoreSink(
            _create_receiver(spark, args), args.rejects, **line_options
        ),
        args.lines and LineFileSink(args.lines, args.rejects, **line_options),
        args.point_table and PointTable(args.point_table),
        args.rows and ParquetSink(args.rows),
    ]
    if not any(sinks):
        raise SystemExit(
            "name at least one of --store, --lines, --point-table and --rows"
        )
    messages = _read_message_stream(spark, args)
    enabled_sinks = list(filter(None, sinks))
    start_scoring(
        messages,
        args.model,
        enabled_sinks,
        _stream_config_from_args(args),
        on_unseen=args.on_unseen,
    ).awaitTermination()


@_command(*_HISTORY_OPTIONS, _OUTPUT, _FEATURES)
def rehearse(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline end to end on historical readings: train, publish, score and write points."""
    scored = replay.replay_and_score(
        _read_history(spark, args), args.output, _FEATURE_SETS[args.features]
    )
    _print_report({"scored": scored.count()})


@_command(
    *_STREAM_OPTIONS,
    *_HISTORY_OPTIONS,
    _OUTPUT,
    _optional_option(
        "--finish", "when caught up, score the messages still held", action="store_true"
    ),
    _optional_option(
        "--partitions",
        "how many the topic has, to wait for those not heard from yet",
        type=int,
        default=1,
    ),
)
def score_with_refresh(spark: SparkSession, args: Namespace) -> None:
    """Score the topic with a speed model that is retrained for each new day."""
    refresh = DailyRefresh(spark, args.output, partitions=args.partitions)
    refresh.start(
        _read_history(spark, args),
        _read_message_stream(spark, args),
        _stream_config_from_args(args),
    ).awaitTermination()
    if args.finish:
        refresh.finish()


@_command(
    _required_option("--letters", "folder that dead-letters wrote"),
    _required_option("--repairs", "Parquet table of replacement bodies"),
    _required_option(
        "--point-table", "the scorer's table of points; stop the scorer first"
    ),
    _MODEL,
    _REJECTS,
)
def replay_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Rescore dead letters with their repaired payloads, without creating duplicate points."""
    repairs = tables.read_repairs(spark, args.repairs)
    replay.replay_dead_letters(
        args.letters, repairs, args.model, PointTable(args.point_table), args.rejects
    )


@_command(*_STREAM_OPTIONS, _OUTPUT, _LATENESS)
def track_trips(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each vehicle's open and closed trips."""
    trips.start_trips(
        _read_message_stream(spark, args),
        args.output,
        _stream_config_from_args(args),
        args.lateness,
    ).awaitTermination()


@_command(*_HISTORY_OPTIONS, _ROADS, _OUTPUT)
def match_trips(spark: SparkSession, args: Namespace) -> None:
    """Map-match each trip to its most likely road segments and write them to a new directory."""
    readings = parse_located_readings(_read_history(spark, args))
    segments = tables.read_roads(spark, args.roads)
    match_routes(readings, segments).write.parquet(args.output)


@_command(
    *_HISTORY_OPTIONS,
    _ROADS,
    _OUTPUT,
    _optional_option(
        "--origin",
        "also find travel times from this LATITUDE LONGITUDE",
        type=float,
        nargs=2,
    ),
    _optional_option(
        "--closed",
        "with --origin, also find the delays if these segment ids close",
        type=int,
        nargs="+",
    ),
)
def road_speeds(spark: SparkSession, args: Namespace) -> None:
    """Write hourly speeds per road segment, and optionally travel times and closure delays, to a new directory."""
    if args.closed and not args.origin:
        raise SystemExit("--closed needs --origin")
    segments = tables.read_roads(spark, args.roads)
    roads.compute_segment_speeds(
        parse_located_readings(_read_history(spark, args)), segments
    ).write.parquet(f"{args.output}/speeds")
    speeds = spark.read.parquet(f"{args.output}/speeds")
    if args.origin:
        routes.compute_travel_times(segments, speeds, *args.origin).write.parquet(
            f"{args.output}/times"
        )
    if args.closed:
        closed_segments = segments.filter(segments.segment_id.isin(args.closed))
        routes.compute_closure_delays(
            segments, speeds, closed_segments, *args.origin
        ).write.parquet(f"{args.output}/delays")


@_command(*_STREAM_OPTIONS, _OUTPUT, _REJECTS)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic's complete readings, partitioned by event date, and quarantine the other messages."""
    routing.start_archive(
        _read_message_stream(spark, args),
        args.output,
        args.rejects,
        _stream_config_from_args(args),
    ).awaitTermination()


@_command(*_STREAM_OPTIONS, _OUTPUT)
def dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Write messages that cannot be scored to a dead-letter table, with the rejection reason."""
    routing.start_dead_letters(
        _read_message_stream(spark, args), args.output, _stream_config_from_args(args)
    ).awaitTermination()


@_command(*_STREAM_OPTIONS, _OUTPUT, _LATENESS)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the topic's readings, writing each distinct reading once."""
    query = routing.start_deduplication(
        _read_message_stream(spark, args),
        args.output,
        _stream_config_from_args(args),
        args.lateness,
    )
    query.awaitTermination()


@_command(("table", {"choices": _DASHBOARDS}), *_STREAM_OPTIONS, _OUTPUT, _LATENESS)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain the selected dashboard table."""
    _DASHBOARDS[args.table](
        _read_message_stream(spark, args),
        args.output,
        _stream_config_from_args(args),
        args.lateness,
    ).awaitTermination()


@_command(*_STREAM_OPTIONS, *_HISTORY_OPTIONS, _OUTPUT, _LATENESS)
def slowdowns(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of live speed per grid cell, flagging speeds far below the historical baseline."""
    messages = _read_message_stream(spark, args)
    history = _read_history(spark, args)
    dashboards.start_slowdowns(
        messages, history, args.output, _stream_config_from_args(args), args.lateness
    ).awaitTermination()


@_command(*_STREAM_OPTIONS, _MODEL, _OUTPUT)
def monitor_error(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of a saved speed or congestion model's hourly error on the topic."""
    messages = _read_message_stream(spark, args)
    dashboards.start_error_monitor(
        messages, args.model, args.output, _stream_config_from_args(args)
    ).awaitTermination()


@_command(*_STREAM_OPTIONS, _OUTPUT)
def vehicle_state(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each vehicle's latest reading."""
    dashboards.start_vehicle_state(
        _read_message_stream(spark, args), args.output, _stream_config_from_args(args)
    ).awaitTermination()


@_command(*_STREAM_OPTIONS, _OUTPUT)
def top_senders(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the ids that send the most messages to the topic."""
    dashboards.start_top_senders(
        _read_message_stream(spark, args), args.output, _stream_config_from_args(args)
    ).awaitTermination()


@_command(
    *_LANDED_OPTIONS,
    _OUTPUT,
    _REJECTS,
    _required_option("--checkpoint", "folder that remembers ingested files"),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest newly landed files into a typed table partitioned by date, quarantining invalid lines."""
    read_options = {"as_line_tables": args.format == "parquet", **_csv_options(args)}
    _print_report(
        landed_files.ingest(
            spark,
            args.landed,
            args.output,
            args.rejects,
            args.checkpoint,
            **read_options,
        )
    )


@_command(
    *_LANDED_OPTIONS,
    _OUTPUT,
    _optional_option("--history", "Parquet history to merge first"),
)
def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Upsert landed files into a table with one reading per vehicle and event time."""
    if args.history:
        landed_files.merge_history(
            tables.read_history(spark, args.history), args.output
        )
    landed_files.merge_lines(_read_landed_lines(spark, args), args.output)


@_command(*_LANDED_OPTIONS, _MODEL, _OUTPUT)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Score landed files with a saved model and write the results to a table partitioned by date."""
    landed_files.backfill_scores(
        _read_landed_lines(spark, args), args.model, args.output
    )


@_command(_WRITES, _OUTPUT, _REJECTS)
def export_points(spark: SparkSession, args: Namespace) -> None:
    """Export queued points to a new directory as line protocol text files."""
    point_store.export_lines(
        tables.read_point_writes(spark, args.writes), args.output, args.rejects
    )


@_command(_WRITES, *_STORE_OPTIONS, _REJECTS)
def deliver_points(spark: SparkSession, args: Namespace) -> None:
    """Deliver queued points to the time-series store."""
    writes = tables.read_point_writes(spark, args.writes)
    _print_report(
        vars(
            point_store.send_writes(writes, _create_receiver(spark, args), args.rejects)
        )
    )


@_command(
    _WRITES,
    _OUTPUT,
    _REJECTS,
    _optional_option("--points", "Parquet points to start a new store from"),
)
def merge_points(spark: SparkSession, args: Namespace) -> None:
    """Upsert queued writes into a point store table, using last-write-wins per point and field."""
    if args.points:
        point_store.create_store(tables.read_points(spark, args.points), args.output)
    point_store.apply_writes(
        tables.read_point_writes(spark, args.writes), args.output, args.rejects
    )


@_command(_POINTS, _OUTPUT)
def downsample(spark: SparkSession, args: Namespace) -> None:
    """Downsample points to one row per vehicle and minute."""
    point_store.downsample(tables.read_points(spark, args.points), args.output)


@_command(*_HISTORY_OPTIONS, _OUTPUT)
def sketch_vehicles(spark: SparkSession, args: Namespace) -> None:
    """Save mergeable sketches of the distinct vehicles per grid cell and date."""
    vehicle_counts.save_daily_summaries(
        parse_located_readings(_read_history(spark, args)), args.output
    )


@_command(
    (
        "name",
        {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "a name from list-queries",
        },
    ),
    _required_option("--data", "dataset folder"),
    _optional_option(
        "--output",
        "new folder for the result as Parquet; else its first rows are shown",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset directory."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


@_command()
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries with their descriptions."""
    for name, function in discover_queries().items():
        print(f"{name:<30}{function.__doc__.splitlines()[0]}")


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return tables.read_history(spark, args.history)
    return csv_files.read_csv_history(spark, args.history, **_csv_options(args))


def _read_landed_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return tables.read_lines(spark, args.landed)
    return csv_files.read_csv_lines(spark, args.landed, **_csv_options(args))


def _csv_options(args: Namespace) -> dict[str, Any]:
    return {"multiline": args.format == "csv", "stray_after": args.stray_after}


def _topic_from_args(args: Namespace) -> Topic:
    options = dict(option.split("=", 1) for option in args.topic_option)
    return open_topic(args.broker, args.topic, options)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _topic_from_args(args).subscribe(spark, args.checkpoint, args.start)


def _stream_config_from_args(args: Namespace) -> Run:
    return Run(args.checkpoint, args.every)


def _create_receiver(spark: SparkSession, args: Namespace) -> Receiver:
    if not args.store:
        raise SystemExit("name the store with --store")
    if not args.store.startswith(("http://", "https://")):
        return FolderReceiver(files.qualify_path(spark, args.store))
    token = os.environ.get(TOKEN_VARIABLE)
    if not (args.org and args.bucket and token):
        raise SystemExit(
            f"InfluxDB needs --org, --bucket and a token in ${TOKEN_VARIABLE}"
        )
    return InfluxReceiver(args.store, args.org, args.bucket, token)


def _print_report(report: object) -> None:
    print(json.dumps(report, indent=1))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadpace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (function, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(command=function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("roadpace").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName("roadpace")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    args.command(spark, args)
