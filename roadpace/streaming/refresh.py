"""Score the topic with a speed model that is retrained for every new day of record time."""

import logging
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from roadpace import workspace
from roadpace.functions.geo import has_valid_location
from roadpace.models import cohorts
from roadpace.models.dictionary import CachedDictionary
from roadpace.models.features import NothingToLearn
from roadpace.models.model import Model
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import (
    parse_complete_readings,
    is_complete,
    is_scorable,
)
from roadpace.schemas import CLOCK_TOLERANCE_SECONDS, MESSAGE_KEY
from roadpace.sources import files
from roadpace.sources.tables import read_snapshot, overwrite_partitions, save_snapshot
from roadpace.streaming.progress import PartitionProgress
from roadpace.streaming.routing import record_date
from roadpace.streaming.runner import MicroBatch, Run
from roadpace.streaming.sinks import ParquetSink

log = logging.getLogger(__name__)

_PREDICTIONS_SCHEMA = "topic_partition long, topic_offset long, model_date date, train_rows long, prediction double"
_READING_COLUMNS = ("event_time", "id", "type", "latitude", "longitude", "speed_kmh")


class DailyRefresh:
    """Manages daily model versions, their training data and their predictions under one folder.

    Each date's model is trained on the history and on messages recorded before that date, so no
    message leaks into its own prediction. Both inputs are stored only as cohort summaries, which keeps
    retraining cheap regardless of the size of the history.

    A date's messages are buffered until every topic partition is `grace` past the start of that date, so data from
    lagging partitions is included in training. The model is then fitted and scores the buffered messages. Set
    `partitions` to the expected partition count to also wait for partitions that have sent nothing yet. An idle
    partition blocks all later dates until `finish` is called. Messages whose record time is out of order by more
    than `grace` are scored, but are only used to train later versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace: timedelta = timedelta(seconds=CLOCK_TOLERANCE_SECONDS),
        partitions: int = 1,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._grace = grace
        self._partitions = partitions
        self._progress = PartitionProgress(spark, f"{folder}/progress")
        self._own_held: defaultdict[str, set[str]] = defaultdict(set)
        self._history_path = f"{folder}/history-cohorts"
        self._seen = ParquetSink(f"{folder}/message-cohorts", "record_date")
        self._held = ParquetSink(f"{folder}/held", "record_date")
        self._predictions = ParquetSink(f"{folder}/predictions", "model_date")
        self._serving: tuple[str, Model, CachedDictionary] | None = None

    def start(
        self, history: DataFrame, messages: DataFrame, run: Run
    ) -> StreamingQuery:
        """Summarise the raw history (on the first start only) and start the scoring query."""
        if read_snapshot(self._spark, self._history_path) is None:
            save_snapshot(
                cohorts.summarise_cohorts(parse_complete_readings(history)),
                self._history_path,
            )
        self._predictions.declare(
            workspace.create_local_df(self._spark, [], _PREDICTIONS_SCHEMA)
        )
        flags = (is_scorable() & has_valid_location()).alias(
            "usable"
        ), is_complete().alias("complete")
        readings = parse_message_readings(messages).select(
            *MESSAGE_KEY, "record_time", record_date(), *_READING_COLUMNS, *flags
        )
        return run.each_batch(readings, [self._remember, self._progress, self._score])

    def finish(self) -> None:
        """Score all buffered messages in date order. Call only when no earlier messages can arrive."""
        for day in self._waiting():
            self._release(day)
        self._retire()

    def model_path(self, day: str) -> str:
        return f"{self._folder}/models/{day}"

    def predictions(self) -> DataFrame:
        return self._predictions.read(self._spark)

    def _remember(self, readings: DataFrame, batch: MicroBatch) -> None:
        self._seen(
            cohorts.summarise_cohorts(
                readings.filter("usable AND complete"), by=["record_date"]
            ),
            batch,
        )

    def _score(self, readings: DataFrame, batch: MicroBatch) -> None:
        readings = readings.filter("usable").withColumn("arrived_in", lit(batch.name))
        versions = self._versions()
        day_col = col("record_date").cast("string")
        self._held(readings.filter(~day_col.isin(versions)), batch)
        for day in sorted(readings.agg(collect_set(day_col)).first()[0]):
            if day in versions:
                self._serve(day, readings.filter(day_col == day))
            else:
                self._own_held[day].add(
                    f"{self._held.path}/record_date={day}/batch={batch.name}"
                )

        pending_days = self._waiting()
        watermark = (
            self._progress.low_watermark(self._partitions) if pending_days else None
        )
        for pending_day in pending_days:
            release_time = (
                datetime.combine(date.fromisoformat(pending_day), time(), UTC)
                + self._grace
            )
            if watermark is None or watermark < release_time.timestamp():
                break
            self._release(pending_day)

    def _serve(self, day: str, readings: DataFrame) -> None:
        """Score with the date's model. The latest one in use is cached; older ones load on demand for late data."""
        if self._serving and day < self._serving[0]:
            self._predict(Model.load(self._spark, self.model_path(day)), readings)
            return
        if not self._serving or day > self._serving[0]:
            self._retire()
            model = Model.load(self._spark, self.model_path(day))
            self._serving = (day, model, CachedDictionary(model.dictionary))
        _, model, dictionary = self._serving
        with dictionary.excerpt_for(readings) as batch_dictionary:
            self._predict(replace(model, dictionary=batch_dictionary), readings)

    def _retire(self) -> None:
        if self._serving:
            self._serving[2].release()
        self._serving = None

    def _versions(self) -> list[str]:
        """Return the dates that have a committed model version."""
        days = files.list_names(self._spark, f"{self._folder}/models")
        return [
            day
            for day in days
            if files.list_names(self._spark, f"{self.model_path(day)}/commits")
        ]

    def _waiting(self) -> list[str]:
        buffered_days = {
            name.partition("=")[2]
            for name in files.list_names(self._spark, self._held.path)
        }
        return sorted(buffered_days - set(self._versions()))

    def _release(self, day: str) -> None:
        """Train the date's model, score its buffered messages and save the model.

        If interrupted before the save, this is retried. After the save, the files this run buffered can be deleted.
        """
        prior_cohorts = (
            self._seen.read(self._spark)
            .filter(col("record_date") < day)
            .drop("record_date")
        )
        try:
            model = cohorts.fit_hourly(
                read_snapshot(self._spark, self._history_path).unionByName(
                    prior_cohorts
                )
            )
        except NothingToLearn:
            log.warning(
                "nothing was known before %s, so its messages are not scored", day
            )
            return
        self._predict(
            model, self._held.read(self._spark).filter(col("record_date") == day)
        )
        model.save(self.model_path(day))
        for folder in self._own_held.pop(day, ()):
            files.remove(self._spark, folder)

    def _predict(self, model: Model, readings: DataFrame) -> None:
        """Write predictions partitioned by arrival batch, so a replayed batch overwrites its own output."""
        predictions_df = model.score(readings).select(
            *MESSAGE_KEY,
            col("record_date").alias("model_date"),
            lit(model.scaler.n).cast("long").alias("train_rows"),
            "prediction",
            col("arrived_in").alias("batch"),
        )
        overwrite_partitions(
            predictions_df, self._predictions.path, "model_date", "batch"
        )
