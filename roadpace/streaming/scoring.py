"""Apply a saved model to the live topic."""

import threading
from collections.abc import Sequence
from contextlib import nullcontext, suppress
from dataclasses import replace

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadpace import workspace
from roadpace.models.dictionary import CachedDictionary
from roadpace.models.model import Model
from roadpace.operators.messages import decode_messages
from roadpace.operators.readings import TYPED_FIELDS, is_scorable, parse_readings
from roadpace.schemas import MESSAGE_KEY
from roadpace.streaming.runner import MicroBatch, Run, Sink


def score_messages(
    messages: DataFrame,
    model: Model,
    extra_fields: Sequence[str] = (),
    on_unseen: str = "keep",
) -> DataFrame:
    """Return each scorable message as a typed reading with the model's output. Other messages are skipped.

    Scoring is stateless, so late and duplicate messages are scored like any other.
    """
    return _score_readings(_select_scorable(messages, extra_fields), model, on_unseen)


def start_scoring(
    messages: DataFrame,
    model: Model | str,
    sinks: Sequence[Sink],
    run: Run,
    extra_fields: Sequence[str] = (),
    on_unseen: str = "keep",
) -> StreamingQuery:
    """Score each micro-batch and write it to the sinks. `model` is a speed or congestion model, or a path loaded once."""
    loaded_model = (
        Model.load(messages.sparkSession, model) if isinstance(model, str) else model
    )
    dictionary = CachedDictionary(loaded_model.dictionary)

    def score_batch(readings: DataFrame, batch: MicroBatch) -> None:
        with workspace.cached(readings), dictionary.excerpt_for(
            readings
        ) as batch_dictionary:
            scored = _score_readings(
                readings, replace(loaded_model, dictionary=batch_dictionary), on_unseen
            )
            with workspace.cached(scored) if len(sinks) > 1 else nullcontext():
                for sink in sinks:
                    sink(scored, batch)

    query = run.each_batch(_select_scorable(messages, extra_fields), [score_batch])
    threading.Thread(
        target=_release_on_termination, args=(query, dictionary), daemon=True
    ).start()
    return query


def _release_on_termination(
    query: StreamingQuery, dictionary: CachedDictionary
) -> None:
    """Release the cached dictionary when the query terminates.

    Errors are suppressed because the caller reports query failures and a stopped session has nothing to release.
    """
    with suppress(Py4JError, PySparkException):
        try:
            query.awaitTermination()
        finally:
            dictionary.release()


def _select_scorable(messages: DataFrame, extra_fields: Sequence[str]) -> DataFrame:
    readings = parse_readings(decode_messages(messages, extra_fields)).filter(
        is_scorable()
    )
    return readings.select(*MESSAGE_KEY, "record_time", *extra_fields, *TYPED_FIELDS)


def _score_readings(readings: DataFrame, model: Model, on_unseen: str) -> DataFrame:
    scored = model.score(readings, on_unseen)
    return scored.select(
        *readings.columns,
        *[name for name in ("probability", "prediction") if name in scored.columns]
    )
