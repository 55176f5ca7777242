"""Promote a candidate speed model only if it outperforms the serving model on traffic unseen by both."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadpace import workspace
from roadpace.functions.times import utc_date
from roadpace.models import cohorts
from roadpace.models.features import SPEED, NothingToLearn
from roadpace.models.metrics import compute_regression_metrics
from roadpace.models.model import Model
from roadpace.operators.messages import decode_messages
from roadpace.operators.readings import parse_complete_readings, parse_located_readings

log = logging.getLogger(__name__)

# A candidate must lower the RMSE by more than this, so that rounding error never triggers a promotion.
MIN_GAIN_KMH = 0.001

# Smaller evaluation sets are inconclusive. Days below this share of the busiest day's rows are treated as noise.
MIN_EVAL_ROWS = 30
_MIN_SHARE_OF_BUSIEST_DAY = 0.1

_TRAINING_COLUMNS = ("event_time", "id", "type", "latitude", "longitude", SPEED)


@dataclass(frozen=True)
class ModelEvaluation:
    """Evaluation metrics for the 'current' or 'candidate' model, and whether it is serving afterwards.

    `decided` is false if the evaluation set was too small, in which case the current model is kept.
    """

    model: str
    train_rows: int
    trial_rows: int
    rmse: float
    mae: float
    serving: bool
    decided: bool


def promote_if_better(
    candidate: Model, model_path: str, eval_df: DataFrame, min_rows: int = MIN_EVAL_ROWS
) -> list[ModelEvaluation]:
    """Evaluate both models and save the candidate if it has the lower RMSE over at least `min_rows` rows.

    `eval_df` holds parsed readings with a speed. If it is empty, nothing is promoted and the result is an empty list.
    """
    models = {
        "current": Model.load(eval_df.sparkSession, model_path),
        "candidate": candidate,
    }
    if {model.label for model in models.values()} != {SPEED}:
        raise ValueError("both models must predict speed")
    current_predictions, candidate_predictions = (
        model.score(eval_df).select(lit(name).alias("model"), SPEED, "prediction")
        for name, model in models.items()
    )
    metrics = {
        row["model"]: row
        for row in compute_regression_metrics(
            current_predictions.union(candidate_predictions), by="model"
        ).collect()
    }
    if metrics.keys() != models.keys():
        return []

    rmse_gain = metrics["current"]["rmse"] - metrics["candidate"]["rmse"]
    has_enough_rows = metrics["current"]["n"] >= min_rows
    winner = "candidate" if has_enough_rows and rmse_gain > MIN_GAIN_KMH else "current"
    if winner == "candidate":
        candidate.with_report(
            trial={name: row.asDict() for name, row in metrics.items()}
        ).save(model_path)
    log.info(
        "the candidate gains %.3f km/h of RMSE, so the %s model serves",
        rmse_gain,
        winner,
    )
    return [
        ModelEvaluation(
            name,
            model.scaler.n,
            *(metrics[name][metric] for metric in ("n", "rmse", "mae")),
            name == winner,
            has_enough_rows
        )
        for name, model in models.items()
    ]


def retrain_and_promote(
    history: DataFrame,
    messages: DataFrame,
    model_path: str,
    eval_day: date | None = None,
    min_rows: int = MIN_EVAL_ROWS,
) -> list[ModelEvaluation]:
    """Retrain the hourly model on raw history plus messages before `eval_day`, and promote it if better on that day.

    `eval_day` defaults to the last day with significant traffic, since any producer can timestamp a message
    years ahead. Messages that duplicate a training reading are excluded from the evaluation set.
    """
    live_df = workspace.spool(
        parse_located_readings(decode_messages(messages)).select(
            *_TRAINING_COLUMNS, utc_date("record_time").alias("day")
        )
    )
    eval_day = eval_day or _find_last_busy_day(live_df)
    live_train_df = live_df.filter(col("day") < eval_day).drop("day")
    train_df = workspace.spool(
        parse_complete_readings(history)
        .select(*_TRAINING_COLUMNS)
        .unionByName(live_train_df)
    )
    candidate = cohorts.fit_hourly(
        workspace.checkpoint(cohorts.summarise_cohorts(train_df))
    )
    train_keys = train_df.select("id", "event_time").distinct()
    eval_df = live_df.filter(col("day") == eval_day).join(
        train_keys, ["id", "event_time"], "left_anti"
    )
    return promote_if_better(candidate, model_path, workspace.spool(eval_df), min_rows)


def _find_last_busy_day(live_df: DataFrame) -> date:
    daily_counts = workspace.checkpoint(live_df.groupBy("day").count())
    max_count = daily_counts.agg(F.max("count")).first()[0]
    if max_count is None:
        raise NothingToLearn(
            "the topic holds no complete, located message to try a model on"
        )
    return (
        daily_counts.filter(col("count") >= _MIN_SHARE_OF_BUSIEST_DAY * max_count)
        .agg(F.max("day"))
        .first()[0]
    )
