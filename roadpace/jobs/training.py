"""Train models on raw historical data, evaluate them, and save them with their evaluation reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadpace import workspace
from roadpace.models import experiments
from roadpace.models.features import (
    CONGESTED,
    HOURLY_FEATURES,
    PER_SECOND_FEATURES,
    PLACE_TIME_TYPE_FEATURES,
    SPEED,
    Examples,
    FeatureSet,
)
from roadpace.models.metrics import compute_confusion_matrix, compute_regression_metrics
from roadpace.models.model import (
    Model,
    fit_classifier,
    fit_regression,
    fit_speed_forest,
)
from roadpace.models.regression import Penalty
from roadpace.models.trees import Trees
from roadpace.models.vectors import VectorLayout, get_numeric_features
from roadpace.models.wide import fit_logistic, fit_ridge
from roadpace.operators.quality import describe
from roadpace.operators.readings import (
    SCORING_COLUMNS,
    parse_complete_readings,
    congestion_flag,
    all_not_null,
    is_training,
    parse_located_readings,
    with_split,
)
from roadpace.schemas import MEASURES
from roadpace.sources.tables import save_snapshot

log = logging.getLogger(__name__)

DEFAULT_FEATURES = {
    "multinomial": PER_SECOND_FEATURES,
    "gaussian": HOURLY_FEATURES,
    "logistic": HOURLY_FEATURES,
    "tree": PLACE_TIME_TYPE_FEATURES,
    "forest": PLACE_TIME_TYPE_FEATURES,
}

WIDE_FEATURES = ("id", "type", "hour", "cell")
CROSSED_FEATURES = (*WIDE_FEATURES, "cell_hour", "type_hour")
WIDE_PENALTY = 10.0
WIDE_CONGESTION_PENALTY = 3.0


@dataclass(frozen=True)
class TrainingResult:
    """A saved model, and the examples it was trained and tested on."""

    model: Model
    examples: Examples

    def held_out_predictions(self) -> DataFrame:
        return self.model.predict(self.examples.test)


def train_speed(
    history: DataFrame,
    model_path: str,
    features: FeatureSet = PER_SECOND_FEATURES,
    penalty: Penalty = Penalty(),
    predictions_path: str | None = None,
) -> TrainingResult:
    """Fit the speed regression on the history's complete rows and save it as the current model at `model_path`.

    The report contains summary statistics for those rows, and RMSE, MAE and R-squared for the train and test
    splits. Actual and predicted speeds for the test rows overwrite the snapshot at `predictions_path`, if given.
    """
    features.check_label(SPEED)
    examples = Examples.stored_from_history(
        history, features, *MEASURES, *_prediction_key_columns(predictions_path)
    )
    model = fit_regression(examples, penalty)
    summary_columns = list(dict.fromkeys((*MEASURES, CONGESTED, *features.names)))
    model = model.with_report(
        summary=_collect_as_dict(describe(examples.rows, summary_columns)),
        errors=_collect_as_dict(
            compute_regression_metrics(model.predict(examples.rows))
        ),
    )
    return _saved(model, examples, model_path, predictions_path)


def train_speed_forest(
    history: DataFrame, model_path: str, features: FeatureSet = PLACE_TIME_TYPE_FEATURES
) -> TrainingResult:
    """Fit a random forest speed regressor and save it as the current model at `model_path`.

    It is served by the same scorer as the linear model. The report contains RMSE, MAE and R-squared
    for the train and test splits, and feature importances.
    """
    features.check_label(SPEED)
    examples = Examples.stored_from_history(history, features)
    model = fit_speed_forest(examples)
    model = model.with_report(
        errors=_collect_as_dict(
            compute_regression_metrics(model.predict(examples.rows))
        ),
        importances=model.predictor.importances(features.names),
    )
    return _saved(model, examples, model_path)


def train_speed_wide(
    history: DataFrame,
    model_path: str,
    features: Sequence[str] = WIDE_FEATURES,
    penalty: float = WIDE_PENALTY,
    predictions_path: str | None = None,
) -> TrainingResult:
    """Fit a ridge regression of speed on one-hot encoded categorical features and numeric features.

    The model is trained on complete training rows with a location, and saved as the current model at `model_path`
    for the same scorer to serve. The report contains the number of weights, and RMSE, MAE and R-squared for the
    train and test splits.
    """
    df, numeric_features, layout = _prepare_wide_features(history, features, SPEED)
    dictionary, regressor = fit_ridge(df.filter(is_training()), layout, SPEED, penalty)

    examples = Examples(dictionary.index(df), numeric_features, dictionary)
    model = Model(dictionary, layout.scaler, regressor, SPEED)
    model = model.with_report(
        weights=layout.size,
        errors=_collect_as_dict(
            compute_regression_metrics(model.predict(examples.rows))
        ),
    )
    return _saved(model, examples, model_path, predictions_path)


def train_congestion_wide(
    history: DataFrame,
    model_path: str,
    features: Sequence[str] = CROSSED_FEATURES,
    penalty: float = WIDE_CONGESTION_PENALTY,
    predictions_path: str | None = None,
) -> TrainingResult:
    """Like `train_speed_wide`, but fit a logistic regression that predicts congestion.

    The report contains the number of weights, and the confusion matrix and accuracy on the test split.
    """
    df, numeric_features, layout = _prepare_wide_features(history, features, CONGESTED)
    dictionary, classifier = fit_logistic(df.filter(is_training()), layout, penalty)

    examples = Examples(dictionary.index(df), numeric_features, dictionary)
    model = Model(dictionary, layout.scaler, classifier, CONGESTED)
    model = model.with_report(
        weights=layout.size,
        **_collect_as_dict(
            compute_confusion_matrix(model.predict(examples.test), "split")
        )
    )
    return _saved(model, examples, model_path, predictions_path)


def _prepare_wide_features(
    history: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, FeatureSet, VectorLayout]:
    """Return a wide model's materialized input rows, numeric features, and vector layout fitted on the train split."""
    numeric_features = FeatureSet(tuple(get_numeric_features(features)))
    numeric_features.check_label(label)
    required_columns = dict.fromkeys(
        ("row_id", "split", *SCORING_COLUMNS, label, *numeric_features.names)
    )
    labelled_df = with_split(parse_located_readings(history)).withColumn(
        CONGESTED, congestion_flag()
    )
    df = workspace.spool(
        labelled_df.filter(all_not_null(*numeric_features.names)).select(
            *required_columns
        )
    )
    return df, numeric_features, VectorLayout.learn(df.filter(is_training()), features)


def build_vector_examples(history: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the split, labels and feature vectors of each complete row with a location.

    The vector layout and scaling are fitted on the train split.
    """
    df = workspace.spool(
        with_split(parse_located_readings(history)).withColumn(
            CONGESTED, congestion_flag()
        )
    )
    examples = VectorLayout.learn(df.filter(is_training()), features).with_vectors(df)
    return examples.select(
        "row_id", "split", SPEED, CONGESTED, "features", "scaled_features"
    )


def train_congestion(
    history: DataFrame,
    model_path: str,
    method: str = "multinomial",
    features: FeatureSet | None = None,
    predictions_path: str | None = None,
) -> TrainingResult:
    """Fit a congestion classifier and save it as the current model at `model_path`.

    The report contains the confusion matrix and accuracy on the test split, plus feature importances for
    tree-based models and decision rules for a single tree. Labels and predictions for the test rows
    overwrite the snapshot at `predictions_path`, if given.
    """
    features = features or DEFAULT_FEATURES[method]
    features.check_label(CONGESTED)
    examples = Examples.stored_from_history(
        history, features, *_prediction_key_columns(predictions_path)
    )
    model = fit_classifier(examples, method)
    model = model.with_report(
        **_collect_as_dict(
            compute_confusion_matrix(model.predict(examples.test), "split")
        )
    )
    if isinstance(model.predictor, Trees):
        model = model.with_report(
            importances=model.predictor.importances(features.names)
        )
    if method == "tree":
        model = model.with_report(rules=model.predictor.rules(features.names))
    return _saved(model, examples, model_path, predictions_path)


def tune_speed(
    history: DataFrame, model_path: str, features: FeatureSet = HOURLY_FEATURES
) -> experiments.TuningResult:
    """Select the regularization penalty by cross-validation, and save the model refitted with it."""
    tuning = experiments.tune_penalty(Examples.from_history(history, features))
    tuning.model.save(model_path)
    log.info("saved the model with %s at %s", tuning.best, model_path)
    return tuning


def train_speed_per_type(history: DataFrame, models_path: str) -> None:
    """Fit one speed regression per vehicle type and save the models as a table."""
    save_snapshot(
        experiments.fit_per_type(parse_complete_readings(history)), models_path
    )


def _prediction_key_columns(predictions_path: str | None) -> tuple[str, ...]:
    """Return the columns that link a saved prediction to its reading, or none if predictions are not saved."""
    return ("id", "event_time") if predictions_path else ()


def _collect_as_dict(df: DataFrame) -> dict[str, dict]:
    """Collect a small DataFrame into a dict that maps its first column to the remaining columns."""
    return {
        key: dict(zip(df.columns[1:], values, strict=True))
        for key, *values in df.collect()
    }


def _saved(
    model: Model, examples: Examples, path: str, predictions_path: str | None = None
) -> TrainingResult:
    model.save(path)
    log.info("saved a model of %s at %s: %s", model.label, path, model.report)
    result = TrainingResult(model, examples)
    if predictions_path:
        predictions = result.held_out_predictions()
        output_columns = [
            name
            for name in ("probability", "prediction")
            if name in predictions.columns
        ]
        save_snapshot(
            predictions.select(
                "row_id",
                *_prediction_key_columns(predictions_path),
                model.label,
                *output_columns
            ),
            predictions_path,
        )
    return result
