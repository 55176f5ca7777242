"""Model selection experiments for the speed and congestion models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from roadpace import workspace
from roadpace.functions.aggregates import rmse
from roadpace.functions.geo import CELL_COLUMNS, cell_columns
from roadpace.functions.times import utc_hour
from roadpace.models.features import (
    HOURLY_FEATURES,
    PER_SECOND_FEATURES,
    SPEED,
    Examples,
    NothingToLearn,
)
from roadpace.models.metrics import compute_confusion_matrix
from roadpace.models.model import Model, fit_classifier, fit_regression_from_moments
from roadpace.models.moments import Moments, moment_columns, compute_moments_by_group
from roadpace.models.regression import (
    LinearRegression,
    Penalty,
    fit_per_group,
    predict_with_slopes,
)
from roadpace.operators.lookup import LookupTable
from roadpace.operators.readings import is_training, with_split

PENALTY_GRID = tuple(
    Penalty(strength, mix) for strength in (0.03, 0.3, 3.0) for mix in (0.2, 0.5, 0.8)
)

PER_TYPE_FEATURES = ("latitude", "longitude", "hour")

# Grouping keys for the mean-speed lookup baseline, in fallback order from finest to coarsest.
_LOOKUP_LEVELS = {
    "cell_type_hour": (*CELL_COLUMNS, "type", "hour"),
    "cell_type": (*CELL_COLUMNS, "type"),
    "cell": CELL_COLUMNS,
}


@dataclass(frozen=True)
class TuningResult:
    """The cross-validated RMSE of each penalty, and the model refitted with the best penalty."""

    errors: dict[Penalty, float]
    best: Penalty
    model: Model


def tune_penalty(
    examples: Examples, grid: Sequence[Penalty] = PENALTY_GRID, folds: int = 5
) -> TuningResult:
    """Cross-validate the speed regression on the training rows, in one pass for the whole grid."""
    examples.features.check_label(SPEED)
    variables = [*examples.features.names, SPEED]
    fold_moments = compute_moments_by_group(
        examples.training, variables, col("bucket") % folds
    )
    if len(fold_moments) < folds:
        raise NothingToLearn(
            f"only {len(fold_moments)} of {folds} folds have training rows"
        )

    def compute_fold_rmse(penalty: Penalty, fold: int) -> float:
        train_moments = Moments.pool(
            moments for fold_id, moments in fold_moments.items() if fold_id != fold
        )
        return LinearRegression.fit(train_moments, penalty).rmse(
            train_moments, fold_moments[fold]
        )

    errors = {
        penalty: fmean(compute_fold_rmse(penalty, fold) for fold in fold_moments)
        for penalty in grid
    }
    best = min(errors, key=errors.get)
    model = fit_regression_from_moments(
        examples.dictionary, Moments.pool(fold_moments.values()), best
    )
    return TuningResult(
        errors,
        best,
        model.with_report(strength=best.strength, mix=best.mix, cv_rmse=errors[best]),
    )


def ablate_features(examples: Examples, penalty: Penalty = Penalty()) -> DataFrame:
    """Return the train and test RMSE of the full speed model and of each leave-one-feature-out refit."""
    feature_names = examples.features.names
    split_moments = compute_moments_by_group(
        examples.rows, [*feature_names, SPEED], col("split")
    )
    if "train" not in split_moments:
        raise NothingToLearn("no complete row falls on the training side of the split")

    results = []
    for left_out in ("none", *feature_names):
        variables = [name for name in (*feature_names, SPEED) if name != left_out]
        ablated_moments = {
            split: moments.select(variables) for split, moments in split_moments.items()
        }
        model = LinearRegression.fit(ablated_moments["train"], penalty)
        errors = {
            split: model.rmse(ablated_moments["train"], moments)
            for split, moments in ablated_moments.items()
        }
        results.append((left_out, errors["train"], errors.get("test")))
    schema = "left_out string, train_rmse double, test_rmse double"
    return workspace.create_local_df(examples.rows.sparkSession, results, schema)


def compare_classifiers(history: DataFrame) -> DataFrame:
    """Return test-set confusion matrices for both naive Bayes models and a majority-class baseline."""
    per_second = Examples.from_history(history, PER_SECOND_FEATURES).spooled(
        "event_time", "id", "type"
    )
    readings = per_second.rows.select(
        "row_id", "event_time", "id", "type", "latitude", "longitude", SPEED
    )
    hourly = Examples.from_readings(readings, HOURLY_FEATURES)
    multinomial = fit_classifier(per_second, "multinomial")
    gaussian = fit_classifier(hourly, "gaussian")

    class_counts = dict(
        zip(
            multinomial.predictor.classes, multinomial.predictor.class_rows, strict=True
        )
    )
    majority_class = int(class_counts.get(1, 0) > class_counts.get(0, 0))
    predictions = {
        "multinomial": multinomial.predict(per_second.test),
        "gaussian": gaussian.predict(hourly.test),
        "majority": per_second.test.withColumn("prediction", lit(majority_class)),
    }
    model_dfs = [
        df.select(lit(name).alias("model"), "congested", "prediction")
        for name, df in predictions.items()
    ]
    return compute_confusion_matrix(reduce(DataFrame.union, model_dfs), "model")


def _with_split_and_hour(readings: DataFrame) -> DataFrame:
    return with_split(readings).withColumn("hour", utc_hour("event_time"))


def fit_per_type(
    readings: DataFrame, min_rows: int = 30, penalty: Penalty = Penalty()
) -> DataFrame:
    """Fit a speed regression for each vehicle type with at least `min_rows` training rows, and report its test RMSE."""
    variables = [*PER_TYPE_FEATURES, SPEED]
    df = workspace.spool(
        _with_split_and_hour(readings).select("type", "split", *variables)
    )
    moments = df.filter(is_training()).groupBy("type").agg(*moment_columns(variables))
    coefficients = fit_per_group(
        moments.filter(col("n") >= min_rows), "type", variables, penalty
    )
    models = LookupTable.of(coefficients, ["type"], "train_rows")

    error = predict_with_slopes(PER_TYPE_FEATURES) - col(SPEED)
    test_metrics = (
        models.join(df.filter(~is_training()), ["intercept", "slopes"])
        .groupBy("type")
        .agg(count("*").alias("test_rows"), rmse(error).alias("test_rmse"))
    )
    return models.table.join(test_metrics, "type", "left").fillna(0, ["test_rows"])


def predict_lookup_baseline(
    located_readings: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Predict each test row's speed as the training mean of its finest group with at least `min_rows` rows."""
    finest_keys = _LOOKUP_LEVELS["cell_type_hour"]
    df = _with_split_and_hour(located_readings).withColumns(cell_columns())
    totals = workspace.checkpoint(
        df.filter(is_training())
        .groupBy(*finest_keys)
        .agg(count("*").alias("n"), F.sum(SPEED).alias("total"))
    )
    agg_exprs = [
        (F.sum("total") / F.sum("n")).alias("prediction"),
        F.sum("n").alias("support"),
    ]
    global_stats = totals.agg(*agg_exprs).first()
    if not global_stats["support"]:
        raise NothingToLearn(
            "no complete, located row falls on the training side of the split"
        )

    test_df = df.filter(~is_training()).select("row_id", SPEED, *finest_keys)
    for level, keys in _LOOKUP_LEVELS.items():
        means = totals.groupBy(*keys).agg(*agg_exprs).filter(col("support") >= min_rows)
        lookup_df = means.withColumn(
            level, struct("prediction", lit(level).alias("basis"), "support")
        )
        test_df = LookupTable.of(lookup_df, keys, "support").join(test_df, [level])
    global_fallback = struct(
        lit(global_stats["prediction"]).alias("prediction"),
        lit("all").alias("basis"),
        lit(global_stats["support"]).cast("long").alias("support"),
    )
    predictions = test_df.withColumn(
        "answer", coalesce(*_LOOKUP_LEVELS, global_fallback)
    )
    return predictions.select("row_id", SPEED, "answer.*")
