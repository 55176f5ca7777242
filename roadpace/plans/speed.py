"""Plans that train, inspect and compare the speed models."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, split

from roadpace import workspace
from roadpace.jobs import landed_files, promotion, training
from roadpace.models import experiments, forecasts, intervals
from roadpace.models.backtest import run_backtest
from roadpace.models.dictionary import index_name
from roadpace.models.features import (
    HOURLY_FEATURES,
    PER_SECOND_FEATURES,
    Examples,
    FeatureSet,
)
from roadpace.models.metrics import compute_regression_metrics
from roadpace.models.model import Model, fit_regression
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import (
    parse_complete_readings,
    parse_located_readings,
    parse_readings,
)
from roadpace.plans.dataset import (
    csv_lines,
    empty_if_no_training_data,
    observations,
    train_and_save_model,
    topic_messages,
)
from roadpace.schemas import LINE_KEY, MESSAGE_KEY, READING_FIELDS
from roadpace.sources.csv_files import scan_lines
from roadpace.sources.tables import read_snapshot

_PREDICTIONS_SCHEMA = "row_id long, speed_kmh double, prediction double"
_COEFFICIENTS_SCHEMA = "term string, coefficient double"
_SAVED_MODEL_SCHEMA = "feature string, slot int, dictionary_size long, stddev double, weight double, intercept double"
_TUNING_SCHEMA = "strength double, mix double, cv_rmse double, best boolean"
_INTERVALS_SCHEMA = "row_id long, type string, speed_kmh double, prediction double, lower_kmh double, upper_kmh double"
_CELL_FORECASTS_SCHEMA = "slot_start timestamp, cell_y int, cell_x int, split string, speed_kmh double, next_speed double, prediction double"
_HELD_OUT_LINES_SCHEMA = (
    "file_id long, line_no long, id string, event_time timestamp, speed_kmh double, predicted_speed double, "
    "congested int, probability double, predicted_congested int"
)
_TRIAL_SCHEMA = "model string, train_rows long, trial_rows long, rmse double, mae double, serving boolean, decided boolean"

# The test split spans buckets 80 to 99; those below this threshold calibrate the prediction intervals.
_CALIBRATION_SPLIT_THRESHOLD = 90


def _predict_held_out(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> DataFrame:
    trained = training.train_speed(
        observations(spark, data_dir),
        workspace.new_scratch_path(spark, "model"),
        features,
    )
    return trained.held_out_predictions().select("row_id", "speed_kmh", "prediction")


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def train_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the speed model, and return the actual and predicted speed of each held-out row."""
    return _predict_held_out(spark, data_dir, PER_SECOND_FEATURES)


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def train_speed_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `train_speed_job`, but with hourly features that generalize to future data and avoid test set leakage."""
    return _predict_held_out(spark, data_dir, HOURLY_FEATURES)


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def speed_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on position, hour and vehicle type, and predict each held-out row's speed."""
    trained = training.train_speed_forest(
        observations(spark, data_dir), workspace.new_scratch_path(spark, "model")
    )
    return trained.held_out_predictions().select("row_id", "speed_kmh", "prediction")


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def train_speed_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a regression with a weight per vehicle, type, hour and cell, and predict each held-out row."""
    trained = training.train_speed_wide(
        observations(spark, data_dir), workspace.new_scratch_path(spark, "model")
    )
    return trained.held_out_predictions().select("row_id", "speed_kmh", "prediction")


@empty_if_no_training_data("row_id long, speed_kmh double, prediction double")
def train_speed_crossed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `train_speed_wide_job`, plus cell-hour and type-hour feature crosses so rush hours can vary by cell and type."""
    history = observations(spark, data_dir)
    model_path = workspace.new_scratch_path(spark, "model")
    trained = training.train_speed_wide(history, model_path, training.CROSSED_FEATURES)
    return trained.held_out_predictions().select("row_id", "speed_kmh", "prediction")


@empty_if_no_training_data(_INTERVALS_SCHEMA)
def speed_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate 90% prediction intervals per vehicle type on half of the test rows, and apply them to the rest."""
    examples = Examples.from_history(
        observations(spark, data_dir), HOURLY_FEATURES
    ).spooled("bucket", "type")
    predictions = fit_regression(examples).predict(examples.test)
    is_calibration_row = col("bucket") < _CALIBRATION_SPLIT_THRESHOLD
    margins = intervals.compute_error_margins(
        predictions.filter(is_calibration_row), "type"
    )
    with_intervals = intervals.with_prediction_interval(
        predictions.filter(~is_calibration_row), margins
    )
    return with_intervals.select(
        "row_id", "type", "speed_kmh", "prediction", "lower_kmh", "upper_kmh"
    )


@empty_if_no_training_data(_TRIAL_SCHEMA)
def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the topic's earlier days, and promote the new model if it outperforms the saved one on the last day."""
    model_path = train_and_save_model(spark, data_dir, HOURLY_FEATURES)
    trial_results = promotion.retrain_and_promote(
        observations(spark, data_dir), topic_messages(spark, data_dir), model_path
    )
    return workspace.create_local_df(spark, map(astuple, trial_results), _TRIAL_SCHEMA)


@empty_if_no_training_data(_COEFFICIENTS_SCHEMA)
def speed_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and the coefficients of the scaled features, loaded from the saved model."""
    model = Model.load(
        spark, train_and_save_model(spark, data_dir, PER_SECOND_FEATURES)
    )
    coefficients = zip(model.scaler.features, model.predictor.weights, strict=True)
    return workspace.create_local_df(
        spark,
        [("intercept", model.predictor.intercept), *coefficients],
        _COEFFICIENTS_SCHEMA,
    )


@empty_if_no_training_data(_SAVED_MODEL_SCHEMA)
def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved per-second model with the hourly model, and return the reloaded parameters."""
    model_path = train_and_save_model(spark, data_dir, PER_SECOND_FEATURES)
    fit_regression(
        Examples.from_history(observations(spark, data_dir), HOURLY_FEATURES)
    ).save(model_path)
    model = Model.load(spark, model_path)
    dictionary_sizes = {
        index_name(field): size.rows for field, size in model.dictionary.sizes.items()
    }
    scaler, predictor = model.scaler, model.predictor
    rows = [
        (
            name,
            index,
            dictionary_sizes.get(name),
            scaler.stddev[index],
            predictor.weights[index],
            predictor.intercept,
        )
        for index, name in enumerate(scaler.features)
    ]
    return workspace.create_local_df(spark, rows, _SAVED_MODEL_SCHEMA)


@empty_if_no_training_data("topic_partition long, topic_offset long, prediction double")
def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved speed model and score the topic's scorable messages in batch."""
    model = Model.load(
        spark, train_and_save_model(spark, data_dir, PER_SECOND_FEATURES)
    )
    return model.score(parse_message_readings(topic_messages(spark, data_dir))).select(
        *MESSAGE_KEY, "prediction"
    )


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def speed_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the speed of every scorable row, including rows with no reported speed."""
    history = observations(spark, data_dir)
    model = fit_regression(Examples.from_history(history, PER_SECOND_FEATURES))
    return model.score(parse_readings(history)).select(
        "row_id", "speed_kmh", "prediction"
    )


@empty_if_no_training_data("split string, n long, rmse double, mae double, r2 double")
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared of the saved and reloaded speed model on the train and test splits."""
    examples = Examples.from_history(
        observations(spark, data_dir), PER_SECOND_FEATURES
    ).spooled()
    model_path = workspace.new_scratch_path(spark, "model")
    fit_regression(examples).save(model_path)
    return compute_regression_metrics(
        Model.load(spark, model_path).predict(examples.rows)
    )


@empty_if_no_training_data(
    "file_id long, line_no long, event_date date, id string, speed_kmh double, prediction double"
)
def score_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed files with the saved hourly model and write the results to a table partitioned by day."""
    scores = landed_files.backfill_scores(
        csv_lines(spark, data_dir),
        train_and_save_model(spark, data_dir, HOURLY_FEATURES),
        workspace.new_scratch_path(spark, "scores"),
    )
    return scores.select(*LINE_KEY, "event_date", "id", "speed_kmh", "prediction")


@empty_if_no_training_data(_TUNING_SCHEMA)
def speed_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validated RMSE of nine regularization settings; the best is refitted and saved."""
    tuning = training.tune_speed(
        observations(spark, data_dir), workspace.new_scratch_path(spark, "model")
    )
    rows = [
        (penalty.strength, penalty.mix, cv_rmse, penalty == tuning.best)
        for penalty, cv_rmse in tuning.errors.items()
    ]
    return workspace.create_local_df(spark, rows, _TUNING_SCHEMA)


@empty_if_no_training_data("left_out string, train_rmse double, test_rmse double")
def speed_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the speed model without each feature in turn, and report the train and test RMSE."""
    return experiments.ablate_features(
        Examples.from_history(observations(spark, data_dir), PER_SECOND_FEATURES)
    )


def speed_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly model by retraining daily on the trailing week and evaluating on the next day."""
    return run_backtest(parse_complete_readings(observations(spark, data_dir)))


def speed_models_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one regression per vehicle type, and return each model's weights and test RMSE."""
    models_path = workspace.new_scratch_path(spark, "models")
    training.train_speed_per_type(observations(spark, data_dir), models_path)
    weight_cols = [
        col("weights")[index].alias(f"w_{name}")
        for index, name in enumerate(experiments.PER_TYPE_FEATURES)
    ]
    return read_snapshot(spark, models_path).select(
        "type", "train_rows", "test_rows", *weight_cols, "test_rmse"
    )


@empty_if_no_training_data(f"{_PREDICTIONS_SCHEMA}, basis string, support long")
def speed_lookup_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out speeds with a baseline of mean speeds by location, vehicle type and hour."""
    return experiments.predict_lookup_baseline(
        parse_located_readings(observations(spark, data_dir))
    )


@empty_if_no_training_data("row_id long, next_speed double, prediction double")
def next_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next reported speed for each held-out reading from its position and motion."""
    examples = forecasts.build_next_speed_examples(
        parse_complete_readings(observations(spark, data_dir))
    )
    model = fit_regression(examples, label=forecasts.NEXT_SPEED)
    return model.predict(examples.test).select(
        "row_id", forecasts.NEXT_SPEED, "prediction"
    )


@empty_if_no_training_data(_CELL_FORECASTS_SCHEMA)
def cell_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each grid cell's mean speed in the next 15-minute window from every window that has readings."""
    return forecasts.forecast_cells(
        parse_located_readings(observations(spark, data_dir)),
        workspace.new_scratch_path(spark, "model"),
    )


@empty_if_no_training_data(_HELD_OUT_LINES_SCHEMA)
def holdout_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the speed and congestion models on the landed files, and return each held-out line's labels and predictions."""
    scratch_dir = workspace.new_scratch_path(spark, "holdout")
    history = scan_lines(csv_lines(spark, data_dir)).withColumn(
        "row_id", concat_ws(":", *LINE_KEY)
    )
    history = workspace.spool(history.select("row_id", *READING_FIELDS))
    training.train_speed(
        history, f"{scratch_dir}/speed-model", predictions_path=f"{scratch_dir}/speeds"
    )
    training.train_congestion(
        history,
        f"{scratch_dir}/congestion-model",
        predictions_path=f"{scratch_dir}/congestion",
    )
    speed_predictions = read_snapshot(spark, f"{scratch_dir}/speeds").withColumnRenamed(
        "prediction", "predicted_speed"
    )
    congestion_predictions = read_snapshot(
        spark, f"{scratch_dir}/congestion"
    ).selectExpr(
        "row_id", "congested", "probability", "prediction AS predicted_congested"
    )
    line_key_cols = [
        split("row_id", ":")[index].cast("long").alias(name)
        for index, name in enumerate(LINE_KEY)
    ]
    return speed_predictions.join(congestion_predictions, "row_id").select(
        *line_key_cols,
        *speed_predictions.columns[1:],
        *congestion_predictions.columns[1:],
    )
