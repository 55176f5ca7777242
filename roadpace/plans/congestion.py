"""Queries that train, inspect and compare congestion classifiers."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpace import workspace
from roadpace.jobs.training import (
    TrainingResult,
    train_congestion,
    train_congestion_wide,
)
from roadpace.models import exchange, experiments
from roadpace.models.features import HOURLY_FEATURES, PER_SECOND_FEATURES, Examples
from roadpace.models.model import Model, fit_classifier
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import parse_readings
from roadpace.plans.dataset import (
    empty_if_no_training_data,
    observations,
    train_and_save_model,
    run_stream_transform,
)
from roadpace.schemas import MESSAGE_KEY

_PREDICTIONS_SCHEMA = "row_id long, congested int, probability double, prediction int"
_PARAMETERS_SCHEMA = (
    "congested int, feature string, class_rows long, log_prior double, log_theta double"
)


def _trained(spark: SparkSession, data_dir: str, method: str) -> TrainingResult:
    return train_congestion(
        observations(spark, data_dir),
        workspace.new_scratch_path(spark, "classifier"),
        method,
    )


def _predict_test_set(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    predictions_df = _trained(spark, data_dir, method).held_out_predictions()
    return predictions_df.select("row_id", "congested", "probability", "prediction")


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def train_congestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the multinomial naive Bayes classifier, and return its test set predictions."""
    return _predict_test_set(spark, data_dir, "multinomial")


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def congestion_gaussian_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with Gaussian naive Bayes, which supports negative feature values."""
    return _predict_test_set(spark, data_dir, "gaussian")


@empty_if_no_training_data("row_id long, congested int, probability double")
def congestion_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict congestion probabilities for the test set with L2-regularised logistic regression."""
    return _predict_test_set(spark, data_dir, "logistic").drop("prediction")


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def congestion_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with a random forest, which can capture local congestion and rush hours."""
    return _predict_test_set(spark, data_dir, "forest")


@empty_if_no_training_data(_PREDICTIONS_SCHEMA)
def train_congestion_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier with a weight per vehicle and per cell and hour, and classify the test set."""
    training_result = train_congestion_wide(
        observations(spark, data_dir), workspace.new_scratch_path(spark, "classifier")
    )
    return training_result.held_out_predictions().select(
        "row_id", "congested", "probability", "prediction"
    )


@empty_if_no_training_data(
    "row_id long, split string, congested int, leaf int, probability double"
)
def congestion_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small tree on location, hour and type, and return each complete row's leaf and its congestion rate."""
    training_result = _trained(spark, data_dir, "tree")
    predictions_df = training_result.model.predict(training_result.examples.rows)
    return predictions_df.select("row_id", "split", "congested", "leaf", "probability")


@empty_if_no_training_data(_PARAMETERS_SCHEMA)
def congestion_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multinomial classifier's priors and feature weights, loaded from the saved model."""
    model = Model.load(
        spark, train_and_save_model(spark, data_dir, PER_SECOND_FEATURES, "multinomial")
    )
    naive_bayes = model.predictor
    rows = [
        (
            label,
            feature,
            naive_bayes.class_rows[class_idx],
            naive_bayes.log_prior[class_idx],
            naive_bayes.log_theta[class_idx][feature_idx],
        )
        for class_idx, label in enumerate(naive_bayes.classes)
        for feature_idx, feature in enumerate(model.scaler.features)
    ]
    return workspace.create_local_df(spark, rows, _PARAMETERS_SCHEMA)


@empty_if_no_training_data("row_id long, probability double, prediction int")
def congestion_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all scorable rows with the multinomial classifier, including those with no reported speed."""
    history_df = observations(spark, data_dir)
    model = fit_classifier(
        Examples.from_history(history_df, PER_SECOND_FEATURES), "multinomial"
    )
    return model.score(parse_readings(history_df)).select(
        "row_id", "probability", "prediction"
    )


@empty_if_no_training_data(
    "topic_partition long, topic_offset long, probability double, prediction int"
)
def congestion_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Gaussian classifier as a Spark ML pipeline, and score the stream using only built-in stages."""
    export_path = workspace.new_scratch_path(spark, "export")
    exchange.export_model(
        Model.load(
            spark, train_and_save_model(spark, data_dir, HOURLY_FEATURES, "gaussian")
        ),
        export_path,
    )
    pipeline = PipelineModel.load(export_path)

    def classify_messages(messages_df: DataFrame) -> DataFrame:
        return pipeline.transform(parse_message_readings(messages_df)).select(
            *MESSAGE_KEY,
            vector_to_array("probability")[1].alias("probability"),
            col("prediction").cast("int")
        )

    return run_stream_transform(spark, data_dir, classify_messages)


@empty_if_no_training_data(
    "model string, true_pos long, false_pos long, false_neg long, true_neg long, accuracy double"
)
def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both naive Bayes models with a majority-class baseline, since accuracy alone can mislead."""
    return experiments.compare_classifiers(observations(spark, data_dir))
