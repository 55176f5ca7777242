"""Tests for model parity with MLlib, model persistence, and training and serving behaviour."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import classification, feature, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, count

from roadpace import schemas
from roadpace.functions.times import format_second_label
from roadpace.jobs import training
from roadpace.models import cohorts
from roadpace.models.dictionary import Dictionary
from roadpace.models.features import (
    HOURLY_FEATURES,
    PER_SECOND_FEATURES,
    Examples,
    FeatureSet,
    NothingToLearn,
)
from roadpace.models.model import CLASSIFIERS, Model, fit_classifier, fit_regression
from roadpace.models.moments import Moments
from roadpace.models.regression import LinearRegression, Penalty
from roadpace.operators.readings import parse_complete_readings, parse_readings
from roadpace.plans import congestion
from roadpace.plans.dataset import observations
from tests import samples
from tests.samples import make_reading


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return observations(spark, odd_dir)


@pytest.fixture(scope="module")
def hourly(history):
    return Examples.from_history(history, HOURLY_FEATURES).spooled()


def make_history_df(spark, rows):
    return samples.make_df(spark, samples.history(rows), schemas.HISTORY)


def with_feature_vector(df, columns):
    return df.withColumn("features", array_to_vector(array(*columns)))


def collect_by_row_id(df, column):
    return [value for _, value in sorted(df.select("row_id", column).collect())]


def test_dictionary_indices_match_string_indexer(history):
    readings = parse_complete_readings(history).withColumn(
        "timestamp", format_second_label("event_time")
    )
    fields = ["id", "timestamp", "type"]
    # StringIndexer breaks ties by UTF-16 code unit, which differs from code point order for emoji.
    readings = readings.filter(col("id") != "🚐")
    indexer = feature.StringIndexer(
        inputCols=fields, outputCols=[f"{name}_mllib" for name in fields]
    )
    indexed_df = indexer.fit(readings).transform(
        Dictionary.learn(readings).index(readings)
    )
    assert (
        indexed_df.filter(
            " OR ".join(f"{name}_num <> {name}_mllib" for name in fields)
        ).count()
        == 0
    )


def test_regression_matches_mllib(hourly):
    model = fit_regression(hourly)
    assembled_df = with_feature_vector(
        hourly.training, [col(name).cast("double") for name in HOURLY_FEATURES.names]
    )
    scaler = feature.StandardScaler(inputCol="features", outputCol="z").fit(
        assembled_df
    )
    mllib_model = regression.LinearRegression(
        featuresCol="z",
        labelCol="speed_kmh",
        regParam=0.3,
        elasticNetParam=0.8,
        standardization=False,
        tol=1e-14,
    ).fit(scaler.transform(assembled_df))
    assert model.scaler.stddev == pytest.approx(list(scaler.std))
    assert model.predictor.weights == pytest.approx(
        list(mllib_model.coefficients), abs=1e-5
    )
    assert model.predictor.intercept == pytest.approx(mllib_model.intercept, abs=1e-3)


@pytest.mark.parametrize("method", ["multinomial", "logistic"])
def test_classifier_matches_mllib(hourly, method):
    model = fit_classifier(hourly, method)
    if method == "multinomial":
        scaled_columns = model.scaler.by_range()
        estimator = classification.NaiveBayes(labelCol="congested")
    else:
        scaled_columns = model.scaler.by_deviation()
        estimator = classification.LogisticRegression(
            labelCol="congested", regParam=0.01, standardization=False, tol=1e-14
        )
    mllib_df = estimator.fit(
        with_feature_vector(hourly.training, scaled_columns)
    ).transform(with_feature_vector(hourly.test, scaled_columns))
    assert collect_by_row_id(
        model.predict(hourly.test), "probability"
    ) == pytest.approx(
        collect_by_row_id(mllib_df, vector_to_array("probability")[1]), abs=1e-6
    )


@pytest.mark.parametrize(
    "penalty",
    [Penalty(), Penalty(0.03, 0.8), Penalty(3, 0), Penalty(0.3, 1), Penalty(0, 0)],
)
@pytest.mark.parametrize("noise", [0, 1e-3, 1])
def test_solver_converges_with_collinear_and_constant_features(penalty, noise):
    rng = np.random.default_rng(4)
    a, b, perturbation, error = rng.normal(size=(4, 200))
    data = np.column_stack(
        [
            43 + a,
            -100 + a + noise * perturbation,
            b,
            np.full(200, 0.1),
            9 * a - 0.1 * b + error,
        ]
    )
    moments = Moments(
        tuple("abcdy"),
        200,
        data.mean(0),
        np.cov(data.T, bias=True),
        data.min(0),
        data.max(0),
    )
    model = LinearRegression.fit(moments, penalty)

    weights = np.array(model.weights)
    z = np.column_stack([data[:, :3] / data[:, :3].std(0, ddof=1), np.zeros(200)])
    residual = data[:, 4] - model.intercept - z @ weights
    lasso = penalty.strength * penalty.mix
    ridge = penalty.strength * (1 - penalty.mix) / data[:, 4].std()
    negative_gradient = (z - z.mean(0)).T @ residual / 200 - ridge * weights
    assert residual.mean() == pytest.approx(0, abs=1e-8)
    assert negative_gradient[weights != 0] == pytest.approx(
        lasso * np.sign(weights[weights != 0]), abs=1e-7
    )
    assert (np.abs(negative_gradient[weights == 0]) <= lasso + 1e-7).all()
    assert model.rmse(moments, moments) == pytest.approx(np.sqrt(np.mean(residual**2)))


def test_fit_on_cohort_summaries_matches_fit_on_rows(history, hourly):
    readings = parse_complete_readings(history).join(
        hourly.training.select("row_id"), "row_id"
    )
    cohort_model = cohorts.fit_hourly(cohorts.summarise_cohorts(readings))
    row_model = fit_regression(hourly)
    assert cohort_model.scaler.stddev == pytest.approx(row_model.scaler.stddev)
    assert cohort_model.predictor.weights == pytest.approx(row_model.predictor.weights)
    assert cohort_model.predictor.intercept == pytest.approx(
        row_model.predictor.intercept
    )


@pytest.mark.parametrize("method", CLASSIFIERS)
def test_reloaded_classifier_matches_fitted_classifier(
    spark, history, tmp_path, method
):
    trained = training.train_congestion(history, str(tmp_path), method)
    loaded = Model.load(spark, str(tmp_path))
    held_out = (
        trained.held_out_predictions()
        .select("row_id", "congested", "probability", "prediction")
        .collect()
    )
    loaded_probabilities = dict(
        loaded.score(parse_readings(history)).select("row_id", "probability").collect()
    )

    assert all(loaded_probabilities[row.row_id] == row.probability for row in held_out)
    accuracy = np.mean([row.congested == row.prediction for row in held_out])
    assert loaded.report["test"]["accuracy"] == pytest.approx(accuracy)
    if method in ("tree", "forest"):
        assert sum(loaded.report["importances"].values()) == pytest.approx(1)
    if method == "tree":
        assert any("latitude <=" in rule for rule in loaded.report["rules"])


def test_save_overwrites_model_unless_target_label_differs(spark, history, tmp_path):
    path = str(tmp_path)
    training.train_speed(history, path, PER_SECOND_FEATURES)
    previous_model = Model.load(spark, path)
    trained = training.train_speed(history, path, HOURLY_FEATURES)
    with pytest.raises(ValueError, match="a path of its own"):
        fit_classifier(trained.examples, "gaussian").save(path)

    current_model = Model.load(spark, path)
    assert (current_model.scaler, current_model.predictor) == (
        trained.model.scaler,
        trained.model.predictor,
    )
    assert current_model.report["errors"].keys() == {"train", "test"}
    assert current_model.report["summary"]["speed_kmh"]["n"] == sum(
        metrics["n"] for metrics in current_model.report["errors"].values()
    )
    assert (
        previous_model.score(parse_readings(history))
        .agg(count("prediction"))
        .first()[0]
        > 0
    )
    with pytest.raises(FileNotFoundError):
        Model.load(spark, f"{path}/elsewhere")


def test_scoring_ignores_motion_fields_and_accepts_unseen_labels(spark, hourly):
    model = fit_regression(hourly)
    high_speed_reading = make_reading(speed_kmh=200, acceleration=9, distance=None)
    rows = [
        make_reading(),
        high_speed_reading,
        make_reading(id="new", type="tram"),
        make_reading(id=""),
    ]
    scored = (
        model.score(parse_readings(make_history_df(spark, rows)))
        .orderBy("row_id")
        .collect()
    )
    assert [row.row_id for row in scored] == [0, 1, 2]
    assert scored[0].prediction == scored[1].prediction
    assert (scored[2].id_num, scored[2].type_num) == tuple(
        size.rows for size in model.dictionary.sizes.values()
    )


def test_unseen_labels_can_be_skipped_or_fail_the_job(spark, hourly):
    model = fit_regression(hourly)
    readings = parse_readings(
        make_history_df(
            spark,
            [
                make_reading(id="0"),
                make_reading(id="new"),
                make_reading(id="0", type="tram"),
            ],
        )
    )
    assert [
        row.row_id for row in model.score(readings, on_unseen="skip").collect()
    ] == [0]
    assert (
        model.score(readings.filter("row_id = 0"), on_unseen="error").first().prediction
        is not None
    )
    with pytest.raises(PySparkException, match="not in the model's dictionary"):
        model.score(readings, on_unseen="error").select("prediction").collect()
    with pytest.raises(ValueError, match="on_unseen must be"):
        model.score(readings, on_unseen="guess")


def test_held_out_rows_do_not_leak_into_hourly_model(spark, odd_tables, hourly):
    altered_rows = [
        (
            row
            if samples.bucket(row["row_id"]) < 80
            else row | {"id": "intruder", "speed_kmh": "999", "latitude": "5"}
        )
        for row in odd_tables["observations"]
    ]
    model = fit_regression(
        Examples.from_history(
            samples.make_df(spark, altered_rows, schemas.HISTORY), HOURLY_FEATURES
        )
    )
    assert model.predictor.weights == pytest.approx(
        fit_regression(hourly).predictor.weights
    )


def test_rejects_target_leakage_and_unknown_features(history, tmp_path):
    leaky_features = FeatureSet(("latitude", "speed_kmh"))
    with pytest.raises(ValueError, match="cannot be used to predict speed_kmh"):
        training.train_speed(history, str(tmp_path), leaky_features)
    with pytest.raises(ValueError, match="cannot be used to predict congested"):
        training.train_congestion(history, str(tmp_path), features=leaky_features)
    with pytest.raises(ValueError, match="unknown features"):
        FeatureSet(("colour",))


def test_empty_training_set_raises_and_saves_nothing(spark, tmp_path):
    with pytest.raises(NothingToLearn):
        training.train_speed(
            make_history_df(spark, [make_reading(speed_kmh="n/a")]), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "query",
    [
        congestion.congestion_logistic,
        congestion.congestion_decision_tree,
        congestion.congestion_random_forest,
    ],
)
def test_single_class_training_set_predicts_probability_one(spark, tmp_path, query):
    data_dir = samples.write_dataset(
        tmp_path, observations=samples.history([make_reading(speed_kmh=3)] * 20)
    )
    assert {row.probability for row in query(spark, data_dir).collect()} == {1.0}
