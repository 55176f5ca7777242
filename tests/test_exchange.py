"""Tests for importing models saved by MLlib and exporting models as standard MLlib pipelines."""

from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    Normalizer,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit

from roadpace import cli, workspace
from roadpace.functions.times import format_second_label, parse_second_label
from roadpace.jobs.training import train_speed_wide
from roadpace.models import exchange
from roadpace.models.dictionary import FIELDS, index_name
from roadpace.models.features import (
    CONGESTED,
    HOURLY_FEATURES,
    PER_SECOND_FEATURES,
    PLACE_TIME_TYPE_FEATURES,
    SPEED,
    Examples,
    FeatureSet,
)
from roadpace.models.model import (
    CLASSIFIERS,
    Model,
    fit_classifier,
    fit_regression,
    fit_speed_forest,
)
from roadpace.models.regression import Penalty
from roadpace.operators.lookup import BROADCAST_LIMIT_SETTING
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import (
    parse_complete_readings,
    congestion_flag,
    is_scorable,
)
from roadpace.plans.dataset import observations, topic_messages
from roadpace.schemas import MESSAGE_KEY
from roadpace.streaming.sinks import ParquetSink
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return workspace.spool(
        parse_complete_readings(observations(spark, odd_dir)).withColumn(
            CONGESTED, congestion_flag()
        )
    )


@pytest.fixture(scope="module")
def live(spark, odd_dir):
    """Return parsed messages with seen and unseen labels, including some that cannot be scored."""
    return workspace.spool(parse_message_readings(topic_messages(spark, odd_dir)))


def with_text_time(readings):
    return readings.filter(is_scorable()).withColumn(
        "timestamp", format_second_label("event_time")
    )


def fit_and_save_mllib_pipeline(
    history, folder: Path, estimator, features=PER_SECOND_FEATURES, **scaler_params
) -> tuple[PipelineModel, list[str]]:
    fields = list(reversed(FIELDS))
    stages = [
        StringIndexer(
            inputCols=fields,
            outputCols=[index_name(field) for field in fields],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=list(features.names), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", **scaler_params),
        estimator,
    ]
    pipeline_model = Pipeline(stages=stages).fit(with_text_time(history))
    paths = [str(folder / name) for name in ("indexer", "scaler", "predictor")]
    for stage_index, path in zip((0, 2, 3), paths):
        pipeline_model.stages[stage_index].save(path)
    return pipeline_model, paths


def predictions(df):
    return df.select(*MESSAGE_KEY, col("prediction").cast("double")).toArrow()


def test_stream_scoring_with_imported_model_matches_mllib(
    spark, history, live, odd_dir, tmp_path
):
    pipeline_model, (indexer_path, scaler_path, regression_path) = (
        fit_and_save_mllib_pipeline(
            history, tmp_path, LinearRegression(labelCol=SPEED, regParam=0.1)
        )
    )
    assert all(pipeline_model.stages[-1].coefficients)
    cli.main(
        f"import-model --indexer {indexer_path} --scaler {scaler_path} --regression {regression_path} --model {tmp_path}/model".split()
    )
    cli.main(
        f"score --broker {odd_dir} --topic topic_messages.parquet --start earliest --model {tmp_path}/model "
        f"--checkpoint {tmp_path}/progress --rejects {tmp_path}/rejects --rows {tmp_path}/rows".split()
    )
    scored_df = ParquetSink(f"{tmp_path}/rows").read(spark)
    assert_same_rows(
        predictions(scored_df),
        predictions(pipeline_model.transform(with_text_time(live))),
    )

    with pytest.raises(ValueError, match="4 features"):
        exchange.import_model(
            spark, indexer_path, scaler_path, regression_path, PLACE_TIME_TYPE_FEATURES
        )
    with pytest.raises(ValueError, match="cannot be imported"):
        exchange.import_model(spark, indexer_path, scaler_path, scaler_path)


@pytest.mark.parametrize(
    ("reads", "scaling"),
    [
        ("features", {"withMean": True}),
        ("features", {"withMean": True, "withStd": False}),
        ("raw", {"withMean": True}),
    ],
    ids=["standardised", "only centred", "fitted on the unscaled vector"],
)
def test_import_respects_scaler_params(spark, history, live, tmp_path, reads, scaling):
    estimator = LinearRegression(featuresCol=reads, labelCol=SPEED, regParam=0.1)
    pipeline_model, paths = fit_and_save_mllib_pipeline(
        history, tmp_path, estimator, **scaling
    )
    imported = exchange.import_model(spark, *paths)
    assert_same_rows(
        predictions(imported.score(live)),
        predictions(pipeline_model.transform(with_text_time(live))),
    )


@pytest.mark.parametrize("learner", [NaiveBayes, LogisticRegression])
def test_imported_classifier_preserves_probabilities(
    spark, history, live, tmp_path, learner
):
    features = FeatureSet(("type_num", "latitude", "id_num"))
    pipeline_model, paths = fit_and_save_mllib_pipeline(
        history, tmp_path, learner(labelCol=CONGESTED), features
    )
    actual_df = exchange.import_model(spark, *paths, features).score(live)
    expected_df = pipeline_model.transform(with_text_time(live)).withColumn(
        "probability", vector_to_array("probability")[1]
    )
    assert_same_rows(
        *[
            df.select(*MESSAGE_KEY, "probability").toArrow()
            for df in (actual_df, expected_df)
        ]
    )


def test_export_overwrites_previous_export_and_preserves_predictions(
    history, live, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    linear_models = [
        fit_regression(Examples.from_readings(history, features), Penalty(0.1, 0))
        for features in (HOURLY_FEATURES, PER_SECOND_FEATURES)
    ]
    for model in (
        linear_models[0],
        fit_speed_forest(Examples.from_readings(history, PLACE_TIME_TYPE_FEATURES)),
        linear_models[1],
    ):
        model.save(f"{tmp_path}/model")
        cli.main(f"export-model --model {tmp_path}/model --export {tmp_path}".split())
        loaded = PipelineModel.load(str(tmp_path))
        assert all(
            type(stage).__module__.startswith("pyspark.ml.") for stage in loaded.stages
        )
        assert_same_rows(
            predictions(loaded.transform(live)), predictions(model.score(live))
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        "model",
        "metadata",
        "stages",
    }


def export_and_reload(model, folder: Path) -> PipelineModel:
    exchange.export_model(model, str(folder))
    loaded = PipelineModel.load(str(folder))
    assert all(
        type(stage).__module__.startswith("pyspark.ml.") for stage in loaded.stages
    )
    return loaded


def assert_same_predictions(pipeline, model, readings):
    mllib_df = pipeline.transform(readings).withColumn(
        "probability", vector_to_array("probability")[1]
    )
    columns = [*MESSAGE_KEY, "probability", col("prediction").cast("int")]
    assert_same_rows(
        mllib_df.select(columns).toArrow(),
        model.score(readings).select(columns).toArrow(),
    )


@pytest.fixture(scope="module")
def hourly_examples(history):
    return Examples.from_readings(history, HOURLY_FEATURES).spooled()


@pytest.mark.parametrize("method", CLASSIFIERS)
def test_exported_classifier_matches_original_even_below_training_range(
    hourly_examples, live, tmp_path, method
):
    model = fit_classifier(hourly_examples, method)
    below_range_df = live.withColumns(
        {
            "latitude": lit(model.scaler.minimum[0] - 1),
            "topic_offset": -1 - live.topic_offset,
        }
    )
    assert_same_predictions(
        export_and_reload(model, tmp_path), model, live.union(below_range_df)
    )


@pytest.mark.parametrize(("method", "only"), [("multinomial", 1), ("logistic", 0)])
def test_exported_single_class_classifier_matches_original(
    hourly_examples, live, method, only
):
    single_class_examples = Examples(
        hourly_examples.rows.filter(col(CONGESTED) == only),
        HOURLY_FEATURES,
        hourly_examples.dictionary,
    )
    model = fit_classifier(single_class_examples, method)
    assert_same_predictions(exchange.to_pipeline_model(model), model, live)


def test_wide_model_is_exported_with_one_feature_per_label(
    spark, live, odd_dir, tmp_path
):
    features = ("acceleration", "latitude", "id", "timestamp", "type", "hour", "cell")
    model = train_speed_wide(
        observations(spark, odd_dir), f"{tmp_path}/model", features
    ).model
    loaded = export_and_reload(model, tmp_path / "export")
    assert loaded.stages[-1].numFeatures == model.report["weights"]
    assert_same_rows(
        predictions(loaded.transform(live)), predictions(model.score(live))
    )


def test_import_pipeline_supports_arbitrary_column_names(
    spark, history, live, tmp_path
):
    stages = [
        StringIndexer(
            inputCol="type",
            outputCol="kind",
            handleInvalid="keep",
            stringOrderType="alphabetDesc",
        ),
        StringIndexer(
            inputCols=["timestamp", "id"],
            outputCols=["second", "vehicle"],
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=["vehicle", "longitude", "kind", "second"], outputCol="features"
        ),
        LinearRegression(labelCol=SPEED, regParam=0.1),
    ]
    pipeline_model = Pipeline(stages=stages).fit(with_text_time(history))
    pipeline_model.save(f"{tmp_path}/brought")
    cli.main(
        f"import-pipeline --pipeline {tmp_path}/brought --model {tmp_path}/model".split()
    )
    imported = Model.load(spark, f"{tmp_path}/model")
    assert imported.scaler.features == [
        "id_num",
        "longitude",
        "type_num",
        "timestamp_num",
    ]
    assert_same_rows(
        predictions(imported.score(live)),
        predictions(pipeline_model.transform(with_text_time(live))),
    )


def test_regression_export_import_round_trip(spark, history, live, tmp_path):
    features = FeatureSet((*PER_SECOND_FEATURES.names, "hour"))
    model = fit_regression(Examples.from_readings(history, features), Penalty(0.1, 0))
    exchange.export_model(model, str(tmp_path))
    imported = exchange.import_pipeline(spark, str(tmp_path))
    assert_same_rows(predictions(imported.score(live)), predictions(model.score(live)))


def test_import_pipeline_rejects_unsupported_feature_stages(spark, history, tmp_path):
    assembler = VectorAssembler(inputCols=["latitude"], outputCol="features")
    linear_model = LinearRegression(labelCol=SPEED).fit(assembler.transform(history))
    stages_by_error = {
        "SQL of its own": [
            SQLTransformer(statement="SELECT -latitude AS latitude FROM __THIS__"),
            assembler,
            linear_model,
        ],
        "Normalizer": [
            assembler,
            Normalizer(inputCol="features", outputCol="unit"),
            linear_model,
        ],
        "one assembler": [linear_model],
    }
    for i, (expected_error, stages) in enumerate(stages_by_error.items()):
        PipelineModel(stages).save(f"{tmp_path}/{i}")
        with pytest.raises(ValueError, match=expected_error):
            exchange.import_pipeline(spark, f"{tmp_path}/{i}")


def test_export_rejects_dictionaries_over_broadcast_limit(own_session, odd_dir):
    model = fit_regression(
        Examples.from_history(observations(own_session, odd_dir), HOURLY_FEATURES)
    )
    own_session.conf.set(BROADCAST_LIMIT_SETTING, "100")
    with pytest.raises(ValueError, match=BROADCAST_LIMIT_SETTING):
        exchange.to_pipeline_model(model)


def test_parse_second_label_requires_exact_format(spark):
    expected_seconds = {
        "01-01-1970 00:00:01": 1,
        "12-31-1969 23:59:59": -1,
        "1-1-1970 00:00:01": None,
        "1970-01-01": None,
    }
    df = workspace.create_local_df(
        spark, [(label,) for label in expected_seconds], "label string"
    )
    assert (
        dict(df.select("label", parse_second_label(col("label"))).collect())
        == expected_seconds
    )
