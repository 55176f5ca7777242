"""Tests that imported pipelines of built-in stages produce the same predictions as plain MLlib."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql.functions import col, lit

from roadpace import cli, workspace
from roadpace.functions.times import utc_hour
from roadpace.models import exchange
from roadpace.models.features import CONGESTED, SPEED
from roadpace.operators.messages import parse_message_readings
from roadpace.operators.readings import (
    congestion_flag,
    is_scorable,
    parse_located_readings,
)
from roadpace.plans.dataset import observations, topic_messages
from roadpace.schemas import MESSAGE_KEY
from roadpace.streaming.sinks import ParquetSink
from tests.comparing import assert_same_rows


def with_hour(readings):
    return readings.filter(is_scorable()).withColumn("hour", utc_hour("event_time"))


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    readings = parse_located_readings(observations(spark, odd_dir))
    return workspace.spool(with_hour(readings).withColumn(CONGESTED, congestion_flag()))


@pytest.fixture(scope="module")
def live(spark, odd_dir):
    """Parsed messages with both seen and unseen labels, including some that cannot be scored."""
    return workspace.spool(parse_message_readings(topic_messages(spark, odd_dir)))


def to_keyed_arrow(df, *columns):
    return df.select(*MESSAGE_KEY, *columns).toArrow()


def test_gbt_pipeline_matches_mllib_in_streaming_and_after_export(
    spark, history, live, odd_dir, tmp_path
):
    stages = [
        StringIndexer(inputCol="type", outputCol="kind", handleInvalid="keep"),
        VectorAssembler(inputCols=["latitude", "hour"], outputCol="numbers"),
        MinMaxScaler(inputCol="numbers", outputCol="ranged"),
        VectorAssembler(inputCols=["ranged", "kind"], outputCol="features"),
        GBTRegressor(labelCol=SPEED, predictionCol="expected", maxIter=2, maxDepth=3),
    ]
    pipeline_model = Pipeline(stages=stages).fit(history)
    pipeline_model.save(f"{tmp_path}/brought")
    expected = to_keyed_arrow(
        pipeline_model.transform(with_hour(live)), col("expected").alias("prediction")
    )

    cli.main(
        f"adopt-pipeline --pipeline {tmp_path}/brought --model {tmp_path}/model".split()
    )
    cli.main(
        f"score --broker {odd_dir} --topic topic_messages.parquet --start earliest --model {tmp_path}/model "
        f"--checkpoint {tmp_path}/progress --rejects {tmp_path}/rejects --rows {tmp_path}/rows".split()
    )
    assert_same_rows(
        to_keyed_arrow(ParquetSink(f"{tmp_path}/rows").read(spark), "prediction"),
        expected,
    )
    exported_model = exchange.to_pipeline_model(
        exchange.adopt_pipeline(spark, f"{tmp_path}/brought")
    )
    assert_same_rows(
        to_keyed_arrow(exported_model.transform(live), "prediction"), expected
    )


def test_classifier_preserves_thresholds_and_skips_unseen_labels(
    spark, history, live, tmp_path
):
    stages = [
        StringIndexer(inputCol="id", outputCol="id_num", handleInvalid="skip"),
        OneHotEncoder(inputCol="id_num", outputCol="slots"),
        VectorAssembler(inputCols=["slots", "longitude"], outputCol="features"),
        DecisionTreeClassifier(
            labelCol=CONGESTED, probabilityCol="odds", maxDepth=3
        ).setThresholds([0.9, 0.1]),
    ]
    pipeline_model = Pipeline(stages=stages).fit(history)
    pipeline_model.save(f"{tmp_path}/brought")
    readings = live.union(
        live.withColumns(
            {"id": lit("newcomer"), "topic_offset": -1 - col("topic_offset")}
        )
    )
    scored_df = exchange.adopt_pipeline(spark, f"{tmp_path}/brought").score(readings)
    output_columns = vector_to_array("odds")[1].alias("probability"), col(
        "prediction"
    ).cast("int")
    expected = to_keyed_arrow(
        pipeline_model.transform(with_hour(readings)), *output_columns
    )
    assert len(expected) and min(expected["topic_offset"].to_pylist()) >= 0
    assert_same_rows(to_keyed_arrow(scored_df, "probability", "prediction"), expected)


def test_rejects_unsupported_pipelines(spark, history, tmp_path):
    def make_assembler(input_col: str) -> VectorAssembler:
        return VectorAssembler(inputCols=[input_col], outputCol="features")

    features_df = make_assembler("latitude").transform(history)
    linear_model = LinearRegression(labelCol=SPEED).fit(features_df)
    stages_by_error = {
        "SQL of its own": [
            SQLTransformer(statement="SELECT 1 AS latitude FROM __THIS__"),
            make_assembler("latitude"),
            linear_model,
        ],
        "cannot be used to predict": [make_assembler(SPEED), linear_model],
        "unknown features": [make_assembler("weather"), linear_model],
        "no indexer": [make_assembler("id_num"), linear_model],
        "indexes its label": [
            StringIndexer(inputCol="type", outputCol=SPEED).fit(history.select("type")),
            linear_model,
        ],
        "must end in": [LinearSVC(labelCol=CONGESTED, maxIter=1).fit(features_df)],
    }
    for index, (expected_error, stages) in enumerate(stages_by_error.items()):
        PipelineModel(stages).save(f"{tmp_path}/{index}")
        with pytest.raises(ValueError, match=expected_error):
            exchange.adopt_pipeline(spark, f"{tmp_path}/{index}")
