"""Tests for the physical plans, which determine how the jobs scale to large inputs."""

import pytest

from roadpace.jobs import training
from roadpace.models.features import PER_SECOND_FEATURES
from roadpace.models.model import Model
from roadpace.operators.lookup import BROADCAST_LIMIT_SETTING
from roadpace.plans import monitoring, preparation, traffic
from roadpace.plans.dataset import observations, train_and_save_model, topic_messages
from roadpace.streaming.scoring import score_messages


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def model_path(spark, odd_dir):
    return train_and_save_model(spark, odd_dir, PER_SECOND_FEATURES)


def test_scoring_with_small_dictionaries_avoids_shuffles_and_python_udfs(
    spark, odd_dir, model_path, plan_of
):
    plan = plan_of(
        score_messages(topic_messages(spark, odd_dir), Model.load(spark, model_path))
    )
    assert plan.count(") BroadcastHashJoin\n") == 3
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


def test_dictionary_over_broadcast_limit_uses_sort_merge_join(
    own_session, odd_dir, model_path, plan_of
):
    model = Model.load(own_session, model_path)
    own_session.conf.set(
        BROADCAST_LIMIT_SETTING, model.dictionary.sizes["timestamp"].bytes - 1
    )
    assert (
        plan_of(score_messages(topic_messages(own_session, odd_dir), model)).count(
            ") SortMergeJoin\n"
        )
        == 1
    )


def test_numeric_column_is_parsed_once_across_filters(spark, odd_dir, plan_of):
    assert (
        plan_of(traffic.congestion_hotspots(spark, odd_dir)).count("RLIKE(speed_kmh")
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    label_plan = plan_of(preparation.congestion_label(spark, odd_dir))
    assert "ReadSchema: struct<row_id:bigint,speed_kmh:string>" in label_plan
    curve_plan = plan_of(monitoring.congestion_threshold_curve(spark, odd_dir))
    assert "ReadSchema: struct<speed_kmh:double,prediction:double>" in curve_plan
    assert "LessThan(prediction,Infinity)" in curve_plan


def test_per_reading_results_are_not_broadcast(spark, odd_dir, plan_of):
    assert "GreaterThan(copies,1000)" in plan_of(
        traffic.nearby_traffic_speed(spark, odd_dir)
    )


def test_training_scans_raw_history_once(spark, odd_dir, odd_tables, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history = observations(spark, odd_dir)
    training.train_speed(history.mapInArrow(count_rows, history.schema), str(tmp_path))
    assert rows_read.value == len(odd_tables["observations"])
