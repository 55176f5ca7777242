"""Tests for the wide congestion classifier (one-hot and crossed features) against a NumPy Newton's method reference."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from roadpace import cli, schemas
from roadpace.jobs import training
from roadpace.models import wide
from roadpace.models.model import Model
from roadpace.operators.lookup import BROADCAST_LIMIT_SETTING
from roadpace.operators.readings import parse_readings
from roadpace.plans import congestion
from roadpace.streaming.sinks import ParquetSink
from tests import samples


def make_rush_hour_history(count: int) -> list[dict]:
    """Generate readings for two streets with different rush hours, so neither cell nor hour is predictive alone."""
    rng, readings = random.Random(5), []
    for _ in range(count):
        hour, street = rng.randrange(2), rng.randrange(2)
        congested = rng.random() < (0.9 if hour == street else 0.05)
        readings.append(
            samples.make_reading(
                3_600 * hour,
                id=rng.choice(["0", "0", "7", "07"]),
                latitude=43.601 + street / 100,
                acceleration=round(rng.gauss(-0.2 * congested, 1), 2),
                speed_kmh=5 if congested else 50,
            )
        )
    return samples.history(readings)


def reference_newton_probabilities(
    rows: list[dict], eval_rows: list[dict], features: tuple[str, ...], penalty: float
) -> np.ndarray:
    """Fit a dense logistic regression on the training split of `rows` and return probabilities for `eval_rows`."""

    def get_categories(row: dict) -> set[tuple]:
        cell = tuple(
            math.floor(float(row[axis]) * 100) for axis in ("latitude", "longitude")
        )
        values = {
            "id": row["id"],
            "type": row["type"],
            "hour": row["timestamp"][11:13],
            "cell": cell,
        }
        return {
            (name, *map(values.get, name.split("_")))
            for name in features
            if name not in scales
        }

    def build_design_matrix(records: list[dict]) -> np.ndarray:
        return np.array(
            [
                [
                    1,
                    *(float(row[name]) / scale for name, scale in scales.items()),
                    *(category in get_categories(row) for category in vocabulary),
                ]
                for row in records
            ]
        )

    train_rows = [row for row in rows if samples.bucket(row["row_id"]) < 80]
    numeric_features = [name for name in features if name in schemas.MEASURES]
    scales = {
        name: np.std([float(row[name]) for row in train_rows], ddof=1)
        for name in numeric_features
    }
    vocabulary = list(
        {category for row in train_rows for category in get_categories(row)}
    )
    x = build_design_matrix(train_rows)
    y = np.array([float(row["speed_kmh"]) < 15 for row in train_rows])
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.diag(np.arange(x.shape[1]) > 0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ weights
        )
    return 1 / (1 + np.exp(-build_design_matrix(eval_rows) @ weights))


@pytest.mark.parametrize(
    ("features", "limit"),
    [(("acceleration", "id", "cell_hour", "type_cell"), 2**20), (("acceleration",), 0)],
    ids=["a number, a category and pairs", "weights too many for one process"],
)
def test_fit_matches_newton_reference(
    own_session, tmp_path, monkeypatch, features, limit
):
    own_session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    monkeypatch.delattr(wide, "_logistic_by_joins" if limit else "_logistic_by_lbfgs")
    rows = make_rush_hour_history(200)
    history_df = samples.make_df(own_session, rows, schemas.HISTORY)
    predictions_df = training.train_congestion_wide(
        history_df, str(tmp_path), features, 2
    ).held_out_predictions()
    held_out = [row for row in rows if samples.bucket(row["row_id"]) >= 80]
    expected = reference_newton_probabilities(rows, held_out, features, 2)
    assert [
        row.probability for row in predictions_df.orderBy("row_id").collect()
    ] == pytest.approx(expected, abs=1e-5)


def test_feature_crosses_learn_local_rush_hours_and_scorer_and_export_match_reference(
    spark, tmp_path, capsys
):
    rows = make_rush_hour_history(300)
    stream_rows = [
        *rows[:8],
        samples.make_reading(id="new"),
        samples.make_reading(20_000, id="new", type="tram", latitude=999),
    ]
    messages = [
        samples.make_message(offset, body) for offset, body in enumerate(stream_rows)
    ]
    data_dir = samples.write_dataset(
        tmp_path, observations=rows, topic_messages=messages
    )
    expected = reference_newton_probabilities(
        rows, stream_rows, training.CROSSED_FEATURES, training.WIDE_CONGESTION_PENALTY
    )

    def run_cli(command: str) -> str:
        cli.main(command.replace("@", f"{data_dir}/").split())
        return capsys.readouterr().out

    report = json.loads(
        run_cli(
            "train-congestion-wide --history @observations.parquet --format parquet --model @model"
        )
    )
    assert (
        report["weights"] == 3 + 1 + 2 + 2 + 4 + 2 and report["test"]["accuracy"] > 0.8
    )
    run_cli(
        "score --broker @ --topic topic_messages.parquet --start earliest --model @model "
        "--checkpoint @progress --rejects @rejects --rows @rows"
    )
    scored_df = ParquetSink(f"{data_dir}/rows").read(spark).orderBy("topic_offset")
    assert [row.probability for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-5
    )
    assert [row.prediction for row in scored_df.collect()] == (expected > 0.5).tolist()

    run_cli("export-model --model @model --export @export")
    mllib_scored_df = PipelineModel.load(f"{data_dir}/export").transform(
        scored_df.drop("probability", "prediction")
    )
    actual = [
        row[0]
        for row in mllib_scored_df.select(vector_to_array("probability")[1]).collect()
    ]
    assert actual == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(("speed", "only"), [(5, 1), (50, 0)])
def test_single_class_history_predicts_that_class_with_certainty(
    spark, tmp_path, speed, only
):
    history_df = samples.make_df(
        spark,
        samples.history([samples.make_reading(speed_kmh=speed)] * 20),
        schemas.HISTORY,
    )
    training.train_congestion_wide(history_df, str(tmp_path), ("id", "acceleration"))
    scored_df = Model.load(spark, str(tmp_path)).score(parse_readings(history_df))
    assert set(scored_df.select("probability", "prediction").collect()) == {
        (only, only)
    }


def test_rejects_speed_feature_and_returns_no_rows_for_empty_history(spark, tmp_path):
    with pytest.raises(ValueError, match="speed_kmh"):
        training.train_congestion_wide(
            samples.make_df(spark, [], schemas.HISTORY),
            str(tmp_path),
            ["speed_kmh", "id"],
        )
    assert (
        congestion.train_congestion_wide_job(
            spark, samples.write_dataset(tmp_path)
        ).collect()
        == []
    )


def test_outperforms_baseline_logistic_regression_on_held_out_rows(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    baseline_probabilities = {
        row.row_id: row.probability
        for row in congestion.congestion_logistic(spark, data_dir).collect()
    }
    held_out = congestion.train_congestion_wide_job(spark, data_dir).collect()
    abs_errors = np.abs(
        [
            [
                row.probability - row.congested,
                baseline_probabilities[row.row_id] - row.congested,
            ]
            for row in held_out
        ]
    )
    wide_log_loss, baseline_log_loss = -np.log1p(-abs_errors).mean(0)
    assert wide_log_loss < 0.95 * baseline_log_loss


def test_feature_crosses_converge_in_few_iterations_with_weak_regularization(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide, "_MAX_ITERATIONS", 80)
    rows = samples.make_skewed_history(3_000)
    history_df = samples.make_df(spark, rows, schemas.HISTORY)
    predictions_df = training.train_congestion_wide(
        history_df, str(tmp_path), penalty=0.01
    ).held_out_predictions()
    held_out = [row for row in rows if samples.bucket(row["row_id"]) >= 80]
    expected = reference_newton_probabilities(
        rows, held_out, training.CROSSED_FEATURES, 0.01
    )
    assert [
        row.probability for row in predictions_df.orderBy("row_id").collect()
    ] == pytest.approx(expected, abs=1e-5)
