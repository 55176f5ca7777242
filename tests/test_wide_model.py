"""Tests for sparse vector columns, and for the wide (one-hot) ridge regression against its closed-form solution."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler

from roadpace import cli, schemas
from roadpace.jobs import training
from roadpace.models import descent, wide
from roadpace.models.model import Model
from roadpace.operators.lookup import BROADCAST_LIMIT_SETTING
from roadpace.plans import speed
from roadpace.streaming.sinks import ParquetSink
from tests import samples


def make_random_history(count: int) -> list[dict]:
    rng = random.Random(3)
    return samples.history(
        samples.make_reading(
            3_600 * rng.randrange(2),
            id=rng.choice(["0", "0", "7", "07"]),
            latitude=rng.choice([43.601, 43.609, 43.611]),
            acceleration=round(rng.uniform(-2, 2), 2),
            speed_kmh=rng.randrange(90),
        )
        for _ in range(count)
    )


def closed_form_predictions(
    rows: list[dict], eval_rows: list[dict], features: tuple[str, ...], penalty: float
) -> np.ndarray:
    """Solve the ridge normal equations on the training split of `rows` and return predictions for `eval_rows`."""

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
            if name not in schemas.MEASURES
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
    vocabulary = list(
        {category for row in train_rows for category in get_categories(row)}
    )
    scales = {
        name: np.std([float(row[name]) for row in train_rows], ddof=1)
        for name in features
        if name in schemas.MEASURES
    }
    x = build_design_matrix(train_rows)
    y = np.array([float(row["speed_kmh"]) for row in train_rows])
    return build_design_matrix(eval_rows) @ np.linalg.solve(
        x.T @ x + penalty * np.diag(np.arange(x.shape[1]) > 0), x.T @ y
    )


@pytest.mark.parametrize(
    ("features", "limit"),
    [
        (("acceleration", "id", "cell", "latitude"), 2**20),
        (("acceleration",), 2**20),
        (("id", "acceleration"), 0),
    ],
    ids=[
        "numbers and categories",
        "a number alone",
        "weights too many for one process",
    ],
)
def test_fit_matches_closed_form_solution(
    own_session, tmp_path, monkeypatch, features, limit
):
    own_session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    monkeypatch.delattr(wide, "_by_joins" if limit else "_by_lbfgs")
    rows = make_random_history(200)
    trained = training.train_speed_wide(
        samples.make_df(own_session, rows, schemas.HISTORY), str(tmp_path), features, 3
    )
    actual = trained.held_out_predictions().orderBy("row_id").collect()
    held_out = [row for row in rows if samples.bucket(row["row_id"]) >= 80]
    assert [row.prediction for row in actual] == pytest.approx(
        closed_form_predictions(rows, held_out, features, 3), abs=1e-4
    )


def test_stream_scorer_serves_model_and_ignores_unseen_categories(
    spark, tmp_path, capsys
):
    rows = make_random_history(100)
    stream_rows = [
        *rows[:5],
        samples.make_reading(id="new"),
        samples.make_reading(20_000, id="new", type="tram", latitude=999),
    ]
    messages = [
        samples.make_message(offset, body) for offset, body in enumerate(stream_rows)
    ]
    data_dir = samples.write_dataset(
        tmp_path, observations=rows, topic_messages=messages
    )

    cli.main(
        f"train-speed-wide --history {data_dir}/observations.parquet --format parquet --model {data_dir}/model".split()
    )
    report = json.loads(capsys.readouterr().out)
    assert report == Model.load(spark, f"{data_dir}/model").report
    assert report["weights"] == 3 + 1 + 2 + 2 and report["errors"]["test"].keys() == {
        "n",
        "rmse",
        "mae",
        "r2",
    }
    cli.main(
        f"score --broker {data_dir} --topic topic_messages.parquet --start earliest --model {data_dir}/model "
        f"--checkpoint {data_dir}/progress --rejects {data_dir}/rejects --rows {data_dir}/rows".split()
    )
    actual = [
        row.prediction
        for row in ParquetSink(f"{data_dir}/rows")
        .read(spark)
        .orderBy("topic_offset")
        .collect()
    ]
    assert actual == pytest.approx(
        closed_form_predictions(rows, stream_rows, training.WIDE_FEATURES, 10), abs=1e-4
    )


def test_vectors_work_with_mllib_estimators_and_match_standard_scaler(spark, tmp_path):
    unseen_row_id = next(
        row_id for row_id in range(100, 200) if samples.bucket(row_id) >= 80
    )
    edge_case_rows = [
        {"row_id": unseen_row_id, **samples.make_reading(id="new")},
        {"row_id": 999, **samples.make_reading(acceleration="n/a")},
    ]
    data_dir = samples.write_dataset(
        tmp_path, observations=make_random_history(60) + edge_case_rows
    )
    options = (
        f"--format parquet --features id acceleration type --output {data_dir}/vectors"
    )
    cli.main(
        f"write-vectors --history {data_dir}/observations.parquet {options}".split()
    )

    vectors_df = spark.read.parquet(f"{data_dir}/vectors")
    scaler_model = StandardScaler(inputCol="features", outputCol="stock").fit(
        vectors_df.filter("split = 'train'")
    )
    rows_by_id = {
        row.row_id: row for row in scaler_model.transform(vectors_df).collect()
    }
    assert rows_by_id.keys() == {*range(60), unseen_row_id}
    assert rows_by_id[unseen_row_id].features.toArray().tolist() == [0.1, 0, 0, 0, 1]
    assert all(
        np.allclose(row.scaled_features.toArray(), row.stock.toArray())
        for row in rows_by_id.values()
    )
    estimator = LogisticRegression(
        featuresCol="scaled_features", labelCol="congested", maxIter=2
    )
    assert estimator.fit(vectors_df).numFeatures == 5


@pytest.mark.parametrize(
    "features", [["speed_kmh", "id"], ["id", "id"], ["colour"], []]
)
def test_rejects_target_column_and_invalid_feature_lists(spark, tmp_path, features):
    with pytest.raises(ValueError):
        training.train_speed_wide(
            samples.make_df(spark, [], schemas.HISTORY), str(tmp_path), features
        )


def test_outperforms_hourly_model_on_held_out_rows(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    hourly_predictions = {
        row.row_id: row.prediction
        for row in speed.train_speed_hourly_job(spark, data_dir).collect()
    }
    held_out = speed.train_speed_wide_job(spark, data_dir).collect()
    errors = np.array(
        [
            [
                row.prediction - row.speed_kmh,
                hourly_predictions[row.row_id] - row.speed_kmh,
            ]
            for row in held_out
        ]
    )
    wide_rmse, hourly_rmse = np.sqrt((errors**2).mean(0))
    assert wide_rmse < 0.95 * hourly_rmse


def test_feature_crosses_converge_in_few_iterations_with_weak_regularization(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide, "_MAX_ITERATIONS", 50)
    rows = samples.make_skewed_history(3_000)
    features = training.CROSSED_FEATURES
    trained = training.train_speed_wide(
        samples.make_df(spark, rows, schemas.HISTORY), str(tmp_path), features, 0.01
    )
    actual = [
        row.prediction
        for row in trained.held_out_predictions().orderBy("row_id").collect()
    ]
    held_out = [row for row in rows if samples.bucket(row["row_id"]) >= 80]
    assert actual == pytest.approx(
        closed_form_predictions(rows, held_out, features, 0.01), abs=1e-4
    )


def test_driver_holds_only_weights_of_most_frequent_vehicles(
    own_session, tmp_path, monkeypatch
):
    own_session.conf.set(BROADCAST_LIMIT_SETTING, 10_000)
    monkeypatch.delattr(wide, "_by_joins")
    monkeypatch.setattr(descent, "_MOST_BLOCK_ROWS", 200)
    rows = samples.make_skewed_history(1_000)
    recorded_sizes = set()
    original_summed = descent._summed

    def spy_summed(blocks, block_fn, shared):
        recorded_sizes.add(
            (
                blocks.getNumPartitions(),
                len(total := original_summed(blocks, block_fn, shared)),
            )
        )
        return total

    monkeypatch.setattr(descent, "_summed", spy_summed)
    trained = training.train_speed_wide(
        samples.make_df(own_session, rows, schemas.HISTORY), str(tmp_path)
    )
    actual = [
        row.prediction
        for row in trained.held_out_predictions().orderBy("row_id").collect()
    ]
    held_out = [row for row in rows if samples.bucket(row["row_id"]) >= 80]
    assert actual == pytest.approx(
        closed_form_predictions(rows, held_out, training.WIDE_FEATURES, 10), abs=1e-4
    )
    # Length = intercept + one of the 40 vehicles + types + hours + cells; the gradient has one extra entry for the loss.
    assert recorded_sizes == {(2, 1 + 1 + 2 + 4 + 12), (2, 1 + 1 + 2 + 4 + 12 + 1)}
