"""Tests for speed model selection, promotion and prediction intervals, evaluated on held-out data."""

import numpy as np
import pytest

from roadpace import schemas, workspace
from roadpace.jobs import promotion, training
from roadpace.models import forecasts, intervals
from roadpace.models.features import HOURLY_FEATURES, Examples, NothingToLearn
from roadpace.models.model import Model, fit_classifier, fit_regression
from roadpace.operators.readings import parse_complete_readings, parse_readings
from roadpace.plans import speed
from tests import samples
from tests.samples import make_message, make_reading

SECONDS_PER_DAY = 86_400


def make_history_at_speed(spark, speed_kmh):
    rows = [make_reading(second, speed_kmh=speed_kmh) for second in range(30)]
    return samples.make_df(spark, samples.history(rows), schemas.HISTORY)


def fit_model_at_speed(spark, speed_kmh):
    return fit_regression(
        Examples.from_history(make_history_at_speed(spark, speed_kmh), HOURLY_FEATURES)
    )


def rmse(rows):
    return np.sqrt(np.mean([(row.prediction - row.speed_kmh) ** 2 for row in rows]))


@pytest.mark.parametrize(
    ("candidate_kmh", "serving_kmh"),
    [(35, 35), (60, 50), (10, 50)],
    ids=["better", "worse", "equally good"],
)
def test_promotes_candidate_only_if_better(spark, tmp_path, candidate_kmh, serving_kmh):
    fit_model_at_speed(spark, 50).save(str(tmp_path))
    holdout_df = parse_complete_readings(make_history_at_speed(spark, 30))
    current, candidate = promotion.promote_if_better(
        fit_model_at_speed(spark, candidate_kmh), str(tmp_path), holdout_df
    )

    assert (current.rmse, candidate.rmse) == pytest.approx(
        (20, abs(candidate_kmh - 30))
    )
    assert (current.serving, candidate.serving) == (
        serving_kmh == 50,
        serving_kmh != 50,
    )
    assert Model.load(spark, str(tmp_path)).predictor.intercept == pytest.approx(
        serving_kmh
    )


def test_holdout_is_last_valid_day_without_replays_and_is_excluded_from_training(
    spark, tmp_path
):
    fit_model_at_speed(spark, 50).save(str(tmp_path))
    records = [
        *(make_message(n, make_reading(100 + n, speed_kmh=20)) for n in range(30)),
        *(
            make_message(
                100 + n, make_reading(SECONDS_PER_DAY + n, speed_kmh=0), SECONDS_PER_DAY
            )
            for n in range(40)
        ),
        make_message(200, make_reading(0, speed_kmh=50), SECONDS_PER_DAY),
        make_message(201, make_reading(100, speed_kmh=20), SECONDS_PER_DAY),
        make_message(202, make_reading(999, speed_kmh=50), 11 * 365 * SECONDS_PER_DAY),
        make_message(203, b"{", 2 * SECONDS_PER_DAY),
    ]
    history = make_history_at_speed(spark, 50)
    messages = samples.make_df(spark, records, schemas.MESSAGES)

    current, candidate = promotion.retrain_and_promote(
        history, messages, str(tmp_path), min_rows=41
    )
    assert (current.serving, candidate.serving, candidate.decided) == (
        True,
        False,
        False,
    )
    _, candidate = promotion.retrain_and_promote(history, messages, str(tmp_path))
    assert (
        candidate.train_rows,
        candidate.trial_rows,
        candidate.serving,
        candidate.decided,
    ) == (60, 40, True, True)
    assert candidate.rmse == pytest.approx(35)

    with pytest.raises(NothingToLearn):
        promotion.retrain_and_promote(
            history, messages.filter("topic_offset = 203"), str(tmp_path)
        )


def test_forecasts_every_quarter_hour_without_label_leakage(spark, tmp_path):
    first_hour = int(samples.NOON.timestamp()) // 3_600
    held_out_slot = 4 * next(
        hour for hour in range(1, 24) if samples.bucket(first_hour + hour) >= 80
    )

    def run_forecast(held_out_speed):
        rows = [
            make_reading(
                900 * slot,
                speed_kmh=(
                    held_out_speed if slot == held_out_slot else 20 + slot * 7 % 30
                ),
            )
            for slot in range(96)
        ]
        readings = parse_complete_readings(
            samples.make_df(spark, samples.history(rows), schemas.HISTORY)
        )
        return (
            forecasts.forecast_cells(readings, str(tmp_path))
            .orderBy("slot_start")
            .collect()
        )

    slow_rows = run_forecast(1)
    fast_rows = run_forecast(120)
    assert (
        len(slow_rows) == 96
        and slow_rows[-1].next_speed is None
        and slow_rows[-1].prediction is not None
    )
    slow_row = slow_rows[held_out_slot - 1]
    fast_row = fast_rows[held_out_slot - 1]
    assert (slow_row.split, slow_row.next_speed, fast_row.next_speed) == (
        "test",
        1,
        120,
    )
    assert slow_row.prediction == pytest.approx(fast_row.prediction)
    assert Model.load(spark, str(tmp_path)).label == forecasts.NEXT_SPEED


def test_promotion_rejects_classifier_candidate(spark, tmp_path):
    history = make_history_at_speed(spark, 50)
    fit_model_at_speed(spark, 50).save(str(tmp_path))
    classifier = fit_classifier(
        Examples.from_history(history, HOURLY_FEATURES), "gaussian"
    )
    with pytest.raises(ValueError, match="must predict speed"):
        promotion.promote_if_better(
            classifier, str(tmp_path), parse_complete_readings(history)
        )


def test_error_margin_requires_enough_rows_for_quantile_rank(spark):
    errors_by_type = {"many": range(1, 100), "nine": [-9, *[1] * 8], "eight": [1] * 8}
    rows = [
        (vehicle_type, 50.0, 50.0 + error)
        for vehicle_type, errors in errors_by_type.items()
        for error in errors
    ]
    predictions_df = workspace.create_local_df(
        spark, rows, "type string, speed_kmh double, prediction double"
    )
    intervals_df = intervals.with_prediction_interval(
        predictions_df, intervals.compute_error_margins(predictions_df, "type")
    )
    margins = dict(intervals_df.selectExpr("type", "upper_kmh - prediction").collect())
    assert margins == {"many": 90, "nine": 9, "eight": None}


def test_prediction_intervals_cover_about_90_percent_of_held_out_speeds(
    spark, data_root
):
    rows = (
        speed.speed_prediction_intervals(spark, str(data_root / "sf0.01"))
        .dropna()
        .collect()
    )
    assert np.mean(
        [row.lower_kmh <= row.speed_kmh <= row.upper_kmh for row in rows]
    ) == pytest.approx(0.9, abs=0.03)


def test_random_forest_outperforms_linear_regression_on_held_out_rows(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    forest_rows = speed.speed_random_forest(spark, dataset_dir).collect()
    linear_rows = speed.train_speed_hourly_job(spark, dataset_dir).collect()
    assert sorted(row.row_id for row in forest_rows) == sorted(
        row.row_id for row in linear_rows
    )
    assert rmse(forest_rows) < 0.95 * rmse(linear_rows)


def test_cell_forecast_outperforms_persistence_baseline(spark, data_root):
    rows = (
        speed.cell_speed_forecast(spark, str(data_root / "sf0.1"))
        .filter("split = 'test' AND next_speed IS NOT NULL")
        .collect()
    )
    forecast_mse = np.mean([(row.prediction - row.next_speed) ** 2 for row in rows])
    baseline_mse = np.mean([(row.speed_kmh - row.next_speed) ** 2 for row in rows])
    assert forecast_mse < 0.9 * baseline_mse


def test_reloaded_speed_forest_matches_fitted_predictions(spark, odd_tables, tmp_path):
    history = samples.make_df(spark, odd_tables["observations"], schemas.HISTORY)
    held_out_rows = (
        training.train_speed_forest(history, str(tmp_path))
        .held_out_predictions()
        .collect()
    )
    loaded_model = Model.load(spark, str(tmp_path))
    predictions_by_row_id = dict(
        loaded_model.score(parse_readings(history))
        .select("row_id", "prediction")
        .collect()
    )
    assert all(
        predictions_by_row_id[row.row_id] == row.prediction for row in held_out_rows
    )
    assert loaded_model.report["errors"]["test"]["rmse"] == pytest.approx(
        rmse(held_out_rows)
    )
