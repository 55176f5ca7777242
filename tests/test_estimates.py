"""Tests that approximate results (sketches, clusters and tree models) meet their accuracy guarantees."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    timestamp_seconds,
    when,
)

from roadpace import workspace
from roadpace.functions.geo import cell_columns
from roadpace.functions.times import utc_date, utc_hour
from roadpace.jobs import vehicle_counts
from roadpace.models.clusters import cluster_positions
from roadpace.models.dictionary import estimate_cardinalities
from roadpace.operators.readings import (
    parse_complete_readings,
    is_congested,
    parse_located_readings,
)
from roadpace.plans import congestion, features, traffic
from roadpace.plans.dataset import observations
from tests import samples
from tests.comparing import assert_quantile


@pytest.fixture(scope="module")
def supplied(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def crowd(spark):
    """Return skewed readings for 60,000 vehicles in one cell over three days, a third of them from a single id."""
    row_id = col("id")
    return spark.range(180_000, numPartitions=6).select(
        when(row_id % 3 == 0, 0).otherwise(row_id % 90_000).cast("string").alias("id"),
        lit("1").alias("type"),
        timestamp_seconds(row_id * 1.44).alias("event_time"),
        lit(43.6).alias("latitude"),
        lit(-100.3).alias("longitude"),
    )


def test_speed_quantiles_are_within_one_percent_rank_error(spark, supplied, odd_dir):
    for data_dir in (supplied, odd_dir):
        readings = parse_complete_readings(observations(spark, data_dir))
        speeds = defaultdict(list)
        for vehicle_type, hour, speed in readings.select(
            "type", utc_hour("event_time"), "speed_kmh"
        ).collect():
            speeds[vehicle_type, hour].append(speed)
        rows = traffic.speed_quantiles_approx(spark, data_dir).collect()
        assert {(row.type, row.hour_of_day): row.n for row in rows} == {
            key: len(v) for key, v in speeds.items()
        }
        for row in rows:
            for fraction, estimate in (
                (0.15, row.p15),
                (0.5, row.p50),
                (0.85, row.p85),
            ):
                assert_quantile(estimate, fraction, speeds[row.type, row.hour_of_day])


def test_vehicle_and_label_counts_are_exact_at_low_cardinality(spark, odd_dir):
    readings = parse_located_readings(observations(spark, odd_dir)).withColumns(
        cell_columns()
    )
    periods = explode(array(utc_date("event_time").cast("string"), lit("all")))
    exact_counts = readings.withColumn("period", periods).groupBy(
        "cell_y", "cell_x", "period"
    )
    exact_counts = exact_counts.agg(count("*"), count_distinct("id"))
    assert sorted(traffic.distinct_vehicles_approx(spark, odd_dir).collect()) == sorted(
        exact_counts.collect()
    )

    exact_sizes = (
        features.category_dictionary(spark, odd_dir)
        .groupBy("field")
        .agg(F.sum("frequency"), count("*"))
    )
    assert sorted(features.dictionary_size_approx(spark, odd_dir).collect()) == sorted(
        exact_sizes.collect()
    )


def test_large_vehicle_counts_are_within_tolerance_and_ignore_duplicates(
    spark, crowd, tmp_path
):
    def estimate_counts(readings, name):
        vehicle_counts.save_daily_summaries(readings, str(tmp_path / name))
        periods = vehicle_counts.estimate_vehicles_per_period(
            spark, str(tmp_path / name)
        )
        return dict(periods.select("period", "vehicles").collect())

    exact_counts = {
        "1970-01-01": 40_001,
        "1970-01-02": 40_001,
        "1970-01-03": 40_001,
        "all": 60_001,
    }
    estimates = estimate_counts(crowd, "once")
    assert estimates == pytest.approx(exact_counts, rel=0.05)
    assert estimates == estimate_counts(crowd.union(crowd).repartition(11), "twice")


def test_large_dictionary_sizes_are_within_tolerance_and_ignore_duplicates(crowd):
    duplicated_df = crowd.union(crowd).repartition(11)
    sizes, sizes_with_duplicates = (
        dict(estimate_cardinalities(df).select("field", "labels").collect())
        for df in (crowd, duplicated_df)
    )
    assert sizes == pytest.approx(
        {"id": 60_001, "timestamp": 180_000, "type": 1}, rel=0.05
    )
    assert sizes == sizes_with_duplicates


def assert_clusters_converged(rows, positions):
    positions = np.array(positions)
    centroids = np.array([(row.latitude, row.longitude) for row in rows])
    assert [row.cluster for row in rows] == list(
        range(min(8, len(np.unique(positions, axis=0))))
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    squared_distances = ((positions[:, None] - centroids) ** 2).sum(axis=2)
    for row in rows:
        in_cluster = squared_distances.argmin(axis=1) == row.cluster
        assert row.readings == in_cluster.sum() > 0
        assert row.cost == pytest.approx(
            squared_distances[in_cluster, row.cluster].sum(), abs=1e-12
        )
        assert (
            np.linalg.norm(positions[in_cluster].mean(axis=0) - centroids[row.cluster])
            <= 0.001
        )


def test_slow_spot_clusters_explain_most_variance_and_are_deterministic(
    spark, supplied
):
    congested_df = parse_located_readings(observations(spark, supplied)).filter(
        is_congested()
    )
    positions = np.array(congested_df.select("latitude", "longitude").collect())
    rows = traffic.slow_spot_clusters(spark, supplied).collect()
    assert_clusters_converged(rows, positions)
    assert (
        sum(row.cost for row in rows)
        <= ((positions - positions.mean(axis=0)) ** 2).sum() / 4
    )
    assert [
        row[:4] for row in cluster_positions(congested_df.repartition(5)).collect()
    ] == [row[:4] for row in rows]


@pytest.mark.parametrize(
    "positions",
    [
        [(43.6, -100.3)] * 5,
        [(43.6, -100.3)] * 50 + [(43.7, -100.3), (-90.0, 180.0)],
        [(43.6 + n * 1e-5, -100.3) for n in range(12)],
        [(0.1 + 0.2, 1.0), (0.3, 1.0)],
    ],
    ids=["one position", "three positions", "all in one grid square", "a bit apart"],
)
def test_clustering_converges_on_few_or_close_positions(spark, positions):
    clusters_df = cluster_positions(
        workspace.create_local_df(spark, positions, "latitude double, longitude double")
    )
    assert_clusters_converged(clusters_df.collect(), positions)


def test_decision_tree_predicts_leaf_positive_rate_and_beats_constant_baseline(
    spark, supplied
):
    rows = congestion.congestion_decision_tree(spark, supplied).collect()
    train_rows = [row for row in rows if row.split == "train"]
    leaf_sizes = Counter(row.leaf for row in train_rows)
    congested_counts = Counter(row.leaf for row in train_rows if row.congested)
    assert len(leaf_sizes) <= 32
    assert all(
        row.probability
        == pytest.approx(congested_counts[row.leaf] / leaf_sizes[row.leaf])
        for row in rows
    )
    labels = np.array([row.congested for row in train_rows])
    assert (
        np.mean((labels - [row.probability for row in train_rows]) ** 2)
        <= 0.95 * labels.var()
    )


def test_random_forest_meets_minimum_auc_on_held_out_rows(spark, supplied):
    rows = congestion.congestion_random_forest(spark, supplied).collect()
    positive_scores, negative_scores = (
        np.array([row.probability for row in rows if row.congested == label])
        for label in (1, 0)
    )
    assert (
        np.mean(np.sign(positive_scores[:, None] - negative_scores)) / 2 + 0.5 >= 0.68
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )


def test_random_forest_is_independent_of_row_order_and_partitioning(
    spark, odd_dir, odd_tables, tmp_path
):
    history = odd_tables["observations"]
    shuffled_dir = samples.write_dataset(
        tmp_path, parts=2, observations=random.Random(1).sample(history, len(history))
    )
    original_rows, shuffled_rows = (
        congestion.congestion_random_forest(spark, data_dir).collect()
        for data_dir in (odd_dir, shuffled_dir)
    )
    assert sorted(original_rows) == sorted(shuffled_rows)
