"""Monitoring reports on the predictions that a deployed model wrote to the time-series store."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators import monitoring
from roadpace.plans.dataset import stored_points


def prediction_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prediction error by day and vehicle type, with subtotals and a grand total."""
    return monitoring.compute_error_rollup(stored_points(spark, data_dir))


def prediction_error_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction error by grid cell to show where the model over- or underestimates speed."""
    return monitoring.compute_error_by_cell(stored_points(spark, data_dir))


def worst_predicted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicles with the highest prediction error for each day."""
    return monitoring.find_worst_vehicles(stored_points(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed speeds within each 5 km/h prediction bin."""
    return monitoring.compute_calibration(stored_points(spark, data_dir))


def rolling_vehicle_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's prediction error over a trailing five-minute window at each point."""
    return monitoring.compute_rolling_error(stored_points(spark, data_dir))


def congestion_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per threshold when a low predicted speed is used as a congestion alert."""
    return monitoring.compute_threshold_curve(stored_points(spark, data_dir))
