"""Monitoring metrics that compare a deployed model's stored predictions with measured speeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadpace.functions.aggregates import mae, rmse
from roadpace.functions.geo import CELL_COLUMNS, cell_columns, has_valid_location
from roadpace.functions.times import utc_date
from roadpace.functions.values import finite_or_null, is_finite
from roadpace.operators.ordering import top_k_per_group, with_value_positions
from roadpace.operators.readings import is_congested
from roadpace.operators.timeline import with_trailing_aggregates_skew_safe
from roadpace.schemas import POINT_KEY


def prediction_error() -> Column:
    return col("prediction") - col("speed_kmh")


def filter_comparable_points(points: DataFrame) -> DataFrame:
    """Keep points that have both a finite speed and a finite prediction."""
    return points.filter(is_finite("speed_kmh", "prediction"))


def compute_error_rollup(points: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE by day and type, with subtotals identified by `level`.

    The cube runs on pre-aggregated groups to avoid expanding every point four times.
    """
    error = prediction_error()
    partial_sums = (
        filter_comparable_points(points)
        .groupBy(
            utc_date("point_time").alias("day"), finite_or_null("type").alias("type")
        )
        .agg(
            F.count("*").alias("points"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
    )
    count = F.sum("points")
    level = lit(["day_type", "day", "type", "all"])[grouping_id().cast("int")]
    totals = partial_sums.cube("day", "type").agg(
        level.alias("level"),
        count.alias("points"),
        (F.sum("signed") / count).alias("bias"),
        (F.sum("absolute") / count).alias("mae"),
        sqrt(F.sum("squared") / count).alias("rmse"),
    )
    return totals.select("level", "day", "type", "points", "bias", "mae", "rmse")


def compute_error_by_cell(points: DataFrame) -> DataFrame:
    """Compute mean speed, mean prediction and RMSE for each map cell."""
    return (
        filter_comparable_points(points)
        .filter(has_valid_location())
        .withColumns(cell_columns())
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("points"),
            count_distinct("vehicle").alias("vehicles"),
            avg("speed_kmh").alias("mean_speed"),
            avg("prediction").alias("mean_prediction"),
            rmse(prediction_error()).alias("rmse"),
        )
    )


def find_worst_vehicles(
    points: DataFrame, k: int = 10, min_points: int = 20
) -> DataFrame:
    """Return the `k` vehicles with the highest MAE per day, among those with at least `min_points` that day."""
    vehicle_errors = (
        filter_comparable_points(points)
        .groupBy(utc_date("point_time").alias("day"), "vehicle")
        .agg(F.count("*").alias("points"), mae(prediction_error()).alias("mae"))
        .filter(col("points") >= min_points)
    )
    # Round to six decimals so that floating-point summation order does not break ties.
    ranked = top_k_per_group(
        vehicle_errors, "day", [F.round("mae", 6).desc(), "vehicle"], k
    )
    return ranked.select("day", "position", "vehicle", "points", "mae")


def compute_calibration(points: DataFrame, band_kmh: int = 5) -> DataFrame:
    """Summarise the measured speeds in each band of predicted speed, including their exact median."""
    quotient = col("prediction") / band_kmh
    # `floor` converts to a long. Doubles too large for a long are already whole numbers.
    band_index = when(
        F.abs(quotient) < 2.0**53, floor(quotient).cast("double")
    ).otherwise(quotient)
    counts = (
        filter_comparable_points(points)
        .groupBy((band_index * band_kmh).alias("band_start"), "speed_kmh")
        .agg(F.count("*").alias("count"), F.sum("prediction").alias("prediction_sum"))
    )
    speed = col("speed_kmh")
    count = col("count")
    total = col("total")
    spans_median = (2 * col("before") <= total) & (2 * col("through") >= total)
    return (
        with_value_positions(counts, ["band_start"], "speed_kmh")
        .groupBy("band_start")
        .agg(
            F.sum(count).alias("points"),
            (F.sum("prediction_sum") / F.sum(count)).alias("mean_prediction"),
            (F.sum(speed * count) / F.sum(count)).alias("mean_speed"),
            avg(when(spans_median, speed)).alias("median_speed"),
            (F.sum(when(is_congested(), count).otherwise(0)) / F.sum(count)).alias(
                "congested_share"
            ),
        )
    )


def compute_rolling_error(points: DataFrame, window_seconds: int = 300) -> DataFrame:
    """For each point, compute its vehicle's mean and maximum absolute error over the trailing `window_seconds`."""
    errors = filter_comparable_points(points).select(
        *POINT_KEY, F.abs(prediction_error()).alias("error")
    )
    trailing = with_trailing_aggregates_skew_safe(
        errors,
        "vehicle",
        "point_time",
        window_seconds,
        sums={"points": lit(1), "error_sum": col("error")},
        maxima={"max_error": col("error")},
    )
    mean_error = col("error_sum") / col("points")
    return trailing.select(*POINT_KEY, "points", mean_error.alias("mae"), "max_error")


def compute_threshold_curve(points: DataFrame, max_threshold: int = 60) -> DataFrame:
    """Compute the confusion matrix of the alarm `prediction < threshold` for each integer threshold.

    Each point is counted once, in the histogram bin of the lowest threshold at which it raises an alarm.
    """
    clamped = least(greatest("prediction", lit(-1.0)), lit(float(max_threshold)))
    histogram = (
        filter_comparable_points(points)
        .groupBy(
            (floor(clamped) + 1).alias("first_alarm"), is_congested().alias("congested")
        )
        .count()
        .agg(collect_list(struct("first_alarm", "congested", "count")).alias("bars"))
    )
    thresholds = histogram.select(
        explode(sequence(lit(0), lit(max_threshold))).alias("threshold_kmh"), "bars"
    )

    def count_outcome(alarm: bool, congested: bool) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            raises_alarm = bucket["first_alarm"] <= col("threshold_kmh")
            matches = (raises_alarm == alarm) & (bucket["congested"] == congested)
            return acc + when(matches, bucket["count"]).otherwise(0)

        return aggregate("bars", lit(0).cast("long"), add_bucket)

    counts = thresholds.select(
        "threshold_kmh",
        count_outcome(alarm=True, congested=True).alias("true_pos"),
        count_outcome(alarm=True, congested=False).alias("false_pos"),
        count_outcome(alarm=False, congested=True).alias("false_neg"),
        count_outcome(alarm=False, congested=False).alias("true_neg"),
    )
    true_pos = col("true_pos")
    return counts.withColumns(
        {
            "alarm_precision": try_divide(true_pos, true_pos + col("false_pos")),
            "alarm_recall": try_divide(true_pos, true_pos + col("false_neg")),
        }
    )
