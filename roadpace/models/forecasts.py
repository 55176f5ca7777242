"""Short-term forecasts of a vehicle's next reported speed and a cell's speed in the next 15-minute slot."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    timestamp_seconds,
    try_divide,
    when,
)

from roadpace import workspace
from roadpace.functions.geo import CELL_COLUMNS, cell_columns
from roadpace.functions.times import HOUR, period_index
from roadpace.models.dictionary import Dictionary
from roadpace.models.features import SPEED, Examples, FeatureSet, NothingToLearn
from roadpace.models.model import fit_regression_from_moments
from roadpace.models.moments import compute_moments_by_group
from roadpace.models.regression import Penalty
from roadpace.operators.lookup import LookupTable
from roadpace.operators.readings import (
    all_not_null,
    is_training,
    get_latest_per_instant,
    with_split,
)
from roadpace.operators.timeline import with_previous

NEXT_SPEED = "next_speed"
MOTION_FEATURES = FeatureSet(
    ("latitude", "longitude", "speed_kmh", "acceleration", "distance")
)

_SLOT_SECONDS = 900
_CELL_FEATURES = (SPEED, "speed_around", "usual_speed")


def build_next_speed_examples(
    readings: DataFrame, max_gap_seconds: int = 60
) -> Examples:
    """Label each reading that has all motion features with its vehicle's next speed within `max_gap_seconds`."""
    lag_cols = ["row_id", *MOTION_FEATURES.names]
    timeline = with_previous(
        get_latest_per_instant(readings, MOTION_FEATURES.names),
        "id",
        "event_time",
        lag_cols,
        max_gap_seconds,
    )
    pairs = timeline.select("previous.*", col(SPEED).alias(NEXT_SPEED)).filter(
        all_not_null(*MOTION_FEATURES.names)
    )
    return Examples.from_readings(pairs, MOTION_FEATURES).spooled(NEXT_SPEED)


def forecast_cells(
    located_readings: DataFrame, model_path: str, penalty: Penalty = Penalty()
) -> DataFrame:
    """Forecast the next slot's mean speed for every cell and 15-minute slot that has readings.

    Fits a regression and saves it to `model_path`. Its features are the cell's current mean speed, the mean
    speed of its 3x3 neighbourhood, and its historical mean speed excluding the target slot. Readings within
    an hour are highly correlated, so whole hours are held out of both the fit and the historical means to
    avoid leakage. `split` refers to the hour being forecast. `next_speed` is the actual value, null if unknown.
    """
    slot = period_index("event_time", _SLOT_SECONDS).alias("slot")
    grouped = located_readings.withColumns(cell_columns()).groupBy(slot, *CELL_COLUMNS)
    slots = workspace.spool(
        _split_by_hour(
            grouped.agg(count("*").alias("n"), F.sum(SPEED).alias("total")), col("slot")
        )
    )

    exploded = slots.withColumn(
        "step", explode(lit([list(offset) for offset in product((-1, 0, 1), repeat=2)]))
    )
    neighbour_cols = [
        (col(name) + col("step")[axis]).alias(name)
        for axis, name in enumerate(CELL_COLUMNS)
    ]
    neighbour_speeds = exploded.groupBy("slot", *neighbour_cols).agg(
        (F.sum("total") / F.sum("n")).alias("speed_around")
    )
    next_slots = slots.selectExpr(
        "slot - 1 AS slot", *CELL_COLUMNS, "n AS next_n", "total AS next_total"
    )
    cell_totals = (
        slots.filter(is_training())
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("n").alias("usual_n"), F.sum("total").alias("usual_total"))
    )

    join_keys = ["slot", *CELL_COLUMNS]
    joined = (
        slots.withColumn("trains_now", is_training())
        .join(neighbour_speeds, join_keys)
        .join(next_slots, join_keys, "left")
    )
    joined = LookupTable.of(cell_totals, CELL_COLUMNS, "usual_n").join(
        _split_by_hour(joined, col("slot") + 1), ["usual_n", "usual_total"]
    )
    n_excl_target, total_excl_target = (
        col(f"usual_{name}")
        - coalesce(when(is_training(), col(f"next_{name}")), lit(0))
        for name in ("n", "total")
    )
    speed_cols = {
        SPEED: expr("total / n"),
        NEXT_SPEED: expr("next_total / next_n"),
        "usual_speed": coalesce(
            try_divide(total_excl_target, n_excl_target), expr("total / n")
        ),
    }
    features_df = workspace.spool(joined.withColumns(speed_cols))

    train_df = features_df.filter(
        col("trains_now") & is_training() & all_not_null(NEXT_SPEED)
    )
    train_moments = compute_moments_by_group(
        train_df, [*_CELL_FEATURES, NEXT_SPEED], lit(True)
    ).get(True)
    if train_moments is None:
        raise NothingToLearn(
            "no cell has readings in two consecutive quarter hours of the training side"
        )
    model = fit_regression_from_moments(
        Dictionary.learn(features_df, ()), train_moments, penalty
    )
    model.save(model_path)
    slot_start = timestamp_seconds(col("slot") * _SLOT_SECONDS).alias("slot_start")
    return model.predict(features_df).select(
        slot_start, *CELL_COLUMNS, "split", SPEED, NEXT_SPEED, "prediction"
    )


def _split_by_hour(df: DataFrame, slot: Column) -> DataFrame:
    return with_split(
        df.withColumn("hour_number", floor(slot * _SLOT_SECONDS / HOUR)), "hour_number"
    )
