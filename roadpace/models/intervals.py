"""Prediction intervals using split conformal prediction (Lei et al., 2018).

The method makes no assumption about the error distribution: a margin that covers a given fraction of
the calibration rows achieves the same coverage on new rows from the same distribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadpace.models.features import SPEED
from roadpace.operators.lookup import LookupTable
from roadpace.operators.ordering import with_value_positions


def compute_error_margins(
    calibration_df: DataFrame, group_col: str, coverage_percent: int = 90
) -> LookupTable:
    """Compute the `margin` for each group from predictions on held-out rows.

    The margin is the smallest of a group's n absolute errors whose rank is at least (n + 1) * coverage.
    Groups with too few rows to reach that rank get no margin.
    """
    error_counts_df = calibration_df.groupBy(
        group_col, F.abs(col("prediction") - col(SPEED)).alias("margin")
    ).count()
    rank = expr(f"((total + 1) * {coverage_percent} + 99) div 100")
    margins_df = with_value_positions(error_counts_df, [group_col], "margin").filter(
        (col("before") < rank) & (rank <= col("through"))
    )
    return LookupTable.of(
        margins_df.select(group_col, "margin", "total"), [group_col], "total"
    )


def with_prediction_interval(
    predictions_df: DataFrame, margins: LookupTable
) -> DataFrame:
    """Add `lower_kmh` and `upper_kmh` to a batch or stream. Both are null if the group has no margin."""
    bounds = {
        "lower_kmh": expr("prediction - margin"),
        "upper_kmh": expr("prediction + margin"),
    }
    return margins.join(predictions_df, ["margin"]).withColumns(bounds).drop("margin")
