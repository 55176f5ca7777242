"""Model evaluation metrics, each computed in a single aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, try_divide, var_pop, when

from roadpace.functions.aggregates import mae, rmse, fraction_where, has_multiple_values
from roadpace.models.features import CONGESTED, SPEED


def compute_regression_metrics(
    predictions_df: DataFrame, label_col: str = SPEED, by: str = "split"
) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each value of `by`. R-squared is null if the label is constant."""
    error = col("prediction") - col(label_col)
    unexplained_variance_ratio = try_divide(avg(error * error), var_pop(label_col))
    return predictions_df.groupBy(by).agg(
        count("*").alias("n"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        when(has_multiple_values(label_col), 1 - unexplained_variance_ratio).alias(
            "r2"
        ),
    )


def confusion_columns() -> list[Column]:
    """Return aggregates for the confusion matrix counts and `accuracy`, with congestion as the positive class."""
    cells = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "false_neg": (0, 1),
        "true_neg": (0, 0),
    }
    counts = [
        expr(f"count_if(prediction = {predicted} AND {CONGESTED} = {actual}) AS {name}")
        for name, (predicted, actual) in cells.items()
    ]
    return [
        *counts,
        fraction_where(col("prediction") == col(CONGESTED)).alias("accuracy"),
    ]


def compute_confusion_matrix(predictions_df: DataFrame, by: str) -> DataFrame:
    """Compute the confusion matrix counts and accuracy for each value of `by`."""
    return predictions_df.groupBy(by).agg(*confusion_columns())
