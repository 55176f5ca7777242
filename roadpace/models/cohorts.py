"""Retrain the hourly speed model from pre-aggregated statistics without rescanning historical readings.

A cohort is the set of readings with the same id and type, so both dictionary indices are constant
within it. The moments of its other variables are independent of any dictionary and are computed once;
each refit ranks the cohorts' category labels and pools their moments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadpace.functions.times import utc_hour
from roadpace.models.dictionary import Dictionary
from roadpace.models.features import HOURLY_FEATURES, SPEED, NothingToLearn
from roadpace.models.model import Model, fit_regression_from_moments
from roadpace.models.moments import (
    Moments,
    sql_array,
    upper_triangle_indices,
    moment_columns,
)
from roadpace.models.regression import Penalty

VARIABLES = (*HOURLY_FEATURES.names, SPEED)

_WITHIN_COHORT_VARIABLES = ("latitude", "longitude", "hour", SPEED)


def summarise_cohorts(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate readings into one row of moments per cohort and `by` group."""
    with_hour_df = readings.withColumn("hour", utc_hour("event_time"))
    return with_hour_df.groupBy(*by, "id", "type").agg(
        *moment_columns(_WITHIN_COHORT_VARIABLES)
    )


def global_means() -> Column:
    """Return an aggregate expression over cohorts for the overall means of the within-cohort variables."""
    return sql_array(
        _weighted_mean_sql(_statistic_sql("mean", name))
        for name in _WITHIN_COHORT_VARIABLES
    )


def pooled_moment_columns() -> list[Column]:
    """Return aggregate expressions that pool indexed cohorts into the moments of `VARIABLES`.

    Values are centred on the `centre` column before multiplying, to avoid catastrophic cancellation
    with large coordinates. The indices start at 0, so they need no centring.
    """

    def centred_mean_sql(name: str) -> str:
        mean = _statistic_sql("mean", name)
        return (
            f"({mean} - {_statistic_sql('centre', name)})"
            if name in _WITHIN_COHORT_VARIABLES
            else mean
        )

    def covariance_sql(a: str, b: str) -> str:
        product = f"{centred_mean_sql(a)} * {centred_mean_sql(b)}"
        if a in _WITHIN_COHORT_VARIABLES and b in _WITHIN_COHORT_VARIABLES:
            pair_index = upper_triangle_indices(len(_WITHIN_COHORT_VARIABLES)).index(
                (_WITHIN_COHORT_VARIABLES.index(a), _WITHIN_COHORT_VARIABLES.index(b))
            )
            product += f" + covariance[{pair_index}]"
        return f"{_weighted_mean_sql(product)} - {_weighted_mean_sql(centred_mean_sql(a))} * {_weighted_mean_sql(centred_mean_sql(b))}"

    pairs = [
        (VARIABLES[i], VARIABLES[j]) for i, j in upper_triangle_indices(len(VARIABLES))
    ]
    return [
        F.sum("n").alias("n"),
        sql_array(
            _weighted_mean_sql(_statistic_sql("mean", name)) for name in VARIABLES
        ).alias("mean"),
        sql_array(covariance_sql(a, b) for a, b in pairs).alias("covariance"),
        sql_array(
            f"min({_statistic_sql('minimum', name)})" for name in VARIABLES
        ).alias("minimum"),
        sql_array(
            f"max({_statistic_sql('maximum', name)})" for name in VARIABLES
        ).alias("maximum"),
    ]


def _statistic_sql(array_column: str, variable: str) -> str:
    """Return SQL for a variable's cohort statistic. An index is constant, so it is its own mean, min and max."""
    return (
        f"{array_column}[{_WITHIN_COHORT_VARIABLES.index(variable)}]"
        if variable in _WITHIN_COHORT_VARIABLES
        else f"double({variable})"
    )


def _weighted_mean_sql(expr: str) -> str:
    return f"(sum(n * ({expr})) / sum(n))"


def fit_hourly(cohorts_df: DataFrame, penalty: Penalty = Penalty()) -> Model:
    """Fit the hourly speed model on all readings summarised by the given materialised cohorts."""
    n_rows, means = cohorts_df.agg(F.sum("n"), global_means()).first()
    if not n_rows:
        raise NothingToLearn("there are no complete readings")
    dictionary = Dictionary.learn(
        cohorts_df, HOURLY_FEATURES.categories, weight=col("n")
    )
    pooled_row = (
        dictionary.index(cohorts_df)
        .withColumn("centre", lit(means))
        .agg(*pooled_moment_columns())
        .first()
    )
    return fit_regression_from_moments(
        dictionary, Moments.from_row(VARIABLES, pooled_row), penalty
    )
