"""Count, means, covariances and ranges for a small set of variables.

These are sufficient statistics for the scaler, the linear regression and the naive Bayes models,
and they can be pooled across disjoint groups. A single aggregation can therefore be reused for any
number of fits, such as every fold and penalty in a cross-validation.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from operator import itemgetter
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr, when

from roadpace import workspace


def upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return a square matrix's upper-triangle indices in row-major order, as used by the `covariance` column."""
    return list(combinations_with_replacement(range(size), 2))


def to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in `upper_triangle_indices` order."""
    matrix = np.zeros((size, size))
    upper_indices = np.triu_indices(size)
    matrix[upper_indices] = matrix[upper_indices[::-1]] = upper_triangle
    return matrix


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(expressions)})")


def moment_columns(variables: Sequence[str]) -> list[Column]:
    """Return the aggregates `n`, `mean`, `covariance` (population), `minimum` and `maximum`."""
    values = [f"double({name})" for name in variables]
    covariances = [
        f"var_pop({values[i]})" if i == j else f"covar_pop({values[i]}, {values[j]})"
        for i, j in upper_triangle_indices(len(values))
    ]
    return [
        count("*").alias("n"),
        sql_array(f"sum({value}) / count(*)" for value in values).alias("mean"),
        sql_array(covariances).alias("covariance"),
        sql_array(f"min({value})" for value in values).alias("minimum"),
        sql_array(f"max({value})" for value in values).alias("maximum"),
    ]


@dataclass(frozen=True)
class Moments:
    """The moments of one non-empty group of rows."""

    variables: tuple[str, ...]
    n: int
    mean: np.ndarray
    covariance: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray

    @classmethod
    def from_row(cls, variables: Sequence[str], row: Mapping[str, Any]) -> Self:
        """Build an instance from a row aggregated with `moment_columns`."""
        mean, upper_triangle, minimum, maximum = (
            np.array(row[name], dtype=float)
            for name in ("mean", "covariance", "minimum", "maximum")
        )
        covariance = to_symmetric_matrix(upper_triangle, len(variables))
        return cls(tuple(variables), int(row["n"]), mean, covariance, minimum, maximum)

    @classmethod
    def pool(cls, groups: Iterable[Self]) -> Self:
        """Combine the moments of disjoint groups into the moments of their union."""
        groups = list(groups)
        n = sum(group.n for group in groups)
        mean = sum(group.n / n * group.mean for group in groups)
        covariance = sum(
            group.n
            / n
            * (group.covariance + np.outer(group.mean - mean, group.mean - mean))
            for group in groups
        )
        minimum = np.min([group.minimum for group in groups], axis=0)
        maximum = np.max([group.maximum for group in groups], axis=0)
        return cls(groups[0].variables, n, mean, covariance, minimum, maximum)

    def select(self, variables: Sequence[str]) -> Self:
        indices = [self.variables.index(name) for name in variables]
        covariance = self.covariance[np.ix_(indices, indices)]
        return type(self)(
            tuple(variables),
            self.n,
            self.mean[indices],
            covariance,
            self.minimum[indices],
            self.maximum[indices],
        )

    @property
    def variance(self) -> np.ndarray:
        """Population variances; exactly 0 for a constant variable, regardless of floating-point error."""
        return np.where(
            self.minimum < self.maximum, np.diag(self.covariance).clip(min=0), 0.0
        )

    @property
    def stddev(self) -> np.ndarray:
        """Sample standard deviations; 0 for a constant variable or a single row."""
        return np.sqrt(self.variance * self.n / max(self.n - 1, 1))


def compute_moments_by_group(
    df: DataFrame, variables: Sequence[str], group_col: Column
) -> dict[Any, Moments]:
    """Collect the moments for each value of `group_col`, which must have low cardinality (e.g. class, fold, split)."""
    rows = (
        df.groupBy(group_col.alias("group")).agg(*moment_columns(variables)).collect()
    )
    return {
        row["group"]: Moments.from_row(variables, row)
        for row in sorted(rows, key=itemgetter("group"))
    }


def compute_correlations(
    df: DataFrame, variables: Sequence[str], nullable_variables: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of every pair of variables, over the rows where both are non-null.

    Only `nullable_variables` may contain nulls. Rows are grouped by which of those are non-null.
    """
    non_null_key = concat_ws(
        ",", *[when(col(name).isNotNull(), name) for name in nullable_variables]
    )
    moments_by_group = compute_moments_by_group(df, variables, non_null_key)

    def compute_pair_correlation(pair: tuple[str, str]) -> tuple[int, float | None]:
        required = set(pair) & set(nullable_variables)
        pair_moments = [
            moments.select(pair)
            for key, moments in moments_by_group.items()
            if required <= set(key.split(","))
        ]
        if not pair_moments:
            return 0, None
        pooled = Moments.pool(pair_moments)
        stddev_product = np.sqrt(pooled.variance).prod()
        return pooled.n, (
            float(np.clip(pooled.covariance[0, 1] / stddev_product, -1, 1))
            if stddev_product
            else None
        )

    rows = [
        (*pair, *compute_pair_correlation(pair)) for pair in combinations(variables, 2)
    ]
    schema = "variable_a string, variable_b string, n long, correlation double"
    return workspace.create_local_df(df.sparkSession, rows, schema)
