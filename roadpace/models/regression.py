"""Elastic-net linear regression, solved from moments aggregated by Spark.

With z the features divided by their standard deviation, lambda the penalty strength, alpha the mix
and sigma the label's population standard deviation, the fit minimises

    mean((label - b - dot(w, z))^2) / 2  +  lambda * alpha * sum(|w|)  +  lambda * (1 - alpha) * sum(w^2) / (2 * sigma)

which matches MLlib's LinearRegression without standardisation. Solving from moments gives the exact
minimum in a single pass over the data, and lets many models share that pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpace.models.moments import Moments
from roadpace.models.scaler import Scaler


@dataclass(frozen=True)
class Penalty:
    """The regularisation `strength` and the elastic-net `mix`, from 0 (ridge) to 1 (lasso)."""

    strength: float = 0.3
    mix: float = 0.8

    def __post_init__(self) -> None:
        if self.strength < 0 or not 0 <= self.mix <= 1:
            raise ValueError(
                f"need a strength of at least 0 and a mix from 0 to 1, not {self}"
            )


def weighted_sum(
    intercept: float, weights: Sequence[float], terms: Sequence[Column]
) -> Column:
    products = (weight * term for weight, term in zip(weights, terms, strict=True))
    return sum(products, lit(intercept))


@dataclass(frozen=True)
class LinearRegression:
    """A fitted linear model: the intercept and the weights on the scaled features."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, training_moments: Moments, penalty: Penalty) -> Self:
        """Fit the model from moments whose last variable is the label."""
        scale = _inverse_stddevs(training_moments)
        label_stddev = np.sqrt(training_moments.variance[-1])
        weights = np.zeros(len(scale))
        if label_stddev > 0:
            l2_penalty = penalty.strength * (1 - penalty.mix) / label_stddev
            gram = training_moments.covariance[:-1, :-1] * np.outer(
                scale, scale
            ) + l2_penalty * np.eye(len(scale))
            weights = _solve_lasso(
                gram,
                training_moments.covariance[:-1, -1] * scale,
                penalty.strength * penalty.mix,
            )
        return cls(
            float(
                training_moments.mean[-1]
                - training_moments.mean[:-1] @ (weights * scale)
            ),
            weights.tolist(),
        )

    def slopes(self, training_moments: Moments) -> np.ndarray:
        """Return the weights on the unscaled features."""
        return np.array(self.weights) * _inverse_stddevs(training_moments)

    def rmse(self, training_moments: Moments, eval_moments: Moments) -> float:
        """Compute the exact RMSE on the rows summarised by `eval_moments`, without rescanning them."""
        residual_weights = np.append(self.slopes(training_moments), -1.0)
        bias = self.intercept + residual_weights @ eval_moments.mean
        return float(
            np.sqrt(
                max(residual_weights @ eval_moments.covariance @ residual_weights, 0)
                + bias**2
            )
        )

    def predict(self, df: DataFrame, scaler: Scaler) -> DataFrame:
        """Add `prediction`, which is not clamped to plausible speeds."""
        return df.withColumn(
            "prediction",
            weighted_sum(self.intercept, self.weights, scaler.by_deviation()),
        )


def fit_per_group(
    moments_df: DataFrame, group_col: str, variables: Sequence[str], penalty: Penalty
) -> DataFrame:
    """Fit one regression per row of grouped moments, on the executors.

    Returns the group column, `train_rows`, `label_mean`, `intercept`, and the arrays `weights` (on
    scaled features) and `slopes` (on unscaled features).
    """
    model_schema = StructType.fromDDL(
        "train_rows long, label_mean double, intercept double, weights array<double>, slopes array<double>"
    )
    arrow_schema = to_arrow_schema(model_schema)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model_rows = []
            for row in batch.drop_columns(group_col).to_pylist():
                training_moments = Moments.from_row(variables, row)
                model = LinearRegression.fit(training_moments, penalty)
                slopes = model.slopes(training_moments).tolist()
                values = (
                    training_moments.n,
                    training_moments.mean[-1],
                    model.intercept,
                    model.weights,
                    slopes,
                )
                model_rows.append(dict(zip(arrow_schema.names, values, strict=True)))
            yield pa.RecordBatch.from_pylist(model_rows, arrow_schema).add_column(
                0, group_col, batch[group_col]
            )

    return moments_df.mapInArrow(
        fit_batches, StructType([moments_df.schema[group_col], *model_schema])
    )


def predict_with_slopes(features: Sequence[str]) -> Column:
    """Return the prediction expression for rows joined with their group's `fit_per_group` output."""
    terms = (col("slopes")[index] * col(name) for index, name in enumerate(features))
    return sum(terms, col("intercept"))


def _inverse_stddevs(training_moments: Moments) -> np.ndarray:
    stddevs = training_moments.stddev[:-1]
    return np.divide(1, stddevs, out=np.zeros(len(stddevs)), where=stddevs > 0)


def _solve_lasso(gram: np.ndarray, target: np.ndarray, l1_penalty: float) -> np.ndarray:
    """Return the w that exactly minimises w @ gram @ w / 2 - target @ w + l1_penalty * sum(|w|).

    Given the active set (the non-zero weights) and its signs, the minimum solves a linear system.
    With only a few features an exhaustive search is feasible. Unlike iterative descent, it does not
    slow down on correlated features, such as latitude and longitude with their placeholder values.
    """
    if not (np.isfinite(gram).all() and np.isfinite(target).all()):
        raise OverflowError("the training rows hold values too large to be squared")
    best_weights = np.zeros(len(target))
    best_loss = 0.0
    for num_active in range(1, len(target) + 1):
        signs = np.array(list(product((-1, 1), repeat=num_active)))
        for active in map(list, combinations(range(len(target)), num_active)):
            active_gram = gram[np.ix_(active, active)]
            solutions = np.linalg.lstsq(
                active_gram, (target[active] - l1_penalty * signs).T, rcond=1e-12
            )[0].T
            for weights in solutions[(np.sign(solutions) == signs).all(axis=1)]:
                loss = (
                    weights @ active_gram @ weights / 2
                    - target[active] @ weights
                    + l1_penalty * np.abs(weights).sum()
                )
                if loss < best_loss:
                    best_weights = np.zeros(len(target))
                    best_loss = loss
                    best_weights[active] = weights
    return best_weights
