"""Congestion classifiers with closed-form scoring: multinomial and Gaussian naive Bayes, and logistic regression.

Each is fitted from Spark aggregates and applied as a native column expression. Scoring uses the
log-odds of congestion, which remain accurate where both class likelihoods would underflow.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from roadpace.models.features import CONGESTED
from roadpace.models.moments import (
    Moments,
    sql_array,
    upper_triangle_indices,
    to_symmetric_matrix,
)
from roadpace.models.regression import weighted_sum
from roadpace.models.scaler import Scaler

_VARIANCE_FLOOR = 1e-9
_MAX_NEWTON_PASSES = 100


def with_class_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the congestion `probability` and a `prediction` column thresholded at 0.5."""
    prediction = (col("probability") > 0.5).cast("int")
    return df.withColumn("probability", probability).withColumn(
        "prediction", prediction
    )


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class MultinomialBayes:
    """Multinomial naive Bayes. It requires non-negative input, so features are min-max scaled.

    Each list has one entry per class present in the training data.
    """

    classes: list[int]
    class_rows: list[int]
    log_prior: list[float]
    log_theta: list[list[float]]

    @classmethod
    def fit(
        cls,
        moments_by_class: Mapping[int, Moments],
        scaler: Scaler,
        smoothing: float = 1.0,
    ) -> Self:
        feature_min = np.array(scaler.minimum)
        feature_range = np.array(scaler.maximum) - feature_min
        class_counts = [moments.n for moments in moments_by_class.values()]
        log_prior = [
            math.log((n + smoothing) / (scaler.n + len(class_counts) * smoothing))
            for n in class_counts
        ]
        log_theta = []
        for moments in moments_by_class.values():
            scaled_mean = np.divide(
                moments.mean - feature_min,
                feature_range,
                out=np.full(len(feature_min), 0.5),
                where=feature_range > 0,
            )
            smoothed = moments.n * scaled_mean + smoothing
            log_theta.append(np.log(smoothed / smoothed.sum()).tolist())
        return cls(list(moments_by_class), class_counts, log_prior, log_theta)

    def predict(self, df: DataFrame, scaler: Scaler) -> DataFrame:
        if len(self.classes) == 1:
            return with_class_prediction(df, lit(float(self.classes[0])))
        weights = np.subtract(self.log_theta[1], self.log_theta[0]).tolist()
        log_odds = weighted_sum(
            self.log_prior[1] - self.log_prior[0], weights, scaler.by_range()
        )
        return with_class_prediction(df, logistic(log_odds))


@dataclass(frozen=True)
class GaussianBayes:
    """Gaussian naive Bayes on features scaled by standard deviation. Constant features are ignored.

    Each list has one entry per class present in the training data.
    """

    classes: list[int]
    class_rows: list[int]
    mean: list[list[float]]
    variance: list[list[float]]

    @classmethod
    def fit(cls, moments_by_class: Mapping[int, Moments], scaler: Scaler) -> Self:
        scale = np.array([1 / stddev if stddev else 0.0 for stddev in scaler.stddev])
        class_moments = moments_by_class.values()
        return cls(
            list(moments_by_class),
            [moments.n for moments in class_moments],
            [(moments.mean * scale).tolist() for moments in class_moments],
            [
                (moments.variance * scale**2 + _VARIANCE_FLOOR).tolist()
                for moments in class_moments
            ],
        )

    def predict(self, df: DataFrame, scaler: Scaler) -> DataFrame:
        if len(self.classes) == 1:
            return with_class_prediction(df, lit(float(self.classes[0])))
        log_odds = lit(math.log(self.class_rows[1] / self.class_rows[0]))
        for feature_index, z in enumerate(scaler.by_deviation()):
            if scaler.stddev[feature_index]:
                log_odds += self._log_density(1, feature_index, z) - self._log_density(
                    0, feature_index, z
                )
        return with_class_prediction(df, logistic(log_odds))

    def _log_density(self, label: int, feature_index: int, z: Column) -> Column:
        deviation = z - self.mean[label][feature_index]
        variance = self.variance[label][feature_index]
        return -0.5 * (math.log(variance) + deviation * deviation / variance)


@dataclass(frozen=True)
class LogisticRegression:
    """Logistic regression on features scaled by standard deviation.

    If the training data has a single class, it is stored in `only_class` and the weights are unused.
    """

    intercept: float
    weights: list[float]
    only_class: int | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        moments_by_class: Mapping[int, Moments],
        scaler: Scaler,
        l2_penalty: float = 0.01,
    ) -> Self:
        """Minimise the mean log loss plus `l2_penalty` * sum(w^2) / 2 using Newton's method.

        With so few features, the full Hessian is cheap to compute on each pass. About five passes
        converge to machine precision, whereas a quasi-Newton solver needs dozens.
        """
        n_features = len(scaler.features)
        if len(moments_by_class) == 1:
            return cls(0.0, [0.0] * n_features, only_class=next(iter(moments_by_class)))

        # Centre the features to keep the Hessian well conditioned; the intercept is corrected at the end.
        scaled_means = [
            m / s if s else 0.0 for m, s in zip(scaler.mean, scaler.stddev, strict=True)
        ]
        terms = [
            lit(1.0),
            *(
                z - mean
                for z, mean in zip(scaler.by_deviation(), scaled_means, strict=True)
            ),
        ]
        design_df = train_df.select(
            CONGESTED, *[term.alias(f"x{i}") for i, term in enumerate(terms)]
        )
        penalties = np.array([0.0] + [l2_penalty] * n_features)

        best_weights = np.array(
            [math.log(moments_by_class[1].n / moments_by_class[0].n)]
            + [0.0] * n_features
        )
        best_loss = math.inf
        step = np.zeros(n_features + 1)
        for _ in range(_MAX_NEWTON_PASSES):
            trial_weights = best_weights - step
            loss, gradient, hessian = _compute_log_loss(design_df, trial_weights)
            loss += penalties @ trial_weights**2 / 2
            if loss > best_loss + 1e-12:
                step /= 2
                continue
            best_weights, best_loss = trial_weights, loss
            step = np.linalg.solve(
                hessian + np.diag(penalties), gradient + penalties * best_weights
            )
            if np.abs(step).max() < 1e-6:
                intercept, *weights = (best_weights - step).tolist()
                return cls(intercept - float(np.dot(weights, scaled_means)), weights)
        raise ArithmeticError(f"no convergence in {_MAX_NEWTON_PASSES} passes")

    def predict(self, df: DataFrame, scaler: Scaler) -> DataFrame:
        if self.only_class is not None:
            return with_class_prediction(df, lit(float(self.only_class)))
        log_odds = weighted_sum(self.intercept, self.weights, scaler.by_deviation())
        return with_class_prediction(df, logistic(log_odds))


def _compute_log_loss(
    design_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, its gradient and its Hessian at `weights` in a single pass."""
    columns = [f"x{i}" for i in range(len(weights))]
    margin = weighted_sum(0.0, weights.tolist(), [col(name) for name in columns])
    scored_df = design_df.withColumn("margin", margin).withColumn(
        "p", logistic(col("margin"))
    )
    loss, gradient, hessian_upper = scored_df.agg(
        expr(
            f"avg(greatest(margin, 0) + log1p(exp(-abs(margin))) - {CONGESTED} * margin)"
        ),
        sql_array(f"avg((p - {CONGESTED}) * {name})" for name in columns),
        sql_array(
            f"avg(p * (1 - p) * {columns[i]} * {columns[j]})"
            for i, j in upper_triangle_indices(len(columns))
        ),
    ).first()
    return loss, np.array(gradient), to_symmetric_matrix(hessian_upper, len(columns))
