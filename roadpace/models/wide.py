"""Linear models with one weight per label of each categorical feature, such as each vehicle and cell.

With numeric features scaled by standard deviation and labels one-hot encoded, the speed and congestion models minimise

    Σ (speed - b - w·x)²  +  penalty Σw²    and    2 Σ log loss(congested, b + w·x)  +  penalty Σw².

Readings with identical features are pre-aggregated, which also reduces skew from hot vehicles. If the solver's vectors
fit within the broadcast limit, training uses the L-BFGS solver in `descent`. Otherwise the weights stay in a DataFrame
and conjugate gradient runs as joins. In both cases the weights are stored with their labels in the dictionary table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from roadpace import workspace
from roadpace.models import descent
from roadpace.models.classifiers import logistic, with_class_prediction
from roadpace.models.dictionary import Dictionary
from roadpace.models.features import CONGESTED
from roadpace.models.regression import weighted_sum
from roadpace.models.scaler import Scaler
from roadpace.models.vectors import VectorLayout
from roadpace.operators.lookup import LookupTable, Size

# L-BFGS stores the last ten steps and gradients, plus about as many working vectors.
_SOLVER_BYTES_PER_WEIGHT = 32 * 8
_MAX_ITERATIONS = 2_000
_MAX_NEWTON_STEPS = 100
_INTERCEPT_SLOT = descent.INTERCEPT_SLOT

# Takes the pre-aggregated readings, their layout and the penalty; returns a DataFrame of `slot` and `weight`.
Solver = Callable[[DataFrame, VectorLayout, float], DataFrame]


@dataclass(frozen=True)
class WideRegression:
    """The intercept and scaled numeric feature weights. The weights for `categories` are stored in the dictionary."""

    intercept: float
    weights: list[float]
    categories: list[str]

    def predict(self, rows: DataFrame, scaler: Scaler) -> DataFrame:
        """Add the unclamped `prediction`. Labels not seen in training contribute zero."""
        base = weighted_sum(self.intercept, self.weights, scaler.by_deviation())
        return rows.withColumn(
            "prediction",
            sum((zeroifnull(f"{name}_weight") for name in self.categories), base),
        )


@dataclass(frozen=True)
class WideClassifier(WideRegression):
    """A linear model of the log-odds of congestion. The intercept is infinite if trained on a single class."""

    def predict(self, rows: DataFrame, scaler: Scaler) -> DataFrame:
        return with_class_prediction(
            super().predict(rows, scaler), logistic(col("prediction"))
        )


def fit_ridge(
    train_df: DataFrame, layout: VectorLayout, label: str, penalty: float
) -> tuple[Dictionary, WideRegression]:
    """Fit on the rows `layout` was built from. Return its dictionary with each label's `weight`, and the model."""
    solver = _by_lbfgs if _fits_in_memory(layout) else _by_joins
    return _fit_with_solver(train_df, layout, label, penalty, solver, WideRegression)


def fit_logistic(
    train_df: DataFrame, layout: VectorLayout, penalty: float
) -> tuple[Dictionary, WideClassifier]:
    """Like `fit_ridge`, but model the probability that a reading is `congested`."""
    min_class, max_class = train_df.agg(F.min(CONGESTED), F.max(CONGESTED)).first()
    if min_class == max_class:
        solver = _solve_single_class
    else:
        solver = _logistic_by_lbfgs if _fits_in_memory(layout) else _logistic_by_joins
    return _fit_with_solver(
        train_df, layout, CONGESTED, penalty, solver, WideClassifier
    )


def _fits_in_memory(layout: VectorLayout) -> bool:
    """Check the L-BFGS state against the broadcast limit, excluding per-vehicle weights as they stay on executors."""
    state_size = Size(
        bytes=descent.WeightIndex.of(layout).size * _SOLVER_BYTES_PER_WEIGHT
    )
    return state_size.fits_one_task(layout.dictionary.table.sparkSession)


def _fit_with_solver[Line: WideRegression](
    train_df: DataFrame,
    layout: VectorLayout,
    label: str,
    penalty: float,
    solver: Solver,
    kind: type[Line],
) -> tuple[Dictionary, Line]:
    if not penalty > 0:
        raise ValueError(
            f"the penalty must be above 0 for the weights to be unique, not {penalty}"
        )
    scaler = layout.scaler
    means = [
        mean / stddev if stddev else 0.0
        for mean, stddev in zip(scaler.mean, scaler.stddev, strict=True)
    ]
    entries = layout.entries(
        [
            feature - mean
            for feature, mean in zip(scaler.by_deviation(), means, strict=True)
        ]
    )
    aggregated_df = workspace.spool(
        layout.dictionary.index(train_df)
        .groupBy(entries.alias("entries"))
        .agg(count("*").cast("double").alias("n"), avg(label).alias("y"))
        .withColumn("row", monotonically_increasing_id())
    )
    weights = solver(aggregated_df, layout, penalty)

    dense_weights = dict(weights.filter(col("slot") < len(means)).collect())
    coefs = [dense_weights[slot] for slot in range(len(means))]
    model = kind(
        dense_weights[_INTERCEPT_SLOT] - float(np.dot(coefs, means)),
        coefs,
        list(layout.dictionary.sizes),
    )
    table = workspace.spool(layout.labels().join(weights, "slot").drop("slot"))
    return replace(layout.dictionary, table=table), model


def _by_lbfgs(folded: DataFrame, layout: VectorLayout, penalty: float) -> DataFrame:
    return descent.minimise(
        folded, layout, penalty, is_logistic=False, max_passes=_MAX_ITERATIONS
    )


def _logistic_by_lbfgs(
    folded: DataFrame, layout: VectorLayout, penalty: float
) -> DataFrame:
    return descent.minimise(
        folded, layout, penalty, is_logistic=True, max_passes=_MAX_ITERATIONS
    )


def _solve_single_class(
    folded: DataFrame, layout: VectorLayout, penalty: float
) -> DataFrame:
    intercept = math.inf if folded.first()["y"] else -math.inf
    slots = folded.sparkSession.range(_INTERCEPT_SLOT, layout.size).toDF("slot")
    return slots.withColumn(
        "weight", when(col("slot") == _INTERCEPT_SLOT, intercept).otherwise(0.0)
    )


def _explode_terms(folded: DataFrame) -> DataFrame:
    """Explode each pre-aggregated reading into one row per `slot` and `value`, including the intercept term."""
    intercept_term = struct(
        lit(_INTERCEPT_SLOT).cast("long").alias("slot"), lit(1.0).alias("value")
    )
    return folded.select(
        "row", "n", "y", inline(array_append("entries", intercept_term))
    )


def _by_joins(folded: DataFrame, layout: VectorLayout, penalty: float) -> DataFrame:
    """Solve the normal equations by Jacobi-preconditioned conjugate gradient (Hestenes and Stiefel, 1952).

    The state has one row per slot, and the driver collects four sums per iteration. Hot slots, such as
    the intercept, are broadcast so that no single task receives all of their rows.
    """
    n, value = col("n"), col("value")
    residual, direction, change, diagonal = map(
        col, ("residual", "direction", "change", "diagonal")
    )
    ridge = when(col("slot") == _INTERCEPT_SLOT, 0.0).otherwise(penalty)
    terms = _explode_terms(folded)
    slots = terms.groupBy("slot").agg(
        count("*").alias("uses"),
        (F.sum(n * value * value) + ridge).alias("diagonal"),
        F.sum(n * value * col("y")).alias("residual"),
    )
    state = LookupTable.of(
        slots.withColumns({"weight": lit(0.0), "direction": residual / diagonal}),
        ["slot"],
        "uses",
    )

    tolerance = None
    for _ in range(_MAX_ITERATIONS):
        projected = state.join(terms, ["direction"]).withColumn(
            "shift", F.sum(value * direction).over(Window.partitionBy("row"))
        )
        changes = projected.groupBy("slot").agg(
            F.sum(n * value * col("shift")).alias("change")
        )
        table = workspace.checkpoint(
            state.table.join(changes, "slot").withColumn(
                "change", change + ridge * direction
            )
        )
        products = (
            residual**2 / diagonal,
            direction * change,
            residual * change / diagonal,
            change**2 / diagonal,
        )
        residual_norm_sq, curvature, cross_term, change_norm_sq = table.agg(
            *map(F.sum, products)
        ).first()
        tolerance = 1e-18 * residual_norm_sq if tolerance is None else tolerance
        if residual_norm_sq <= tolerance:
            return table.select("slot", "weight")
        alpha = residual_norm_sq / curvature
        beta = max(
            1 - alpha * (2 * cross_term - alpha * change_norm_sq) / residual_norm_sq,
            0.0,
        )
        weight = col("weight") + alpha * direction
        updated = table.withColumns(
            {"weight": weight, "residual": residual - alpha * change}
        )
        state = replace(
            state,
            table=updated.withColumn(
                "direction", residual / diagonal + beta * direction
            ).drop("change"),
        )
    raise ArithmeticError(f"no convergence in {_MAX_ITERATIONS} iterations")


class _SolverState(NamedTuple):
    """Candidate weights, the pre-aggregated readings with their resulting `margin`, and the penalised loss."""

    weights: DataFrame
    rows: DataFrame
    loss: float


def _logistic_by_joins(
    folded: DataFrame, layout: VectorLayout, penalty: float
) -> DataFrame:
    """Run Newton's method with step halving. Each step solves a reweighted ridge regression with `_by_joins`."""
    n, y, margin, weight = map(col, ("n", "y", "margin", "weight"))
    terms = _explode_terms(folded)

    def evaluate(weights: DataFrame) -> _SolverState:
        lookup = LookupTable.of(weights, ["slot"], "uses")
        margins = (
            lookup.join(terms, ["weight"])
            .groupBy("row")
            .agg(F.sum(col("value") * weight).alias("margin"))
        )
        scored_df = workspace.spool(folded.join(margins, "row"))
        log_loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - y * margin
        (total_log_loss,) = scored_df.agg(F.sum(n * log_loss)).first()
        (weight_norm_sq,) = (
            lookup.table.filter(col("slot") != _INTERCEPT_SLOT)
            .agg(F.sum(weight**2))
            .first()
        )
        return _SolverState(
            lookup.table, scored_df, 2 * total_log_loss + penalty * weight_norm_sq
        )

    best = evaluate(
        terms.groupBy("slot").agg(count("*").alias("uses"), lit(0.0).alias("weight"))
    )
    curvature = greatest(logistic(margin) * logistic(-margin), lit(1e-12))
    for _ in range(_MAX_NEWTON_STEPS):
        reweighted = best.rows.withColumns(
            {"n": n * curvature, "y": margin + (y - logistic(margin)) / curvature}
        )
        targets = best.weights.join(
            _by_joins(reweighted, layout, penalty).toDF("slot", "aim"), "slot"
        )
        for halvings in range(_MAX_NEWTON_STEPS):
            trial = evaluate(
                targets.withColumn(
                    "weight", weight + (col("aim") - weight) / 2.0**halvings
                ).drop("aim")
            )
            if trial.loss <= best.loss * (1 + 1e-12):
                break
        if best.loss - trial.loss <= 1e-7 * best.loss:
            return trial.weights.select("slot", "weight")
        best = trial
    raise ArithmeticError(f"no convergence in {_MAX_NEWTON_STEPS} steps")
