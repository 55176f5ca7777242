"""Preconditioned L-BFGS for the wide models, keeping the per-vehicle weights on the executors.

The aggregated readings are partitioned by vehicle into cached blocks. With the other weights fixed, each vehicle's
weight is a one-dimensional minimisation that its block solves locally (variable projection; Golub and Pereyra, 1973).
The driver therefore optimises only the shared weights and collects one vector of that size per pass, regardless of
fleet size.

The categorical features are collinear: raising a cell's weight and lowering its hourly weights by the same amount
changes no prediction. Only the penalty adds curvature along these null-space directions, so an unpreconditioned solver
needs more iterations as the data grows. The preconditioner scales by the Hessian diagonal, and also by the curvature
along each such direction, which is known without the data.
"""

import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    get,
    lit,
    struct,
    xxhash64,
)

from roadpace import workspace
from roadpace.models.dictionary import FEATURE_CROSSES
from roadpace.models.vectors import VectorLayout

INTERCEPT_SLOT = -1

_MIN_BLOCK_ROWS = 2**15
_MOST_BLOCK_ROWS = 2**18
_WEIGHTS_PER_CHUNK = 2**16
_LBFGS_HISTORY_SIZE = 10
_MAX_VEHICLE_STEPS = 200

# Convergence is reached when no weight's estimated error exceeds this fraction of the largest weight.
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class WeightIndex:
    """Maps slots to indices in the shared weight vector, which starts with the intercept and excludes `own` slots."""

    own: range
    size: int

    @classmethod
    def of(cls, layout: VectorLayout) -> Self:
        """Build the index. Vehicles with more readings than fit in a block get shared weights, so they can span blocks."""
        local_slots = range(0)
        if "id" in layout.first_slots:
            hot_vehicles_df = layout.dictionary.table.filter(
                (col("field") == "id") & (col("frequency") > _MOST_BLOCK_ROWS)
            )
            local_slots = _slots(layout, "id")[hot_vehicles_df.count() :]
        return cls(local_slots, 1 + layout.size - len(local_slots))

    def place(self, slots: np.ndarray) -> np.ndarray:
        return slots - INTERCEPT_SLOT - len(self.own) * (slots >= self.own.stop)

    def slots(self) -> np.ndarray:
        slots = np.arange(self.size) + INTERCEPT_SLOT
        return slots + len(self.own) * (slots >= self.own.start)


class _Block(NamedTuple):
    """A partition of aggregated readings. `owned` lists the rows whose vehicle is in `vehicles`, at index `owners`.

    The shared features are stored as a sparse COO matrix: `rows`, `places` (column indices) and `values`.
    """

    n: np.ndarray
    y: np.ndarray
    vehicles: np.ndarray
    owned: np.ndarray
    owners: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class _Objective:
    """The training objective: half the sum of squared errors, or the log loss, plus half the L2 penalty."""

    is_logistic: bool
    penalty: float

    def derivatives(
        self, block: _Block, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of each row's loss with respect to its margin."""
        if not self.is_logistic:
            return block.n * (margins - block.y), block.n
        odds = np.exp(-np.abs(margins))
        min_prob = odds / (1 + odds)
        return block.n * np.where(
            margins > 0, 1 - block.y - min_prob, min_prob - block.y
        ), block.n * min_prob * (1 - min_prob)

    def per_vehicle(self, block: _Block, terms: np.ndarray) -> np.ndarray:
        return np.bincount(block.owners, terms[block.owned], len(block.vehicles))

    def settle(
        self, block: _Block, shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Solve for the block's optimal vehicle weights and return them with the resulting margins.

        Newton's method converges in one step for squared loss. For log loss, log-damping the step guarantees descent.
        """
        margins = np.bincount(
            block.rows, block.values * shared[block.places], len(block.n)
        )
        vehicle_weights = np.zeros(len(block.vehicles))
        for _ in range(_MAX_VEHICLE_STEPS):
            gradients, curvatures = (
                self.per_vehicle(block, terms)
                for terms in self.derivatives(block, margins)
            )
            step = (gradients + self.penalty * vehicle_weights) / (
                curvatures + self.penalty
            )
            if self.is_logistic:
                step = np.sign(step) * np.log1p(np.abs(step))
            vehicle_weights -= step
            margins[block.owned] -= step[block.owners]
            if not self.is_logistic or np.abs(step).max(initial=0) < 1e-7:
                return vehicle_weights, margins
        raise ArithmeticError(
            f"no convergence of a vehicle's weight in {_MAX_VEHICLE_STEPS} steps"
        )

    def loss_and_gradient(self, block: _Block, shared: np.ndarray) -> np.ndarray:
        vehicle_weights, margins = self.settle(block, shared)
        losses = (
            np.logaddexp(0, margins) - block.y * margins
            if self.is_logistic
            else (margins - block.y) ** 2 / 2
        )
        gradients, _ = self.derivatives(block, margins)
        loss = (block.n * losses).sum() + self.penalty * (vehicle_weights**2).sum() / 2
        return np.append(
            loss,
            np.bincount(
                block.places, block.values * gradients[block.rows], len(shared)
            ),
        )

    def diagonal(self, block: _Block, shared: np.ndarray) -> np.ndarray:
        """Return the Hessian diagonal of the shared weights after eliminating the vehicle weights (Schur complement)."""
        _, curvatures = self.derivatives(block, self.settle(block, shared)[1])
        terms = block.values * curvatures[block.rows]
        row_vehicles = np.full(len(block.n), -1)
        row_vehicles[block.owned] = block.owners
        keys = row_vehicles[block.rows] * len(shared) + block.places
        unique_keys, key_indices = np.unique(keys[keys >= 0], return_inverse=True)
        vehicle_indices, weight_indices = np.divmod(unique_keys, len(shared))
        correction = (
            np.bincount(key_indices, terms[keys >= 0]) ** 2
            / (self.per_vehicle(block, curvatures) + self.penalty)[vehicle_indices]
        )
        return np.bincount(
            block.places, block.values * terms, len(shared)
        ) - np.bincount(weight_indices, correction, len(shared))


def minimise(
    aggregated_df: DataFrame,
    layout: VectorLayout,
    penalty: float,
    is_logistic: bool,
    max_passes: int,
) -> DataFrame:
    """Fit on aggregated readings (`entries`, `n` and mean `y`) and return a materialised `slot`, `weight` table."""
    spark = aggregated_df.sparkSession
    places = WeightIndex.of(layout)
    objective = _Objective(is_logistic, penalty)
    n_rows, label_mean = aggregated_df.agg(
        count("*"), F.sum(col("n") * col("y")) / F.sum("n")
    ).first()
    initial_weights = np.zeros(places.size)
    l2_penalties = penalty * (np.arange(places.size) > 0)
    initial_weights[0] = (
        math.log(label_mean / (1 - label_mean)) if is_logistic else label_mean
    )
    hierarchies = list(_iter_slot_hierarchies(aggregated_df, layout, places))
    blocks = _build_blocks(aggregated_df, places, n_rows).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def evaluate(shared: np.ndarray) -> tuple[float, np.ndarray]:
        total = _summed(blocks, objective.loss_and_gradient, shared)
        return (
            total[0] + l2_penalties @ shared**2 / 2,
            total[1:] + l2_penalties * shared,
        )

    def build_preconditioner(shared: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        diagonal = np.maximum(
            _summed(blocks, objective.diagonal, shared) + l2_penalties, penalty / 2
        )

        def precondition(gradient: np.ndarray) -> np.ndarray:
            step = gradient / diagonal
            for parents, children, child_to_parent in hierarchies:
                curvature = l2_penalties[parents] + penalty * np.bincount(
                    child_to_parent
                )
                correction = (
                    gradient[parents] - np.bincount(child_to_parent, gradient[children])
                ) / curvature
                step[parents] += correction
                step[children] -= correction[child_to_parent]
            return step

        return precondition

    def solve_vehicle_weights(arrays: tuple) -> Iterable[tuple[int, float]]:
        block = _Block(*arrays)
        return zip(
            block.vehicles.tolist(), objective.settle(block, fitted_weights)[0].tolist()
        )

    try:
        fitted_weights = _lbfgs(
            evaluate, build_preconditioner, initial_weights, is_logistic, max_passes
        )
        vehicle_weights_df = spark.createDataFrame(
            blocks.flatMap(solve_vehicle_weights), "slot long, weight double"
        )
        return workspace.spool(
            vehicle_weights_df.union(
                spark.createDataFrame(
                    pa.table({"slot": places.slots(), "weight": fitted_weights})
                )
            )
        )
    finally:
        blocks.unpersist()


def _slots(layout: VectorLayout, field: str) -> range:
    first_slot = layout.first_slots[field]
    return range(first_slot, first_slot + layout.dictionary.sizes[field].rows)


def _first_slot_in_range(slots: range) -> Column:
    return get(
        F.filter(
            "entries.slot", lambda slot: (slot >= slots.start) & (slot < slots.stop)
        ),
        0,
    )


def _iter_slot_hierarchies(
    aggregated_df: DataFrame, layout: VectorLayout, places: WeightIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each hierarchy's parent weight indices, child weight indices and child-to-parent mapping.

    The intercept is the parent of a category's labels, and a label is the parent of the feature crosses containing it.
    """
    for field in layout.first_slots:
        slots = _slots(layout, field)
        if field != "id":
            yield np.array([0]), places.place(np.array(slots)), np.zeros(
                len(slots), int
            )
        if parent_fields := [
            name
            for name in FEATURE_CROSSES.get(field, ())
            if name in layout.first_slots
        ]:
            columns = [
                _first_slot_in_range(_slots(layout, name)).alias(name)
                for name in (field, *parent_fields)
            ]
            cross_slots = aggregated_df.select(*columns).dropna().distinct().toArrow()
            for name in parent_fields:
                parent_slots, child_to_parent = np.unique(
                    cross_slots[name].to_numpy(), return_inverse=True
                )
                yield places.place(parent_slots), places.place(
                    cross_slots[field].to_numpy()
                ), child_to_parent


def _build_blocks(aggregated_df: DataFrame, places: WeightIndex, n_rows: int) -> RDD:
    """Build an RDD holding the arrays of one `_Block` per non-empty partition."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        readings = pa.concat_batches(batches)
        row_indices = (
            pc.list_parent_indices(readings["entries"]).to_numpy().astype(np.int32)
        )
        slots, values = (
            readings["entries"].flatten().field(name).to_numpy()
            for name in ("slot", "value")
        )
        is_local = (slots >= places.own.start) & (slots < places.own.stop)
        vehicles, vehicle_indices = np.unique(slots[is_local], return_inverse=True)
        shared = (
            row_indices[~is_local],
            places.place(slots[~is_local]).astype(np.int32),
            values[~is_local],
        )
        arrays = (
            readings["n"].to_numpy(),
            readings["y"].to_numpy(),
            vehicles,
            row_indices[is_local],
            vehicle_indices,
            *shared,
        )
        yield pa.record_batch({"arrays": [pickle.dumps(arrays)]})

    parallelism = aggregated_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_rows / _MOST_BLOCK_ROWS),
        min(parallelism, math.ceil(n_rows / _MIN_BLOCK_ROWS)),
    )
    intercept_entry = struct(
        lit(INTERCEPT_SLOT).cast("long").alias("slot"), lit(1.0).alias("value")
    )
    partitioned_df = aggregated_df.repartition(
        n_blocks, coalesce(_first_slot_in_range(places.own), xxhash64("entries"))
    )
    packed_df = partitioned_df.select(
        "n", "y", array_append("entries", intercept_entry).alias("entries")
    ).mapInArrow(pack_partition, "arrays binary")
    return packed_df.rdd.map(lambda row: pickle.loads(row.arrays))


def _summed(
    blocks: RDD,
    of_block: Callable[[_Block, np.ndarray], np.ndarray],
    shared: np.ndarray,
) -> np.ndarray:
    """Sum the per-block vectors in chunks on the executors, so the driver collects only the total."""
    n_chunks = math.ceil(len(shared) / _WEIGHTS_PER_CHUNK)
    chunks = blocks.flatMap(
        lambda arrays: enumerate(
            np.array_split(of_block(_Block(*arrays), shared), n_chunks)
        )
    )
    if blocks.getNumPartitions() > 1:
        chunks = chunks.reduceByKey(np.add, n_chunks)
    return np.concatenate(
        [chunk for _, chunk in sorted(chunks.collect(), key=itemgetter(0))]
    )


def _lbfgs(
    evaluate: Callable,
    build_preconditioner: Callable,
    weights: np.ndarray,
    refresh_preconditioner: bool,
    max_passes: int,
) -> np.ndarray:
    """Minimise the objective with preconditioned L-BFGS.

    Near the minimum the loss no longer changes measurably, so the line search also checks the directional
    derivative at the end of each step.
    """
    (loss, gradient), precondition = evaluate(weights), build_preconditioner(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_size = 1.0
    for iteration in range(1, max_passes):
        if not np.isfinite(gradient).all():
            raise ArithmeticError("the labels or numbers are too large to be fitted")
        if np.abs(precondition(gradient)).max() <= _TOLERANCE * (
            1 + np.abs(weights).max()
        ):
            return weights
        if refresh_preconditioner and iteration > 2 and iteration.bit_count() == 1:
            precondition = build_preconditioner(weights)
        step = -step_size * _lbfgs_two_loop(gradient, history, precondition)
        new_loss, new_gradient = evaluate(weights + step)
        slope = step @ gradient
        new_slope = step @ new_gradient
        if new_slope > -0.9 * slope or new_loss > loss * (1 + 1e-10) + 1e-10:
            step_size *= np.clip(slope / (slope - new_slope), 0.1, 0.5)
            continue
        if new_slope > slope:
            history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    raise ArithmeticError(f"no convergence in {max_passes} iterations")


def _lbfgs_two_loop(
    gradient: np.ndarray,
    history: deque,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion (Nocedal, 1980)."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    direction = precondition(gradient)
    if history:
        step, gradient_delta = history[-1]
        direction *= (
            step @ gradient_delta / (gradient_delta @ precondition(gradient_delta))
        )
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
