"""Lloyd's k-means on integer vectors, with exact assignments pruned by Ptolemaic pivots (Hetland et al., 2013).

For a vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives

    d(x, c)  ≥  |d(x, p) · d(c, q) - d(x, q) · d(c, p)| / d(p, q).

The pivots and pivot pairs are fixed up front, so each vector's pivot distances are computed once and stored with
it. Each iteration uses them to derive a lower bound on the distance to every centroid. The exact distance is
computed for the centroid with the smallest bound, then only for centroids whose bound does not exceed the best
distance so far. Bounds are rounded down and distances are integers, so the result matches a brute-force search
regardless of partitioning.

Vectors are never shuffled. Each task emits one partial sum per cluster, and the driver holds only centroids and
pivots.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    lit,
    nvl2,
    sha2,
    size,
    sqrt,
    transform,
    try_sum,
    when,
)

from roadpace import workspace

# The squared distance between two integer vectors with at most this norm fits in 64 bits.
_MAX_NORM = 1.5e9

# Pivot distances are stored as float32. This relative tolerance on both products amply covers the rounding error.
_ROUNDING_TOLERANCE = 2.0**-20

_BOUNDS_PER_BATCH = 2**18
_PRUNED = np.iinfo(np.int64).max


@dataclass(frozen=True)
class KMeans:
    """Parameters for fitting `clusters` centroids in up to `rounds` iterations.

    Vectors have `width` dimensions and are quantized to multiples of 1 / `scale`. `seed` selects the initial
    centroids. The number of `pivots` affects performance only, never the result.
    """

    clusters: int = 40
    rounds: int = 5
    width: int = 64
    scale: int = 256
    seed: int = 2
    pivots: int = 16


class Pivots(NamedTuple):
    """Pivot vectors, one per row, and pivot pairs as (first index, second index, distance)."""

    points: np.ndarray
    pairs: list[tuple[int, int, float]]


class Clustering(NamedTuple):
    """K-means result. `members` has `vec_id`, `cluster` and squared `distance`; `clusters` has `cluster`,
    `centroid`, `size` and `inertia` (the sum of member distances, or null on 64-bit overflow).
    """

    members: DataFrame
    clusters: DataFrame


def cluster(vectors: DataFrame, kmeans: KMeans = KMeans()) -> Clustering:
    """Cluster rows of `vec_id` and `embedding`, quantizing each component x to the integer floor(scale × x).

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`; if there are fewer
    vectors than clusters, there are fewer centroids. Each iteration updates a centroid to the floor of its members'
    mean and leaves empty clusters unchanged. Distance ties go to the lowest cluster id.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are dropped. Vectors
    whose norm would overflow 64-bit distances are excluded from fitting and returned with a null cluster and
    distance. Duplicate rows are each counted, rows with a null id are picked last as initial centroids, other
    columns are ignored, and empty input yields empty output.
    """
    points_df = _quantize_vectors(vectors, kmeans)
    sample_key = sha2(concat(lit(f"{kmeans.seed}:"), col("vec_id").cast("string")), 256)
    candidates_df = (
        points_df.dropna(subset=["point"])
        .withColumn("draw", sample_key)
        .orderBy(asc_nulls_last("draw"), "point")
    )
    initial_rows = candidates_df.select("point").take(kmeans.clusters)
    centroids = np.array([row["point"] for row in initial_rows], np.int64).reshape(
        -1, kmeans.width
    )
    pivots = choose_pivots(centroids, kmeans.pivots)

    materialized_df = workspace.spool(_with_pivot_distances(points_df, pivots))
    valid_df = materialized_df.dropna(subset=["point"])
    for _ in range(kmeans.rounds):
        prev_centroids = centroids
        centroids = _update_centroids(valid_df, centroids, pivots)
        if np.array_equal(prev_centroids, centroids):
            break

    overflow_df = materialized_df.filter(col("point").isNull()).select("vec_id")
    members_df = workspace.spool(
        _assign_nearest_centroid(valid_df, centroids, pivots).unionByName(
            overflow_df, allowMissingColumns=True
        )
    )
    stats_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("size"), try_sum("distance").alias("inertia")
    )
    centroids_df = workspace.create_local_df(
        vectors.sparkSession,
        enumerate(centroids.tolist()),
        "cluster int, centroid array<long>",
    )
    clusters_df = centroids_df.join(stats_df, "cluster", "left").withColumns(
        {name: nvl2("size", name, lit(0)) for name in ("size", "inertia")}
    )
    return Clustering(members_df, clusters_df)


def assign_clusters(
    vectors: DataFrame, clusters: DataFrame, kmeans: KMeans = KMeans()
) -> DataFrame:
    """Assign new vectors to saved `clusters` fitted with `kmeans`, returning rows with the `members` schema.

    Centroids are not updated and nothing is persisted or shuffled, so `vectors` may be a streaming DataFrame. Invalid
    vectors, ties, duplicate rows and other columns are handled as in `cluster`. Requires at least one cluster.
    """
    cluster_rows = (
        clusters.select("cluster", "centroid")
        .orderBy("cluster")
        .take(kmeans.clusters + 1)
    )
    if not 0 < len(cluster_rows) <= kmeans.clusters or [
        row["cluster"] for row in cluster_rows
    ] != list(range(len(cluster_rows))):
        raise ValueError(
            f"the clusters must be numbered from 0 without gaps, and be at most {kmeans.clusters}"
        )
    centroids = np.array([row["centroid"] for row in cluster_rows], np.int64).reshape(
        len(cluster_rows), kmeans.width
    )
    pivots = choose_pivots(centroids, kmeans.pivots)
    points_df = _quantize_vectors(vectors, kmeans)
    members_df = _assign_nearest_centroid(
        _with_pivot_distances(points_df.dropna(subset=["point"]), pivots),
        centroids,
        pivots,
    )
    return members_df.unionByName(
        points_df.filter(col("point").isNull()).select("vec_id"),
        allowMissingColumns=True,
    )


def _quantize_vectors(vectors: DataFrame, kmeans: KMeans) -> DataFrame:
    components = col("embedding").cast("array<double>")
    valid_df = vectors.filter(
        (size(components) == kmeans.width)
        & forall(components, lambda x: F.abs(x) < math.inf)
    )
    norm = kmeans.scale * sqrt(
        aggregate(components, lit(0.0), lambda acc, x: acc + x * x)
    )
    point = when(
        norm <= _MAX_NORM,
        transform(components, lambda x: floor(kmeans.scale * x).cast("int")),
    )
    return valid_df.select(col("vec_id").cast("long"), point.alias("point"))


def choose_pivots(candidates: np.ndarray, count: int) -> Pivots:
    """Select pivots by farthest-first traversal and pair each with the pivot farthest from it."""
    selected = []
    min_distances = np.full(len(candidates), np.inf)
    while len(selected) < count and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _squared_distances(candidates, candidates[selected[-1]])
        )
    points = candidates[selected]
    pairwise_distances = pivot_distances(points, points)
    pairs = {
        tuple(sorted((p, int(row.argmax()))))
        for p, row in enumerate(pairwise_distances)
        if row.any()
    }
    return Pivots(points, [(p, q, pairwise_distances[p, q]) for p, q in sorted(pairs)])


def _with_pivot_distances(points_df: DataFrame, pivots: Pivots) -> DataFrame:
    @arrow_udf("array<float>")
    def pivot_distances_udf(rows: pa.Array) -> pa.Array:
        distances = pivot_distances(
            _to_matrix(rows, pivots.points.shape[1]), pivots.points
        ).astype(np.float32)
        end_offsets = len(pivots.points) * np.cumsum(
            rows.is_valid().to_numpy(zero_copy_only=False)
        )
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), distances.ravel()
        )

    return points_df.withColumn("to_pivots", pivot_distances_udf("point"))


def _update_centroids(
    points_df: DataFrame, centroids: np.ndarray, pivots: Pivots
) -> np.ndarray:
    """Run one Lloyd iteration. Each cluster's count is aggregated as an extra component of its sum vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, matrix, distances in _iter_batch_distances(batches, centroids, pivots):
            np.add.at(
                sums,
                distances.argmin(1),
                np.column_stack([matrix, np.ones(len(matrix), np.int64)]),
            )
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

    partial_sums_df = points_df.select("point", "to_pivots").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cell, total in (
        partial_sums_df.groupBy("cell")
        .agg(F.sum(col("total").cast("decimal(38, 0)")))
        .collect()
    ):
        sums.flat[cell] = int(total)
    counts = sums[:, -1:]
    return np.where(
        counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids
    ).astype(np.int64)


def _assign_nearest_centroid(
    points_df: DataFrame, centroids: np.ndarray, pivots: Pivots
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, distances in _iter_batch_distances(batches, centroids, pivots):
            cluster_ids = distances.argmin(1).astype(np.int32)
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"],
                    "cluster": cluster_ids,
                    "distance": distances.min(1),
                }
            )

    return points_df.mapInArrow(
        assign_batches, "vec_id long, cluster int, distance long"
    )


def _iter_batch_distances(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: Pivots
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield bounded slices of each batch with their vector matrix and `candidate_distances`."""
    centroid_to_pivots = pivot_distances(centroids, pivots.points)
    for batch in batches:
        slice_size = -(-_BOUNDS_PER_BATCH // len(centroids))
        for start in range(0, len(batch), slice_size):
            rows = batch.slice(start, slice_size)
            matrix = _to_matrix(rows["point"], centroids.shape[1])
            bounds = lower_bounds(
                _to_matrix(rows["to_pivots"], len(pivots.points)),
                centroid_to_pivots,
                pivots,
            )
            yield rows, matrix, candidate_distances(matrix, centroids, bounds)


def lower_bounds(
    point_to_pivots: np.ndarray, centroid_to_pivots: np.ndarray, pivots: Pivots
) -> np.ndarray:
    """Compute an integer lower bound on each squared point-to-centroid distance from the pivot distances."""
    bounds = np.zeros((len(point_to_pivots), len(centroid_to_pivots)))
    for p, q, pair_distance in pivots.pairs:
        pq_term = np.outer(
            point_to_pivots[:, p], centroid_to_pivots[:, q] / pair_distance
        )
        qp_term = np.outer(
            point_to_pivots[:, q], centroid_to_pivots[:, p] / pair_distance
        )
        np.maximum(
            bounds,
            np.abs(pq_term - qp_term) - _ROUNDING_TOLERANCE * (pq_term + qp_term),
            out=bounds,
        )
    return np.floor(bounds * bounds).astype(np.int64)


def candidate_distances(
    points: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return exact squared distances to centroids that could be nearest or tied, and `_PRUNED` for the rest."""
    row_indices = np.arange(len(points))
    initial_guess = bounds.argmin(1)
    distances = np.full(bounds.shape, _PRUNED)
    distances[row_indices, initial_guess] = min_distances = _squared_distances(
        points, centroids[initial_guess]
    )
    for cluster_id, centroid in enumerate(centroids):
        candidates = np.flatnonzero(
            (bounds[:, cluster_id] <= min_distances) & (initial_guess != cluster_id)
        )
        distances[candidates, cluster_id] = _squared_distances(
            points[candidates], centroid
        )
        min_distances = np.minimum(min_distances, distances[:, cluster_id])
    return distances


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point (row) to each pivot (column)."""
    return (
        np.sqrt([_squared_distances(points, pivot) for pivot in pivots])
        .reshape(len(pivots), len(points))
        .T
    )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = np.subtract(points, others, dtype=np.int64)
    return np.einsum("ij,ij->i", differences, differences)


def _to_matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null list."""
    return rows.flatten().to_numpy().reshape(-1, width)
