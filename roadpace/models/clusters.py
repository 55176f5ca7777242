"""K-means clustering of positions, using only a few passes over the data regardless of the iteration count."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, struct

from roadpace import workspace
from roadpace.functions.geo import grid_index

Position = tuple[float, float]

RESULT_SCHEMA = (
    "cluster int, latitude double, longitude double, readings long, cost double"
)

_GRID_CELLS_PER_PARTITION = 200_000
_MAX_ITERATIONS = 200

# Floating-point sums differ in their last bits between runs; rounding the centroids keeps them reproducible.
_DECIMALS = 9


def cluster_positions(df: DataFrame, k: int = 8, tolerance: float = 5e-4) -> DataFrame:
    """Return up to `k` centroids sorted by position, each with the count and cost of its assigned readings.

    MLlib first clusters a fine grid, whose size depends on the area rather than the traffic volume.
    Lloyd's algorithm then refines the centroids on the exact positions, until no cluster is empty and
    each centroid is within `tolerance` degrees of the mean of its readings.
    """
    positions_df = workspace.spool(df.groupBy("latitude", "longitude").count())
    centroids = _fit_grid_centroids(positions_df, k)
    for _ in range(_MAX_ITERATIONS):
        clusters = _assign_clusters(positions_df, centroids)
        means = [(cluster["latitude"], cluster["longitude"]) for cluster in clusters]
        reseed_candidates = [
            cluster["farthest"]
            for cluster in clusters
            if cluster["farthest"]["cost"] > 0
        ]
        if len(clusters) < k and reseed_candidates:
            farthest = max(reseed_candidates)
            non_empty_centroids = [
                centroids[cluster["cluster"]] for cluster in clusters
            ]
            centroids = sorted(
                [*non_empty_centroids, (farthest["latitude"], farthest["longitude"])]
            )
        elif len(clusters) == len(centroids) and all(
            math.dist(centroid, mean) <= tolerance
            for centroid, mean in zip(centroids, means, strict=True)
        ):
            rows = [
                (c["cluster"], *centroids[c["cluster"]], c["readings"], c["cost"])
                for c in clusters
            ]
            return workspace.create_local_df(df.sparkSession, rows, RESULT_SCHEMA)
        else:
            centroids = _normalise_centroids(means)
    raise ArithmeticError(f"the centres did not settle in {_MAX_ITERATIONS} passes")


def _weighted_mean(name: str) -> Column:
    return F.sum(col(name) * col("count")) / F.sum("count")


def _normalise_centroids(centroids: Sequence[Sequence[float]]) -> list[Position]:
    return sorted(
        {(round(float(y), _DECIMALS), round(float(x), _DECIMALS)) for y, x in centroids}
    )


def _fit_grid_centroids(positions_df: DataFrame, k: int) -> list[Position]:
    cell_keys = [
        grid_index(name, 1_000).alias(f"{name}_step")
        for name in ("latitude", "longitude")
    ]
    cells_df = workspace.checkpoint(
        positions_df.groupBy(*cell_keys).agg(
            *[
                F.round(_weighted_mean(name), _DECIMALS).alias(name)
                for name in ("latitude", "longitude")
            ],
            F.sum("count").alias("count"),
        )
    )
    n_cells = cells_df.count()
    if n_cells <= k:
        return _normalise_centroids(cells_df.select("latitude", "longitude").collect())
    # MLlib's initialisation depends on partitioning and row order, so derive both from the data alone.
    partition_keys = ("latitude_step", "longitude_step")
    partitioned_df = cells_df.repartition(
        math.ceil(n_cells / _GRID_CELLS_PER_PARTITION), *partition_keys
    ).sortWithinPartitions(*partition_keys)
    features_df = VectorAssembler(
        inputCols=["latitude", "longitude"], outputCol="features"
    ).transform(partitioned_df)
    model = KMeans(k=k, weightCol="count", seed=42, tol=1e-4, maxIter=100).fit(
        features_df
    )
    return _normalise_centroids(model.clusterCenters())


def _assign_clusters(
    positions_df: DataFrame, centroids: Sequence[Position]
) -> list[Row]:
    """Return the non-empty clusters in index order, each with its size, mean, cost and farthest position."""
    if not centroids:
        return []
    squared_distances = [
        (col("latitude") - y) * (col("latitude") - y)
        + (col("longitude") - x) * (col("longitude") - x)
        for y, x in centroids
    ]
    assigned_df = (
        positions_df.withColumn("distances", array(*squared_distances))
        .withColumn("cost", array_min("distances"))
        .withColumn("cluster", array_position("distances", col("cost")) - 1)
    )
    clusters_df = assigned_df.groupBy("cluster").agg(
        F.sum("count").alias("readings"),
        _weighted_mean("latitude").alias("latitude"),
        _weighted_mean("longitude").alias("longitude"),
        F.sum(col("cost") * col("count")).alias("cost"),
        F.max(struct("cost", "latitude", "longitude")).alias("farthest"),
    )
    return sorted(clusters_df.collect())
