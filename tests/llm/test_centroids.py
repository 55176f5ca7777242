import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from roadpace.llm import centroids
from roadpace.llm.centroids import KMeans
from tests.llm.samples import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_kmeans(
    rows: list[tuple], kmeans: KMeans
) -> tuple[list[tuple], list[list[int]]]:
    """Run brute-force integer k-means, returning (id, cluster, squared distance) per valid row and the centroids."""
    points = [
        (vec_id, [math.floor(kmeans.scale * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == kmeans.width
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def sampling_key(row: tuple) -> tuple:
        return (
            "z"
            if row[0] is None
            else hashlib.sha256(f"{kmeans.seed}:{row[0]}".encode()).hexdigest()
        ), row[1]

    def find_nearest_center(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, center)), i)
            for i, center in enumerate(centers)
        )[::-1]

    centers = [
        point for _, point in sorted(points, key=sampling_key)[: kmeans.clusters]
    ]
    for _ in range(kmeans.rounds):
        clusters = [[] for _ in centers]
        for _, point in points:
            clusters[find_nearest_center(point)[0]].append(point)
        centers = [
            [sum(coords) // len(cluster) for coords in zip(*cluster)] or old_center
            for cluster, old_center in zip(clusters, centers)
        ]
    return [(vec_id, *find_nearest_center(point)) for vec_id, point in points], centers


def make_blobs(n_samples: int, n_dims: int, cluster_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(12, n_dims))[np.arange(n_samples) % 12] + rng.normal(
        0, cluster_std, (n_samples, n_dims)
    )


@pytest.mark.parametrize(
    ("vectors", "kmeans"),
    [
        (make_blobs(400, 8, 0.3), KMeans(clusters=15, width=8, pivots=6)),
        (
            np.random.default_rng(1).integers(-2, 3, (200, 2)),
            KMeans(clusters=20, width=2, scale=1),
        ),
        (np.ones((3, 4)), KMeans(width=4)),
    ],
    ids=[
        "blobs",
        "a grid of ties and equal centroids",
        "fewer vectors than clusters, all equal",
    ],
)
def test_clusters_match_brute_force(spark, vectors, kmeans):
    first, *rest = vectors.astype(float).tolist()
    invalid_vectors = [
        None,
        [],
        first[1:],
        [*first, 0.0],
        *([value, *first[1:]] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        *enumerate([first, *rest, *invalid_vectors], -3),
        (-3, first),
        (None, first),
    ]
    actual = centroids.cluster(
        make_df(spark, rows, VECTORS_SCHEMA, ["point", "cluster", "draw"]), kmeans
    )

    members, centers = reference_kmeans(rows, kmeans)
    assert Counter(map(tuple, actual.members.collect())) == Counter(members)
    assert sorted(map(tuple, actual.clusters.collect())) == [
        (
            cluster_id,
            center,
            sum(row[1] == cluster_id for row in members),
            sum(row[2] for row in members if row[1] == cluster_id),
        )
        for cluster_id, center in enumerate(centers)
    ]


def test_assigns_new_vectors_to_nearest_saved_centroid(spark):
    centers = [[0, 0], [4, 0], [4, 0], [-3, 5]]
    kmeans = KMeans(clusters=4, width=2, scale=1)
    centroids_df = spark.createDataFrame(
        list(enumerate(centers))[::-1], "cluster int, centroid array<long>"
    )
    grid = [[float(x), float(y)] for x in range(-4, 6) for y in range(-2, 7)]
    vectors_df = make_df(
        spark,
        [*enumerate(grid), (-1, None), (-2, [1e300, 0.0])],
        VECTORS_SCHEMA,
        ["cluster", "point"],
    )

    squared_distances = ((np.array(grid)[:, None] - centers) ** 2).sum(2)
    expected = [
        (-2, None, None),
        *zip(range(len(grid)), squared_distances.argmin(1), squared_distances.min(1)),
    ]
    assert (
        sorted(centroids.assign_clusters(vectors_df, centroids_df, kmeans).collect())
        == expected
    )
    with pytest.raises(ValueError, match="without gaps"):
        centroids.assign_clusters(
            vectors_df, centroids_df.filter("cluster != 1"), kmeans
        )


def compute_bounds_and_distances(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pivots = centroids.choose_pivots(centers, 12)
    point_pivot_distances = centroids.pivot_distances(points, pivots.points).astype(
        np.float32
    )
    bounds = centroids.lower_bounds(
        point_pivot_distances, centroids.pivot_distances(centers, pivots.points), pivots
    )
    return bounds, ((points[:, None] - centers) ** 2).sum(2)


@pytest.mark.parametrize("reach", [50, 10**8])
def test_tight_lower_bounds_hold_despite_rounding(reach):
    collinear_points = np.random.default_rng(2).integers(
        -reach, reach, (2000, 1)
    ) * np.array([3, -7, 1])
    bounds, exact_distances = compute_bounds_and_distances(
        collinear_points, collinear_points[:30]
    )
    assert (bounds <= exact_distances).all()
    assert np.mean(bounds >= 0.99 * exact_distances) > 0.9


def test_prunes_most_distance_computations_for_clustered_vectors():
    points = np.floor(256 * make_blobs(1200, 64, 0.1)).astype(np.int64)
    bounds, exact_distances = compute_bounds_and_distances(points, points[:36])
    actual = centroids.candidate_distances(points, points[:36], bounds)
    assert np.array_equal(actual.argmin(1), exact_distances.argmin(1))
    assert np.mean(actual == exact_distances) < 0.15


def test_int64_overflow_yields_nulls_and_empty_input_returns_no_rows(spark):
    rows = [(1, [1e300, 0.0]), (2, [5e6, 0.0]), (3, [-5e6, 0.0])]
    members_df = centroids.cluster(
        make_df(spark, rows, VECTORS_SCHEMA), KMeans(clusters=1, width=2)
    ).members
    assert sorted(members_df.collect()) == [
        (1, None, None),
        *((vec_id, 0, (256 * 5 * 10**6) ** 2) for vec_id in (2, 3)),
    ]
    assert [
        df.collect() for df in centroids.cluster(make_df(spark, [], VECTORS_SCHEMA))
    ] == [[], []]
