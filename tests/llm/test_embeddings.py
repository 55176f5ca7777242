import itertools
import math

import numpy as np

from roadpace.llm import embeddings
from tests.llm.samples import make_df, smallest_linked

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def cosine(a: list, b: list) -> float:
    if (
        not a
        or not b
        or len(a) != len(b)
        or not all(x is not None and math.isfinite(x) for x in a + b)
        or not (any(a) and any(b))
    ):
        return 0.0
    return sum(x / math.hypot(*a) * (y / math.hypot(*b)) for x, y in zip(a, b))


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(12, 40)) * np.linspace(3, 0.3, 40)
    clustered = [
        (centers[i % 12] + rng.normal(size=40) * rng.uniform(0.05, 0.45)).tolist()
        for i in range(300)
    ]
    first = clustered[0]
    edge_cases = [
        None,
        [],
        [0.0] * 40,
        [None, *first[1:]],
        [math.nan, *first[1:]],
        [math.inf, *first[1:]],
        [1.0, 2.0],
        [2.0, 4.1],
    ]
    scaled = [[x * scale for x in first] for scale in (1, 1, 1e200, 1e-200, -1)]
    rows = [
        (i - 20, vector, i % 2 if i < 300 else 0)
        for i, vector in enumerate([*clustered, *edge_cases, *edge_cases, *scaled])
    ]
    rows += [(900, first, None), (901, first, None)]

    pairs = [
        (a[0], b[0])
        for a, b in itertools.combinations(rows, 2)
        if a[2] is not None and a[2] == b[2] and cosine(a[1], b[1]) >= 0.98
    ]
    component_by_id = smallest_linked([row[0] for row in rows], pairs)
    vectors_df = make_df(
        spark,
        [*rows, *rows[:5], (None, first, 0)],
        VECTORS_SCHEMA,
        ["node", "vector", "kept"],
    )
    actual = embeddings.link_vectors(
        vectors_df, block_vectors=32, tile_vectors=10
    ).collect()
    assert len(pairs) > 500
    assert sorted(map(tuple, actual)) == [
        (vec_id, sum(vec_id in pair for pair in pairs), root, vec_id == root)
        for vec_id, root in component_by_id.items()
    ]


def test_cosine_threshold_is_exact_and_inclusive():
    vectors = np.array([[1.0, 0.0], [3.0, 4.0], [3.0, -4.000000001]])
    indices = np.arange(3)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.array(
        embeddings.find_similar_pairs(vectors, unit_vectors, indices, indices, 0.6)
    ).tolist() == [[0], [1]]


def test_prunes_tiles_separated_on_any_leading_axis():
    """Use four clusters that cannot be separated on the first axis alone."""
    vectors = np.repeat(np.eye(6)[1:5], 50, axis=0) + np.random.default_rng(0).normal(
        0, 0.01, (200, 6)
    )
    indices = np.arange(200)
    tiles = list(embeddings.iter_candidate_tiles(vectors, indices, indices, 0.98, 13))
    candidate_pairs = {
        frozenset((a, b)) for left, right in tiles for a in left for b in right
    }
    assert all(
        frozenset((a, b)) in candidate_pairs
        for a, b in itertools.combinations(range(200), 2)
        if a // 50 == b // 50
    )
    assert len(candidate_pairs) < 0.6 * 200 * 199 / 2


def test_empty_input_returns_no_rows(spark):
    assert embeddings.link_vectors(make_df(spark, [], VECTORS_SCHEMA)).isEmpty()
