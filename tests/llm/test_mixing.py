import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from roadpace.llm import mixing
from tests.llm.samples import make_df

SOURCES_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_capped_excess_and_meets_targets(spark):
    doc_counts = {"B": 10, "a": 300, "é": 290, None: 400}
    rows = [
        (1000 * i + n, source, "w\tw " * 5)
        for i, (source, count) in enumerate(doc_counts.items())
        for n in range(count - 1)
    ]
    rows += [
        *(row for row in rows if row[0] % 1000 == 0),
        (None, "a", None),
        (9001, "a", " "),
    ]
    plan_rows = mixing.plan_mix(
        make_df(spark, rows, SOURCES_SCHEMA, ["size", "block", "target"]),
        [(5,), (2,), (1,)],
    ).collect()

    # B is capped at three times its 100 words; the remaining 9,700 are split 2 : 1 : 5.
    targets = {"B": 300, "a": 2425, "é": 1212.5, None: 6062.5}
    assert Counter((row.doc_id, row.source) for row in plan_rows) == Counter(
        row[:2] for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (10 * doc_counts[source], target)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 5
        copy_counts = [len(row.positions) for row in source_rows if row.size]
        assert max(copy_counts) - min(copy_counts) <= 1 and max(copy_counts) <= 3
    first_positions = [
        row.positions[0] if row.positions else math.inf for row in plan_rows
    ]
    assert first_positions == sorted(first_positions)


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {"rising": (0, 2), "late": (0, 0, 4)}
    rows = [(i, ("rising", "late", "unlisted")[i % 3], "w") for i in range(300)]
    documents = make_df(spark, rows, SOURCES_SCHEMA, ["position", "row"])
    plan_rows = mixing.plan_mix(documents, schedules).collect()

    def get_positions(source: str) -> list[float]:
        return sorted(
            position
            for row in plan_rows
            if row.source == source
            for position in row.positions
        )

    quantiles = [(n + 0.5) / 150 for n in range(150)]
    assert get_positions("rising") == pytest.approx(
        [math.sqrt(quantile) for quantile in quantiles]
    )
    assert get_positions("late") == pytest.approx(
        [0.5 + math.sqrt(quantile) / 2 for quantile in quantiles]
    )
    assert get_positions("unlisted") == []

    mixed_df = mixing.mix(documents.repartition(3), schedules)
    assert mixed_df.columns == documents.columns
    expected_order = sorted(
        (position, row.doc_id) for row in plan_rows for position in row.positions
    )
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected_order
    ]


def test_long_documents_are_never_split(spark):
    rows = [(1, "a", "w " * 200_000), (2, "b", "w " * 50_000)]
    plan_rows = mixing.plan_mix(
        make_df(spark, rows, SOURCES_SCHEMA), {"a": (1,), "b": (1,)}
    ).collect()
    assert {row.doc_id: (row.target, row.taken) for row in plan_rows} == {
        1: (125_000, 200_000),
        2: (125_000, 100_000),
    }


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_is_spread_evenly_regardless_of_partitioning(spark, hot_id):
    rows = [(hot_id, "a", "w w")] * 300 + [(i, "a", "w w") for i in range(100, 700)]
    documents = make_df(spark, rows, SOURCES_SCHEMA, ["copy", "kind", "part", "first"])

    def collect_mixed_ids(n_partitions: int) -> list[int | None]:
        return [
            row.doc_id
            for row in mixing.mix(documents.repartition(n_partitions), [(1,)]).collect()
        ]

    mixed_ids = collect_mixed_ids(2)
    assert Counter(mixed_ids) == Counter(row[0] for row in rows)
    assert all(
        70 <= mixed_ids[start : start + 300].count(hot_id) <= 130
        for start in (0, 300, 600)
    )
    assert collect_mixed_ids(5) == mixed_ids


def test_plan_matches_reference_implementation_on_random_sources(spark):
    rng = np.random.default_rng(5)
    schedules = {
        name: rng.uniform(0.2, 5, n_knots).tolist()
        for name, n_knots in zip("abcde", (1, 2, 3, 5, 4))
    }
    source_names = rng.choice(
        list(schedules), 400, p=[0.02, 0.05, 0.13, 0.3, 0.5]
    ).tolist()
    rows = [
        (i, name, "w " * rng.integers(1, 60)) for i, name in enumerate(source_names)
    ]
    documents = make_df(spark, rows, SOURCES_SCHEMA)
    plan_by_id = {
        row.doc_id: row for row in mixing.plan_mix(documents, schedules).collect()
    }
    hash_ordered_rows = documents.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 1)
    ).collect()

    grid = np.linspace(0, 1, 12_001)
    curves = {
        name: np.interp(grid, np.linspace(0, 1, len(knots)), knots)
        for name, knots in schedules.items()
    }
    cumulative_weights = {
        name: np.append(0, np.cumsum(curve[1:] + curve[:-1]))
        for name, curve in curves.items()
    }
    sizes = {
        name: sum(len(text) // 2 for _, source, text in rows if source == name)
        for name in schedules
    }
    capped = {}
    for _ in schedules:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            cumulative_weights[source][-1] for source in sizes.keys() - capped
        )
        targets = {
            name: capped.get(name, scale * cumulative_weights[name][-1])
            for name in sizes
        }
        capped = {
            name: 3 * size for name, size in sizes.items() if targets[name] >= 3 * size
        }
    assert capped

    for name, target in targets.items():
        cumulative_size = 0
        positions = {row.doc_id: [] for row in hash_ordered_rows if row.source == name}
        for doc_id in [*positions] * 3:
            size = len(rows[doc_id][2]) // 2
            if cumulative_size + size / 2 < target:
                midpoint_weight = (
                    (cumulative_size + size / 2) / target * cumulative_weights[name][-1]
                )
                positions[doc_id].append(
                    np.interp(midpoint_weight, cumulative_weights[name], grid)
                )
            cumulative_size += size
        for doc_id, expected in positions.items():
            assert plan_by_id[doc_id].target == pytest.approx(target)
            assert plan_by_id[doc_id].positions == pytest.approx(expected, abs=1e-6)
