"""Tests of the distributed operators against brute-force results, on inputs that span many blocks and tasks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roadpace import workspace
from roadpace.operators import ordering, timeline
from roadpace.operators.components import connected_components
from roadpace.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    STREAMING_SALT_BUCKETS,
    LookupTable,
)


@pytest.fixture
def scattered(own_session):
    """A session with AQE partition coalescing and automatic broadcast joins disabled."""
    own_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    own_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return own_session


@pytest.fixture(scope="module")
def events():
    """(key, second, value) events before and after the Unix epoch, skewed toward one hot key."""
    rng = random.Random(3)
    return [
        (key, second, rng.choice((0, 1, 1, 1, 1, 5)))
        for key, count, gaps in (
            ("hot", 1_500, (1, 20, 60)),
            ("sparse", 200, (30, 60, 61, 4_000)),
            ("lone", 1, (1,)),
        )
        for second in accumulate(
            (rng.choice(gaps) for _ in range(count - 1)), initial=-7_200
        )
    ]


def make_events_df(spark, events):
    df = workspace.create_local_df(spark, events, "key string, second long, value long")
    return df.withColumn("time", timestamp_seconds("second")).repartition(5)


def test_ranks_are_consecutive_across_blocks_in_code_point_order(scattered):
    rng = random.Random(1)
    labels = {"".join(rng.choices("09aA ż🚐ｚ", k=4)) for _ in range(900)}
    rows = [
        (rng.choice("aaab"), rng.choice((1, 1, 1, 2, 9)), label)
        for label in sorted(labels)
    ]
    df = workspace.create_local_df(
        scattered, rows, "part string, count long, label string"
    )
    assert (
        ordering.with_range_blocks(df, ["label"]).select("block").distinct().count() > 4
    )

    ranked_rows = ordering.with_rank(
        df, ["part"], [desc("count"), "label"], "rank"
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    expected = [
        (*row, rank)
        for _, group in groupby(sorted_rows, lambda row: row[0])
        for rank, row in enumerate(group)
    ]
    assert sorted(map(tuple, ranked_rows)) == sorted(expected)


def test_value_positions_match_sorted_order(scattered):
    values = sorted(random.Random(2).choices(range(300), [200] + [1] * 299, k=1_000))
    df = workspace.create_local_df(
        scattered, [("all", v) for v in values], "part string, value long"
    )
    for row in ordering.with_value_positions(
        df.groupBy("part", "value").count(), ["part"], "value"
    ).collect():
        first_index = values.index(row.value)
        assert (row.before, row.through, row.total) == (
            first_index,
            first_index + values.count(row.value),
            1_000,
        )


def test_finds_previous_row_across_blocks_within_max_gap(scattered, events):
    lagged_df = timeline.with_previous(
        make_events_df(scattered, events), "key", "time", ["second"], 60
    )
    actual = {
        (key, second): previous
        for key, second, previous in lagged_df.select(
            "key", "second", "previous.second"
        ).collect()
    }
    assert actual == {
        (key, second): (
            previous[1] if previous[0] == key and second - previous[1] <= 60 else None
        )
        for previous, (key, second, _) in zip([(None,), *events], events, strict=False)
    }


@pytest.mark.parametrize(
    "breaking", [-1, 0], ids=["runs of many hours", "many runs per hour"]
)
def test_merges_runs_across_blocks(scattered, events, breaking):
    lagged_df = timeline.with_previous(
        make_events_df(scattered, events), "key", "time", [], 60
    )
    continues_run = col("previous").isNotNull() & (col("value") != breaking)
    runs_df = timeline.aggregate_runs(
        lagged_df, "key", "time", continues_run, {"total": col("value")}
    )
    actual = runs_df.select(
        "key", unix_seconds("start_time"), unix_seconds("end_time"), "total"
    ).collect()

    expected = []
    for key, second, value in events:
        if (
            expected
            and expected[-1][0] == key
            and second - expected[-1][2] <= 60
            and value != breaking
        ):
            expected[-1] = (key, expected[-1][1], second, expected[-1][3] + value)
        else:
            expected.append((key, second, second, value))
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("include_instant", [True, False])
def test_trailing_aggregates_match_brute_force(scattered, events, include_instant):
    df = make_events_df(scattered, events)
    value_col = col("value")
    actual = timeline.with_trailing_aggregates(
        df,
        ["key"],
        "time",
        120,
        sums={"sum": value_col},
        maxima={"max": value_col},
        include_instant=include_instant,
    ).collect()
    assert len(actual) == len(events)
    for row in actual:
        window = [
            v
            for k, s, v in events
            if k == row.key and row.second - 120 <= s < row.second + include_instant
        ]
        assert (row["sum"], row["max"]) == (sum(window), max(window, default=None))


@pytest.mark.parametrize(
    "max_block_rows", [0, 40, 10_000], ids=["all dense", "one key dense", "none dense"]
)
def test_skew_safe_trailing_aggregates_match_brute_force(scattered, max_block_rows):
    """Many rows fall in the same second, and many are exactly one window length apart or a microsecond more."""
    rng = random.Random(8)
    offsets = (0, 1, 250_000, 250_001, 999_999)
    hot_key_times = {
        ("hot", second * 1_000_000 + rng.choice(offsets))
        for second in rng.choices(range(-40, 40), k=500)
    }
    events = [
        (*key_time, rng.randrange(1_000))
        for key_time in sorted(
            hot_key_times | {("rare", n * 10_000_000) for n in range(9)}
        )
    ]
    df = workspace.create_local_df(
        scattered, events, "key string, micros long, value long"
    )
    df = df.withColumn("time", timestamp_micros("micros"))
    value_col = col("value")
    actual = timeline.with_trailing_aggregates_skew_safe(
        df,
        "key",
        "time",
        20,
        sums={"sum": value_col},
        maxima={"max": value_col},
        max_block_rows=max_block_rows,
    ).collect()
    assert len(actual) == len(events)
    for row in actual:
        window = [
            v
            for k, micros, v in events
            if k == row.key and 0 <= row.micros - micros <= 20_000_000
        ]
        assert (row["sum"], row["max"]) == (sum(window), max(window))


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = random.Random(5).sample(range(2_000), 2_000)
    expected_components = [
        set(chain),
        set(range(3_000, 3_500)),
        {7_000, 7_001},
        {-1, 2**62},
    ]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((3_000, leaf) for leaf in range(3_001, 3_500)),
        *[(7_000, 7_001), (7_001, 7_000), (-1, 2**62)],
    ]
    labelled_nodes = connected_components(
        workspace.create_local_df(spark, edges, "a long, b long")
    ).collect()
    nodes_by_component = {}
    for node, component in labelled_nodes:
        nodes_by_component.setdefault(component, set()).add(node)
    assert len(labelled_nodes) == sum(map(len, expected_components))
    assert sorted(nodes_by_component.values(), key=min) == sorted(
        expected_components, key=min
    )


def test_lookup_above_broadcast_limit_distributes_hot_and_null_keys(scattered):
    """A third of the rows share one join key, and another third have a null key."""
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col)
    df = scattered.range(90_000, numPartitions=64).select(join_key.alias("key"))
    lookup_df = (
        df.filter("key < 60000")
        .groupBy("key")
        .count()
        .withColumn("double", col("key") * 2)
    )
    lookup = LookupTable.of(lookup_df, ["key"], "count")
    assert (lookup.size.rows, lookup.size.weight) == (20_001, 50_000)

    scattered.conf.set(BROADCAST_LIMIT_SETTING, lookup.size.bytes - 1)
    joined_df = lookup.join(df, ["double"])
    is_correct = col("double").eqNullSafe(when(col("key") < 60_000, col("key") * 2))
    partition_counts = (
        joined_df.groupBy(spark_partition_id().alias("task"))
        .agg(count_if(is_correct), F.count("*"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == sum(row[2] for row in partition_counts)
        == 90_000
    )
    assert len(partition_counts) == 8
    assert max(row[2] for row in partition_counts) < 90_000 / 4


def test_salting_distributes_hot_keys_not_reflected_in_lookup_counts(scattered):
    """A third of the rows share a key with a low count in the lookup table, and another third a key missing from it."""
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 5).when(id_col % 3 == 1, -1).otherwise(id_col)
    df = scattered.range(90_000, numPartitions=64).select(join_key.alias("key"))
    lookup_df = scattered.range(60_000).select(
        id_col.alias("key"), lit(1).alias("count"), (id_col * 2).alias("double")
    )

    scattered.conf.set(BROADCAST_LIMIT_SETTING, 0)
    scattered.conf.set("spark.sql.shuffle.partitions", 64)
    joined_df = LookupTable.of(lookup_df, ["key"], "count").join(
        df, ["double"], STREAMING_SALT_BUCKETS
    )
    is_correct = col("double").eqNullSafe(
        when(col("key").between(0, 59_999), col("key") * 2)
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id().alias("task"))
        .agg(count_if(is_correct), F.count("*"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == sum(row[2] for row in partition_counts)
        == 90_000
    )
    assert max(row[2] for row in partition_counts) < 90_000 / 6
