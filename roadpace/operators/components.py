"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from roadpace import workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list `(a, b)` with a `component`, the ID of a representative node.

    In each iteration, every node picks the neighbour (or itself) with the smallest hash as its leader, and
    the edges between groups form the next, smaller graph. The number of iterations is logarithmic in the size
    of the largest component, even for a long chain, and no task has to hold a whole component.
    """
    edges = workspace.checkpoint(edges.select("a", "b"))
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leader_mappings.append(
            workspace.checkpoint(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = workspace.checkpoint(_contract_edges(edges, leader_mappings[-1]))

    components = edges.select(col("a").alias("node"), col("b").alias("component"))
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        components = leaders.join(leader_components, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = col("a"), col("b")
    min_hash_node = when(xxhash64(a, lit(seed)) < xxhash64(b, lit(seed)), a).otherwise(
        b
    )
    candidates = edges.select(
        min_hash_node.alias("leader"), explode(array(a, b)).alias("node")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64("leader", lit(seed))).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )
