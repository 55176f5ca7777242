"""Compute link counts and connected components from per-tile edges, without materialising all pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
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

TILE_SUMMARY_SCHEMA = "node long, n_links long, root long"


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def summarise_tile(
    nodes: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate the edges `(left, right)`, which index the ascending `nodes`, into one row per linked node.

    `n_links` counts the node's neighbours, including their duplicates, and `root` is the smallest node in
    its connected component within the tile.
    """
    n_links = np.bincount(left, copy_counts[right], len(nodes)) + np.bincount(
        right, copy_counts[left], len(nodes)
    )
    roots = nodes[find_component_roots(len(nodes), left, right)]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": n_links[has_links].astype(np.int64),
            "root": roots[has_links],
        }
    )


def with_links(members: DataFrame, tile_summaries: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id`, aggregated over all tiles, to `members`.

    Duplicate rows share a `node`, and `copies` is the number of rows with that node.
    """
    tile_summaries = workspace.spool(tile_summaries)
    components = connected_components(
        tile_summaries.select(col("node").alias("a"), col("root").alias("b"))
    )
    link_counts = tile_summaries.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    node_stats = workspace.spool(link_counts.join(components, "node", "left"))
    return (
        members.join(node_stats, "node", "left")
        .withColumns(
            {
                "n_links": col("copies") - 1 + coalesce("n_others", lit(0)),
                "component_id": coalesce("component", "node"),
            }
        )
        .drop("node", "copies", "n_others", "component")
    )


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each `node` connected to another by `edges` (`a`, `b`) with the smallest node in its `component`.

    No task processes more than about `links_per_task` edges. Larger graphs are contracted by merging each node
    into its minimum-hash neighbour, which shrinks any graph by a constant factor per round. Once the edges fit
    in one task, union-find computes the remaining components.
    """

    def find_components(edges: DataFrame, seed: int) -> DataFrame:
        pairs = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        pairs = workspace.spool(pairs.filter(col("a") != col("b")).distinct())
        if pairs.count() <= links_per_task:
            return workspace.spool(
                pairs.repartition(1).mapInArrow(
                    _union_find, "node long, component long"
                )
            )

        a_is_leader = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
        leader_candidates = pairs.select(
            when(a_is_leader, col("a")).otherwise(col("b")).alias("leader"),
            explode(array("a", "b")).alias("node"),
        )
        leaders = workspace.spool(
            leader_candidates.groupBy("node").agg(
                min_by("leader", xxhash64("leader", lit(seed))).alias("leader")
            )
        )
        group_ids = workspace.spool(
            leaders.groupBy("leader").agg(F.min("node").alias("group"))
        )
        node_groups = workspace.spool(
            leaders.join(group_ids, "leader").select("node", "group")
        )
        group_edges = pairs.join(node_groups.toDF("a", "group_a"), "a").join(
            node_groups.toDF("b", "group_b"), "b"
        )
        group_components = find_components(
            group_edges.select("group_a", "group_b").toDF("a", "b"), seed + 1
        ).toDF("group", "component")
        return workspace.spool(
            node_groups.join(group_components, "group", "left").select(
                "node", coalesce("component", "group").alias("component")
            )
        )

    return find_components(edges, 0)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = find_component_roots(len(nodes), indices[0::2], indices[1::2])
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
