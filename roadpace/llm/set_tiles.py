"""Find all similar pairs (links) within each group of candidate sets (a `family`), using tiles of bounded size.

A small family fits in one tile. A large one is partitioned into blocks, and each tile compares two blocks. Its sets
are delta-encoded against the family's centroid, which preserves all distances and is far more compact. Sets close
enough to the centroid that any two must link are counted without being compared, so a large cluster of
near-duplicates takes linear time. So does a long chain of revisions: neighbours share a block, and a set is only
sent to the tiles in which it has a candidate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from roadpace import workspace
from roadpace.llm.arrays import concat_ranges
from roadpace.llm.links import TILE_SUMMARY_SCHEMA, summarise_tile
from roadpace.llm.shingles import to_list_array, compute_fingerprint, iter_shingle_sets
from roadpace.operators.lookup import LookupTable
from roadpace.operators.ordering import with_range_blocks, with_running_sum

_DENSE_POSTING_THRESHOLD = 16
_DENSE_CHUNK_COLUMNS = 2048
_TILE_COLUMNS = (
    "family",
    "row_block",
    "column_block",
    "block",
    "node",
    "copies",
    "size",
    "tokens",
)


@dataclass(frozen=True)
class TilingConfig:
    """Approximate maximum number of sets and shingles per block."""

    sets: int = 600
    shingles: int = 600_000


def verify_candidates(
    texts: DataFrame,
    nodes: DataFrame,
    node_buckets: DataFrame,
    width: int,
    percent: int,
    tiling: TilingConfig,
) -> DataFrame:
    """Return tile summaries (see `links`) for rows of `node`, `family`, `size`, `fingerprint` and `copies`.

    Two nodes are candidates if they share a `bucket` in `node_buckets`. A bucket has `n` nodes, starting at `head`.
    """
    nodes = workspace.spool(nodes)
    block_fraction = greatest(lit(1 / tiling.sets), col("size") / tiling.shingles)
    large_families = workspace.spool(
        nodes.groupBy("family")
        .agg(ceil(F.sum(block_fraction)).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    sets = _recompute_shingle_sets(
        texts, nodes.join(large_families, "family", "left"), width
    )
    single_tile_columns = {"row_block": lit(0), "column_block": lit(0), "block": lit(0)}
    if large_families.isEmpty():
        return _compare(sets.withColumns(single_tile_columns), percent)

    sets = workspace.spool(sets)
    deltas = workspace.spool(
        _compare_to_centroids(sets.filter(col("blocks").isNotNull()), percent)
    )
    close_sets = deltas.filter("close")
    close_stats = close_sets.groupBy("family").agg(
        F.sum("copies").alias("close_copies"), F.min("node").alias("root")
    )
    guaranteed_links = close_sets.join(workspace.spool(close_stats), "family").select(
        "node", (col("close_copies") - col("copies")).alias("n_links"), "root"
    )
    large_family_tiles = deltas.join(
        workspace.spool(
            _assign_block_pairs(deltas, node_buckets, block_fraction, tiling)
        ),
        "node",
    ).withColumns(
        {
            "row_block": least("block", "partner"),
            "column_block": greatest("block", "partner"),
        }
    )
    small_family_tiles = sets.filter(col("blocks").isNull()).withColumns(
        single_tile_columns
    )
    return _compare(
        small_family_tiles.select(*_TILE_COLUMNS).unionByName(
            large_family_tiles.select(*_TILE_COLUMNS)
        ),
        percent,
    ).unionByName(guaranteed_links)


def _assign_block_pairs(
    members: DataFrame,
    node_buckets: DataFrame,
    block_fraction: Column,
    tiling: TilingConfig,
) -> DataFrame:
    """Return each `node` with its own `block` and every `partner` block holding a candidate it must be compared with.

    Nodes are ordered by their smallest candidate and partitioned into blocks, with `close` nodes kept separate. A
    family's buckets that exceed the block size are merged, so their members are listed once rather than per shingle.
    """
    is_close = col("close")
    group_keys = ["family", "close"]
    sort_keys = ["anchor", "node"]
    bucket = (
        when(col("n") <= tiling.sets, col("bucket"))
        .otherwise(col("family"))
        .alias("bucket")
    )
    buckets_by_node = node_buckets.join(
        members.select("node", "size", *group_keys), "node"
    ).groupBy("node", "size", *group_keys)
    node_anchors = workspace.spool(
        buckets_by_node.agg(
            F.min("head").alias("anchor"), collect_set(bucket).alias("buckets")
        )
    )
    ranked_nodes = with_running_sum(
        with_range_blocks(node_anchors, [*group_keys, *sort_keys]),
        group_keys,
        sort_keys,
        block_fraction,
    )
    block = (2 * floor("before") + is_close.cast("int")).cast("int").alias("block")
    block_assignments = workspace.spool(
        ranked_nodes.select(
            "node", *group_keys, block, explode("buckets").alias("bucket")
        )
    )

    close_flags_to_match = explode(
        when(is_close, lit([False])).otherwise(lit([False, True]))
    )
    partner_blocks = block_assignments.select(
        "family",
        "bucket",
        col("block").alias("partner"),
        close_flags_to_match.alias("close"),
    ).distinct()
    return (
        block_assignments.join(partner_blocks, [*group_keys, "bucket"])
        .select("node", "block", "partner")
        .distinct()
    )


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Recompute the nodes' shingle sets, which is cheaper than persisting the sets of the whole corpus."""
    node_lookup = LookupTable.of(nodes, ["node"], "copies", workspace.spool)
    node_columns = ["family", "blocks", "size", "copies"]
    matched_texts = node_lookup.join(
        texts.withColumnRenamed("doc_id", "node"), [*node_columns, "fingerprint"]
    ).filter(col("family").isNotNull())

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_nodes: set[int] = set()
        for batch in batches:
            row_indices, sets = [], []
            records = zip(
                batch["node"].to_pylist(),
                batch["fingerprint"].to_pylist(),
                iter_shingle_sets(batch["text"], width),
            )
            for row_index, (node, expected_fingerprint, shingles) in enumerate(records):
                if (
                    node not in seen_nodes
                    and compute_fingerprint(shingles) == expected_fingerprint
                ):
                    seen_nodes.add(node)
                    row_indices.append(row_index)
                    sets.append(shingles)
            yield (
                batch.select(["node", *node_columns])
                .take(pa.array(row_indices, pa.int64()))
                .append_column("tokens", to_list_array(sets))
            )

    return matched_texts.mapInArrow(
        shingle_batches,
        "node long, family long, blocks long, size int, copies long, tokens array<long>",
    )


def _compare_to_centroids(sets: DataFrame, percent: int) -> DataFrame:
    """Delta-encode each set against its family's centroid: the tokens found in most sets of a block-sized sample.

    The intersection of two sets is at least the centroid minus the tokens either lacks, and their union is at most
    the centroid plus the tokens either adds. A set is `close` if it uses at most half the slack the threshold allows.
    """

    def compute_centroid(rows: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            pc.list_flatten(rows["tokens"]).to_numpy(), return_counts=True
        )
        return pa.table(
            {
                "family": rows["family"][:1],
                "centre": to_list_array(
                    [tokens[2 * counts > len(rows)].view(np.uint64)]
                ),
            }
        )

    sampled_sets = sets.filter(pmod(xxhash64("node"), col("blocks")) == 0).select(
        "family", "tokens"
    )
    centroids = workspace.spool(
        sampled_sets.groupBy("family").applyInArrow(
            compute_centroid, "family long, centre array<long>"
        )
    )
    centroid = coalesce("centre", array().cast("array<long>"))
    deltas = (
        sets.dropDuplicates(["node"])
        .join(centroids, "family", "left")
        .withColumns(
            {
                "lacks": array_except(centroid, "tokens"),
                "adds": array_except("tokens", centroid),
                "n_centre": size(centroid).cast("long"),
            }
        )
    )
    slack_used = 100 * size("lacks").cast("long") + percent * size("adds").cast("long")
    is_close = (2 * slack_used <= (100 - percent) * col("n_centre")).alias("close")
    return deltas.select(
        "node",
        "family",
        "size",
        "copies",
        is_close,
        concat("lacks", "adds").alias("tokens"),
    )


def _compare(tiles: DataFrame, percent: int) -> DataFrame:
    def compare_tile(tile_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        nodes, unique_indices = np.unique(rows["node"].to_numpy(), return_index=True)
        rows = rows.take(unique_indices)
        sizes = rows["size"].to_numpy().astype(np.int64)
        blocks = rows["block"].to_numpy()
        lengths = pc.list_value_length(rows["tokens"]).to_numpy().astype(np.int64)
        intersection_sizes = _count_intersections(
            pc.list_flatten(rows["tokens"]).to_numpy(), lengths
        )
        distance = np.add.outer(lengths, lengths) - 2 * intersection_sizes
        is_linked = (100 + percent) * distance <= (100 - percent) * np.add.outer(
            sizes, sizes
        )
        if tile_key[1] != tile_key[2]:
            is_linked &= np.not_equal.outer(blocks, blocks)
        return summarise_tile(
            nodes, rows["copies"].to_numpy(), *np.nonzero(np.triu(is_linked, 1))
        )

    return (
        tiles.select(*_TILE_COLUMNS)
        .groupBy("family", "row_block", "column_block")
        .applyInArrow(compare_tile, TILE_SUMMARY_SCHEMA)
    )


def _count_intersections(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes above the diagonal, counting short posting lists by pair and long ones by matmul."""
    n_sets = len(lengths)
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    set_ids = np.repeat(np.arange(n_sets), lengths)[order]
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    counts = np.diff(starts, append=len(tokens))
    is_dense = counts > min(_DENSE_POSTING_THRESHOLD, n_sets // 4 + 1)

    intersection_sizes = np.zeros((n_sets, n_sets), np.int64)
    for gap in range(1, counts[~is_dense].max(initial=0)):
        has_pairs = ~is_dense & (counts > gap)
        left_indices = concat_ranges(starts[has_pairs], counts[has_pairs] - gap)
        np.add.at(
            intersection_sizes.ravel(),
            set_ids[left_indices] * n_sets + set_ids[left_indices + gap],
            1,
        )
    starts = starts[is_dense]
    counts = counts[is_dense]
    for chunk_start in range(0, len(starts), _DENSE_CHUNK_COLUMNS):
        chunk = slice(chunk_start, chunk_start + _DENSE_CHUNK_COLUMNS)
        incidence = np.zeros((n_sets, len(starts[chunk])), np.float32)
        incidence[
            set_ids[concat_ranges(starts[chunk], counts[chunk])],
            np.repeat(np.arange(incidence.shape[1]), counts[chunk]),
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
