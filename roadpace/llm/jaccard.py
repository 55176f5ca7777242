"""Exact Jaccard self-join of document shingle sets, using the size-aware method (Deng, Tao and Li, 2018).

1. Identical sets are deduplicated into one node. With shingles ordered rarest first, two similar sets must share
   several prefix shingles, which reduces the search to an overlap join on the prefixes.
2. Small sets enumerate the two-shingle subsets of their prefixes and are matched on equal subsets. Large sets scan
   the posting lists of their prefixes and count overlaps. The size threshold between them minimises the cost.
3. Candidate pairs are never enumerated within a large bucket: its members are only merged into one connected
   component (`family`). Components are then verified tile by tile on the full sets, and each set is checked only
   where it has a candidate (see `set_tiles`).

Shingle frequencies are estimated with a fixed number of counters. The order affects performance, never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roadpace import workspace
from roadpace.llm import links, set_tiles
from roadpace.llm.arrays import aggregate_arrays
from roadpace.llm.shingles import (
    to_list_array,
    compute_fingerprint,
    iter_shingle_batches,
    iter_shingle_sets,
)
from roadpace.operators.lookup import LookupTable

_SUBSET_SIZE = 2
_SHINGLES_PER_EXTRA_OVERLAP = 40
_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Join configuration. Sets of `width`-word shingles are linked if 100 * intersection >= `percent` * union.

    The other fields only affect performance. Increase `counters` with the corpus size, as far as memory allows.
    Posting lists longer than `long_list` are treated as buckets instead of being expanded into pairs. `boundary`
    overrides the cost-based size threshold.
    """

    width: int = 5
    percent: int = 80
    counters: int = 2**22
    long_list: int = 24
    boundary: int | None = None
    tiling: set_tiles.TilingConfig = set_tiles.TilingConfig()

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")


def link_documents(
    documents_df: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Link near-duplicate documents and group them into connected components.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its connected component),
    `n_links` (the number of directly linked documents) and `n_rows` (the number of input rows with that id).

    Texts that are null or contain no words are never linked. Texts are not truncated, and the similarity threshold
    is inclusive. Rows with the same id count as one document; if their texts differ, the one with the most
    shingles is used. Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).filter(col("doc_id").isNotNull())
    sets_df = workspace.spool(_with_prefixes(texts_df, config))
    members_df = workspace.spool(_deduplicate_sets(sets_df))
    nodes_df = members_df.filter(
        (col("doc_id") == col("node")) & (col("size") > 0)
    ).select("node", "size", "fingerprint", "copies")

    buckets_df = workspace.spool(
        _build_candidate_buckets(
            _find_shared_prefixes(sets_df, members_df, config), config
        )
    )
    components_df = links.connected_components(
        buckets_df.select("node", "head").toDF("a", "b")
    ).toDF("node", "family")
    summaries_df = set_tiles.verify_candidates(
        texts_df,
        nodes_df.join(components_df, "node"),
        buckets_df,
        config.width,
        config.percent,
        config.tiling,
    )
    linked_df = links.with_links(members_df.drop("fingerprint"), summaries_df)
    return linked_df.select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        "component_id",
        "n_links",
        "n_rows",
    )


def drop_near_duplicates(
    documents_df: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep one row for the smallest id in each component, plus all rows with a null id. All columns are preserved."""
    is_duplicate = (col("component_id") != col("doc_id")).alias("surplus")
    duplicates_df = (
        link_documents(documents_df, config)
        .select("doc_id", is_duplicate, "n_rows")
        .filter(col("surplus") | (col("n_rows") > 1))
    )
    lookup = LookupTable.of(duplicates_df, ["doc_id"], "n_rows", workspace.spool)
    flagged_df = lookup.join(
        documents_df.select(col("doc_id").cast("long"), struct("*").alias("row")),
        ["surplus"],
    )
    deduplicated_df = flagged_df.filter(col("surplus").isNull())
    if not lookup.table.filter(~col("surplus")).isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter(~col("surplus")).dropDuplicates(["doc_id"])
        )
    return deduplicated_df.select("row.*")


def _with_prefixes(texts_df: DataFrame, config: JaccardJoin) -> DataFrame:
    """Compute the `size`, `fingerprint` and `prefix` of each text's shingle set.

    A prefix token is a shingle hash with its quantised frequency in the top byte, so tokens sort rarest first.
    """
    n_counters = np.uint64(config.counters)

    def count_shingles(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        for _, shingles in iter_shingle_batches(batch["text"], config.width):
            np.add.at(acc, (shingles % n_counters).view(np.int64), np.float32(1))

    counts = aggregate_arrays(
        texts_df.select("text"), count_shingles, (config.counters,), np.float32
    )
    noise_floor = np.quantile(counts[::64], 0.001)
    log_counts = np.minimum(
        12 * np.log2(1 + np.maximum(counts - noise_floor, 0)), 255
    ).astype(np.uint8)
    log_counts_broadcast = texts_df.sparkSession.sparkContext.broadcast(log_counts)

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = log_counts_broadcast.value
        for batch in batches:
            sizes, fingerprints, prefixes = [], [], []
            for shingles in iter_shingle_sets(batch["text"], config.width):
                size = len(shingles)
                prefix_len = (
                    size * (100 - config.percent) // 100
                    + _SUBSET_SIZE
                    + size // _SHINGLES_PER_EXTRA_OVERLAP
                )
                tokens = (
                    log_counts.take((shingles % n_counters).view(np.int64)).astype(
                        np.uint64
                    )
                    << 56
                    | shingles >> 8
                )
                sizes.append(size)
                fingerprints.append(compute_fingerprint(shingles))
                prefixes.append(
                    np.partition(tokens, prefix_len)[:prefix_len].copy()
                    if prefix_len < size
                    else tokens
                )
            columns = [
                batch["doc_id"],
                pa.array(sizes, pa.int32()),
                pa.array(fingerprints, pa.binary()),
                to_list_array(prefixes),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "fingerprint", "prefix"])

    return texts_df.mapInArrow(
        compute_prefixes,
        "doc_id long, size int, fingerprint binary, prefix array<long>",
    )


def _min_prefix_overlap(size: Column) -> Column:
    """Return the minimum number of prefix tokens that two linked sets share, given the `size` of the smaller set."""
    return _SUBSET_SIZE + floor(size / _SHINGLES_PER_EXTRA_OVERLAP)


def _deduplicate_sets(sets_df: DataFrame) -> DataFrame:
    """Return one row per document with the smallest id that has the same set (`node`) and the number of `copies`."""
    largest_set = F.max(struct("size", "fingerprint")).alias("chosen")
    documents_df = workspace.spool(
        sets_df.groupBy("doc_id")
        .agg(largest_set, count("*").alias("n_rows"))
        .select("doc_id", "chosen.*", "n_rows")
    )
    groups_df = (
        documents_df.filter(col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )
    duplicate_groups_df = workspace.spool(groups_df.filter(col("copies") > 1))
    return documents_df.join(duplicate_groups_df, "fingerprint", "left").withColumns(
        {"node": coalesce("node", "doc_id"), "copies": coalesce("copies", lit(1))}
    )


def _find_shared_prefixes(
    sets_df: DataFrame, members_df: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return each node's prefix `tokens` that also occur in another node's prefix, with their posting list lengths.

    Nodes with too few shared tokens cannot be linked and are filtered out here.
    """
    duplicates_df = members_df.filter(col("doc_id") != col("node")).select(
        "doc_id", "n_rows"
    )
    nodes_df = (
        LookupTable.of(duplicates_df, ["doc_id"], "n_rows", workspace.spool)
        .join(sets_df, ["n_rows"])
        .filter(col("n_rows").isNull())
    )
    postings_df = nodes_df.select(
        col("doc_id").alias("node"), "size", explode("prefix").alias("token")
    )
    token_counts_df = workspace.spool(
        postings_df.groupBy("token")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    tokens = sort_array(collect_set(struct("token", "length"))).alias("tokens")
    shared_prefixes_df = (
        postings_df.join(token_counts_df, "token").groupBy("node", "size").agg(tokens)
    )
    return workspace.spool(
        shared_prefixes_df.filter(
            F.size("tokens")
            >= _min_prefix_overlap(col("size").cast("long") * config.percent / 100)
        )
    )


def choose_size_threshold(shared_prefixes_df: DataFrame, config: JaccardJoin) -> int:
    """Return the set size threshold that minimises the number of entries processed.

    Sets up to the threshold enumerate subsets, and larger sets scan posting lists.
    """
    n_tokens = F.size("tokens").cast("double")

    def add_scan_cost(acc: Column, length: Column) -> Column:
        """Add a member's cost for one posting list: its share of the pairs if the list is short, else one entry."""
        return acc + when(length <= config.long_list, (length + 1) / 2).otherwise(1)

    scan_cost = aggregate("tokens.length", lit(0.0), add_scan_cost)
    size_classes = (
        shared_prefixes_df.groupBy(floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING))
        .agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.sum(n_tokens * (n_tokens - 1) / 2).alias("subsets"),
            F.sum(scan_cost).alias("scans"),
        )
        .collect()
    )

    def estimate_cost(threshold: int) -> float:
        """Sum the subset and scan costs. Sets just below the threshold incur both, as they may match a set above it."""
        subset_cost = sum(
            row["subsets"] for row in size_classes if row["smallest"] <= threshold
        )
        return subset_cost + sum(
            row["scans"]
            for row in size_classes
            if 100 * row["largest"] > config.percent * threshold
        )

    candidate_thresholds = [
        math.ceil(100 * row["largest"] / config.percent) for row in size_classes
    ]
    return min(sorted([0, *candidate_thresholds]), key=estimate_cost)


def _build_candidate_buckets(
    shared_prefixes_df: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Assign nodes to buckets so that any two similar nodes share a `bucket`.

    Returns one row per `node` and `bucket`, with the bucket's size (`n`) and smallest node (`head`).

    Two similar large sets share a minimum number of tokens. Either both have enough tokens on long posting lists
    to be assigned to those lists' buckets, or the short lists hold the remaining overlap and the pair is found there.
    """
    threshold = (
        choose_size_threshold(shared_prefixes_df, config)
        if config.boundary is None
        else config.boundary
    )

    def hash_token_pairs(token: Column, index: Column) -> Column:
        return transform(
            F.slice("tokens", index + 2, F.size("tokens")),
            lambda other: xxhash64(token, other),
        )

    small_sets_df = shared_prefixes_df.filter(col("size") <= threshold).select(
        "node", col("tokens.token").alias("tokens")
    )
    subsets_df = small_sets_df.select(
        "node", explode(flatten(transform("tokens", hash_token_pairs))).alias("bucket")
    )

    large_sets_df = shared_prefixes_df.filter(
        100 * col("size").cast("long") > config.percent * threshold
    ).select(
        "node",
        "size",
        F.filter("tokens", lambda entry: entry["length"] <= config.long_list)[
            "token"
        ].alias("short"),
        F.filter("tokens", lambda entry: entry["length"] > config.long_list)[
            "token"
        ].alias("long"),
    )
    long_list_nodes_df = large_sets_df.filter(
        2 * F.size("long")
        > _min_prefix_overlap(col("size").cast("long") * config.percent / 100)
    )
    buckets_df = subsets_df.unionByName(
        long_list_nodes_df.select("node", explode("long").alias("bucket"))
    )
    bucket_stats_df = workspace.spool(
        buckets_df.groupBy("bucket")
        .agg(F.min("node").alias("head"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    pair_buckets_df = _scan_posting_lists(large_sets_df, config).select(
        xxhash64("a", "b").alias("bucket"),
        explode(array("a", "b")).alias("node"),
        least("a", "b").alias("head"),
        lit(2).alias("n"),
    )
    return buckets_df.join(bucket_stats_df, "bucket").unionByName(pair_buckets_df)


def _scan_posting_lists(large_sets_df: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return the pairs that pass the size filter and co-occur in enough short posting lists.

    Identical lists are scanned only once.
    """
    entry = struct("size", "node", F.size("long").alias("n_long"))
    posting_lists_df = (
        large_sets_df.select(entry.alias("entry"), explode("short").alias("token"))
        .groupBy("token")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .filter(F.size("entries") > 1)
        .groupBy("entries")
        .count()
    )
    pairs_df = (
        posting_lists_df.select(
            "count", "entries", posexplode("entries").alias("at", "smaller")
        )
        .select(
            "count",
            "smaller",
            explode(F.slice("entries", col("at") + 2, config.long_list)).alias(
                "larger"
            ),
        )
        .filter(
            100 * col("smaller.size").cast("long")
            >= config.percent * col("larger.size").cast("long")
        )
    )
    min_overlap = _min_prefix_overlap(col("smaller.size"))
    min_overlap -= least("smaller.n_long", "larger.n_long", floor(min_overlap / 2))
    grouped_pairs = pairs_df.groupBy(
        col("smaller.node").alias("a"),
        col("larger.node").alias("b"),
        min_overlap.alias("needed"),
    )
    return (
        grouped_pairs.agg(F.sum("count").alias("overlap"))
        .filter(col("overlap") >= col("needed"))
        .select("a", "b")
    )
