"""Find near-duplicate vectors by exact cosine similarity, compared in tiles along the principal axes.

Unit vectors are sorted by their projection on the first axis and partitioned into large blocks. Only blocks that
are close on that axis are compared in a task. Each task splits its blocks further along the leading axes and skips
pairs of partitions whose bounding boxes are too far apart. Within a tile, dot products are accumulated starting
from the leading axes. The remaining axes contribute at most the product of the two suffix norms, so a pair is
pruned as soon as it cannot reach the threshold. Borderline pairs are verified on the original vectors in double
precision.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    call_function,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadpace import workspace
from roadpace.llm import links
from roadpace.llm.arrays import aggregate_arrays
from roadpace.operators.ordering import with_rank

_ROUNDING_TOLERANCE = 1e-9
_LEADING_AXES = 12
_PAIRS_PER_BATCH = 2**15
_BLOCK_COMPONENTS = 2**21
_GROUP_KEYS = ["label", "width"]


def link_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    block_vectors: int | None = None,
    tile_vectors: int = 512,
) -> DataFrame:
    """Link vectors that have the same label and a cosine similarity of at least `threshold`.

    Expects `vec_id`, `embedding` and `label`; other columns are ignored. Returns one row per id with `n_links`
    (the number of direct neighbours), `component_id` (the smallest id in its connected component) and `kept`
    (whether it is that id).

    A vector is never linked if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    component. Vectors of different lengths never link. Identical vectors are compared only once. Rows with the
    same id are deduplicated, choosing by hash if they differ. Rows with a null id are dropped, and empty input
    gives empty output.

    Block and tile sizes only affect performance. By default a block holds about two million vector components.
    """
    validated_df = _with_validated_vectors(vectors_df)
    axes = principal_axes(validated_df.filter(col("vector").isNotNull()))
    members_df = workspace.spool(_deduplicate_vectors(validated_df, axes))
    nodes_df = members_df.filter(
        (col("vec_id") == col("node")) & col("place").isNotNull()
    )
    originals_df = validated_df.select("vec_id", "digest", "vector").dropDuplicates(
        ["vec_id", "digest"]
    )
    tiles_df = (
        _with_blocks(
            nodes_df, threshold, block_vectors or -(-_BLOCK_COMPONENTS // len(axes))
        )
        .join(originals_df, ["vec_id", "digest"])
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .withColumns(
            {
                "row_block": least("block", "partner"),
                "column_block": greatest("block", "partner"),
            }
        )
        .select(
            *_GROUP_KEYS,
            "row_block",
            "column_block",
            "block",
            "node",
            "copies",
            "vector"
        )
    )

    def compare_blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        original = _to_scaled_matrix(table["vector"])
        blocks = table["block"].to_numpy()
        rotated = _project_onto_axes(original, axes)
        ids = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        block_indices = (np.flatnonzero(blocks == block.as_py()) for block in key[2:])
        summaries = [links.summarise_tile(*[ids[:0]] * 4)]
        for left, right in iter_candidate_tiles(
            rotated, *block_indices, threshold, tile_vectors
        ):
            idx = np.union1d(left, right)
            pairs = find_similar_pairs(
                original[idx],
                rotated[idx],
                *map(idx.searchsorted, (left, right)),
                threshold
            )
            if len(pairs[0]):
                summaries.append(links.summarise_tile(ids[idx], copies[idx], *pairs))
        return pa.concat_tables(summaries).combine_chunks()

    summaries_df = tiles_df.groupBy(
        *_GROUP_KEYS, "row_block", "column_block"
    ).applyInArrow(compare_blocks, links.TILE_SUMMARY_SCHEMA)
    linked_df = links.with_links(
        members_df.select("vec_id", "node", "copies"), summaries_df
    )
    return linked_df.select(
        "vec_id",
        "n_links",
        "component_id",
        (col("vec_id") == col("component_id")).alias("kept"),
    )


def _with_validated_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return rows with a non-null id, with their `vector` (null if invalid), its `width` and a 128-bit `digest`."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        is_finite & exists("embedding", lambda x: x != 0) & col("label").isNotNull()
    )
    validated_df = vectors_df.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        "label",
        when(is_valid, col("embedding")).alias("vector"),
    )
    digest = struct(*[xxhash64(lit(seed), "label", "vector") for seed in (1, 2)])
    return validated_df.withColumns({"width": array_size("vector"), "digest": digest})


def _deduplicate_vectors(df: DataFrame, axes: np.ndarray) -> DataFrame:
    """Return one row per id with its first-axis projection (`place`) and the smallest id with an equal vector (`node`).

    The vectors are left out of these shuffles and joined back once the tiles are known.
    """

    @arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        widths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
        projections = np.zeros(len(vectors))
        for width in np.unique(widths[widths > 0]):
            projections[widths == width] = _project_onto_axes(
                _to_scaled_matrix(vectors.filter(widths == width)), axes
            )[:, 0]
        return pa.array(projections, mask=widths == 0)

    projected_df = df.select(
        "vec_id",
        struct(
            "width", "digest", "label", project_onto_first_axis("vector").alias("place")
        ).alias("row"),
    )
    unique_df = workspace.spool(
        projected_df.groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*")
    )
    groups_df = (
        unique_df.filter(col("place").isNotNull())
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    return unique_df.join(
        workspace.spool(groups_df.filter(col("copies") > 1)), "digest", "left"
    ).withColumns(
        {"node": coalesce("node", "vec_id"), "copies": coalesce("copies", lit(1))}
    )


def principal_axes(df: DataFrame) -> np.ndarray:
    """Return the PCA axes of the normalised vectors of the most common `width`, as columns by descending variance."""
    most_common = df.groupBy("width").count().orderBy(desc("count"), "width").first()
    width = most_common["width"] if most_common else 1

    def add_moments(batch: pa.RecordBatch, moments: np.ndarray) -> None:
        augmented = np.column_stack(
            [_l2_normalise(_to_scaled_matrix(batch["vector"])), np.ones(len(batch))]
        )
        moments += augmented.T @ augmented

    moments = aggregate_arrays(
        df.filter(col("width") == width).select("vector"),
        add_moments,
        (width + 1, width + 1),
        np.float64,
    )
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    return (
        np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        .eigenvectors[:, ::-1]
        .copy()
    )


def _with_blocks(
    nodes_df: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Add each node's `block`, and the first and last block that it must be compared with.

    Each block is an interval on the first axis, padded on both sides by half the maximum distance between linked
    vectors. A sweep line over the endpoints counts the blocks that end before it starts, and those that start
    before it ends.
    """
    ranked_df = with_rank(nodes_df, _GROUP_KEYS, ["place", "node"], "rank")
    blocks_df = workspace.spool(
        ranked_df.withColumn(
            "block", call_function("div", col("rank"), lit(block_vectors))
        )
    )
    padding = math.sqrt(max(2 - 2 * threshold, 0) + _ROUNDING_TOLERANCE) / 2
    endpoints = array(F.min("place") - padding, F.max("place") + padding).alias("ends")
    events_df = (
        blocks_df.groupBy(*_GROUP_KEYS, "block")
        .agg(endpoints)
        .select(*_GROUP_KEYS, "block", posexplode("ends").alias("closes", "at"))
    )
    sweep_window = Window.partitionBy(*_GROUP_KEYS).orderBy("at", "closes")
    running_counts_df = events_df.withColumns(
        {
            "ended": F.sum("closes").over(sweep_window),
            "begun": F.sum(1 - col("closes")).over(sweep_window),
        }
    )
    partner_ranges_df = running_counts_df.groupBy(*_GROUP_KEYS, "block").agg(
        F.min("ended").alias("first_partner"),
        (F.max("begun") - 1).alias("last_partner"),
    )
    return blocks_df.join(partner_ranges_df, [*_GROUP_KEYS, "block"])


def iter_candidate_tiles(
    rotated: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: float,
    tile_vectors: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of `rows` and `columns` partitions whose leading-axis bounding boxes are close enough to link."""
    leading = rotated[:, :_LEADING_AXES]

    def partition(
        indices: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Recursively split the widest axis at its mean. Return each partition's indices and bounding box corners."""
        low = leading[indices].min(0)
        high = leading[indices].max(0)
        if len(indices) <= tile_vectors:
            return [(indices, low, high)]
        coords = leading[indices, np.argmax(high - low)]
        min_size = -(-len(indices) // 8)
        split_idx = np.clip(
            np.count_nonzero(coords < coords.mean()), min_size, len(indices) - min_size
        )
        return [
            part
            for side in np.split(
                indices[np.argsort(coords, kind="stable")], [split_idx]
            )
            for part in partition(side)
        ]

    is_self_join = np.array_equal(rows, columns)
    column_partitions = partition(columns)
    for i, (left, left_low, left_high) in enumerate(
        column_partitions if is_self_join else partition(rows)
    ):
        for right, right_low, right_high in column_partitions[
            i if is_self_join else 0 :
        ]:
            gaps = np.maximum(
                np.maximum(left_low - right_high, right_low - left_high), 0
            )
            if gaps @ gaps <= 2 - 2 * threshold + _ROUNDING_TOLERANCE:
                yield left, right


def find_similar_pairs(
    original: np.ndarray,
    rotated: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs from `rows` and `columns` that reach the threshold. A self-join gives each pair once."""
    width = rotated.shape[1]
    suffix_norms = np.sqrt(
        np.cumsum(
            np.column_stack([np.zeros(len(rotated)), rotated[:, ::-1] ** 2]), axis=1
        )
    )[:, ::-1]
    cutoff = threshold - _ROUNDING_TOLERANCE
    n_leading = min(_LEADING_AXES, width)
    partial_dots = rotated[rows, :n_leading] @ rotated[columns, :n_leading].T
    is_candidate = (
        partial_dots
        + np.outer(suffix_norms[rows, n_leading], suffix_norms[columns, n_leading])
        >= cutoff
    )
    row_idx, col_idx = np.nonzero(
        np.triu(is_candidate, 1) if np.array_equal(rows, columns) else is_candidate
    )

    matches = [np.zeros((2, 0), np.int64)]
    for offset in range(0, len(row_idx), _PAIRS_PER_BATCH):
        batch = slice(offset, offset + _PAIRS_PER_BATCH)
        left = rows[row_idx[batch]]
        right = columns[col_idx[batch]]
        dots = partial_dots[row_idx[batch], col_idx[batch]]
        for start, end in _iter_doubling_ranges(n_leading, width):
            dots = dots + np.einsum(
                "ij,ij->i", rotated[left, start:end], rotated[right, start:end]
            )
            can_match = (
                dots + suffix_norms[left, end] * suffix_norms[right, end] >= cutoff
            )
            left = left[can_match]
            right = right[can_match]
            dots = dots[can_match]
        borderline = np.flatnonzero(dots < threshold + _ROUNDING_TOLERANCE)
        a = original[left[borderline]]
        b = original[right[borderline]]
        cosines = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
        matches.append(
            np.delete([left, right], borderline[cosines < threshold], axis=1)
        )
    return tuple(np.concatenate(matches, axis=1))


def _iter_doubling_ranges(start: int, width: int) -> Iterator[tuple[int, int]]:
    while start < width:
        yield start, min(2 * start, width)
        start *= 2


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as rows, each scaled by a power of two to avoid overflow when squared. Cosines are unchanged."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalise the rows and project them onto `axes`.

    Vectors of a different width are only normalised, which makes the search slower but does not affect results.
    """
    return (
        _l2_normalise(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalise(matrix)
    )
