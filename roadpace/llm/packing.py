"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. Attention cost is the sum of the
squared piece lengths, as in block-diagonal attention. Pieces are hash-partitioned into shards of bounded
size. Each shard is packed in descending length order (Panigrahy et al., 2011), so sharding adds at most
one partially filled sequence per shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadpace import workspace
from roadpace.llm.arrays import counts_to_offsets, concat_ranges, iter_text_slices
from roadpace.llm.tokens import BatchEncoder, broadcast_tokenizer

_SLICE_BYTES = 4 * 2**20
_SEQUENCES_PER_SHARD = 2**32


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits, and the weight of each capacity when choosing a sequence.

    Attention cost is limited to `attention_share` times the cost of a single full-length piece.
    """

    tokens: int = 2048
    documents: int = 512
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-6)

    def capacities(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention_share * self.tokens**2]
        )


def tokenize_into_pieces(
    documents: DataFrame,
    max_tokens: int = 2048,
    end_id: int = 0,
    tokenizer: str | None = None,
    phase: Column | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split only the documents longer than `max_tokens`.

    Each piece has `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length`, `ids`
    (little-endian uint32 token ids) and the document's `phase` for `pack`, which defaults to 0. A null or empty
    text produces only `end_id`. Duplicate rows and null ids are treated as ordinary documents. The `carried`
    columns are passed through to each piece and other columns are ignored. Empty input gives empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_broadcast.value)
        for batch in batches:
            for slice_start, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                offsets, token_ids = encoder.encode(texts)
                token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // max_tokens)
                row_indices = np.repeat(np.arange(len(texts)), piece_counts)
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                piece_lengths = np.minimum(
                    token_counts[row_indices] - piece_indices * max_tokens, max_tokens
                )
                buffers = [
                    None,
                    pa.py_buffer(
                        (4 * counts_to_offsets(piece_lengths)).astype(np.int32)
                    ),
                    pa.py_buffer(token_ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices + slice_start),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * max_tokens,
                        "length": piece_lengths,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(row_indices), buffers
                        ),
                        **{
                            name: batch[name].take(row_indices + slice_start)
                            for name in ("phase", *carried)
                        },
                    }
                )

    phase = lit(0) if phase is None else coalesce(phase, lit(0))
    texts = documents.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        phase.cast("long").alias("phase"),
        *carried
    )
    piece_schema = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids binary, phase long"
    )
    return texts.mapInArrow(
        tokenize_partition,
        StructType(
            [*piece_schema, *(texts.schema[name] for name in carried)]
        ).toNullable(),
    )


def pack(
    pieces: DataFrame,
    limits: PackingLimits = PackingLimits(),
    rule: Literal["norm", "dot"] = "norm",
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset`, contiguous from 0 per sequence.

    Among the sequences where the piece fits within every limit, `norm` selects the one whose residual
    capacities would have the smallest weighted norm, and `dot` selects the one whose residuals have the
    largest weighted dot product with the piece's demand. Ties go to the earliest sequence, and equal-length
    pieces are ordered by `doc_id`, `piece` and `copy` (if present). A piece that exceeds a limit by itself gets
    its own sequence. Phases are never mixed, and sequence ids increase with phase to preserve curriculum order.
    Other columns pass through, except that `sequence_id`, `offset` and `shard` are replaced.
    """
    pieces = workspace.spool(pieces.drop("sequence_id", "offset", "shard"))
    max_phase_size = pieces.groupBy("phase").count().agg(F.max("count")).first()[0] or 1
    shards_per_phase = -(-max_phase_size // shard_pieces)
    # Salt with the file row index, which avoids skew from a heavily repeated id and is stable across task retries.
    shard_hash = xxhash64(
        "doc_id", "piece", pieces.metadataColumn("_metadata")["row_index"]
    )
    shard_id = col("phase") * shards_per_phase + pmod(shard_hash, lit(shards_per_phase))

    def pack_shard(rows: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("doc_id", "piece", "copy")
            if name in rows.column_names
        ]
        rows = rows.sort_by([("length", "descending"), *tie_breakers])
        sequence_ids, offsets = best_fit(rows["length"].to_numpy(), limits, rule)
        sequence_ids += rows["shard"][0].as_py() * _SEQUENCES_PER_SHARD
        return (
            rows.drop_columns("shard")
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    schema = pieces.select(
        "*",
        lit(0).cast("long").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    ).schema
    return (
        pieces.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema.toNullable())
    )


def best_fit(
    lengths: np.ndarray, limits: PackingLimits, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece. `lengths` must be sorted in descending order."""
    capacities = limits.capacities()
    scale = np.array(limits.weights) / capacities**2
    residual = np.empty((3, len(lengths)))
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_sequences = first_open = 0
    for index, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1.0, length**2])
        candidates = first_open + np.flatnonzero(
            residual[0, first_open:n_sequences] >= length
        )
        candidates = candidates[
            (residual[1, candidates] >= 1) & (residual[2, candidates] >= demand[2])
        ]
        if len(candidates):
            free_capacity = residual[:, candidates]
            costs = (
                scale @ (free_capacity - demand[:, None]) ** 2
                if rule == "norm"
                else -(scale * demand) @ free_capacity
            )
            sequence_id = candidates[costs.argmin()]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
            residual[:, sequence_id] = capacities
        sequence_ids[index], offsets[index] = (
            sequence_id,
            limits.tokens - residual[0, sequence_id],
        )
        residual[:, sequence_id] -= demand
        while first_open < n_sequences and residual[0, first_open] <= 0:
            first_open += 1
    return sequence_ids, offsets


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack` output into one row per sequence, with concatenated `ids` and ordered `doc_ids` and `lengths`."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
