import itertools
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from roadpace.llm import packing
from roadpace.llm.tokens import DEFAULT_TOKENIZER, BatchEncoder
from tests.llm.samples import make_df, prose

EDGE_CASE_FRAGMENTS = [
    *"aZéÀßíÿµ×İΣς'’.,<|>1٣中😀 \t\n\x1c\x85 ̸́\0",
    "'s",
    "'LL",
    "<|endoftext|>",
    "don't",
]


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    encoder = BatchEncoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check_ids_match(texts):
        offsets, ids = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    check_ids_match()


def test_sequences_contain_every_token_once_without_gaps(spark):
    rows = [(i, prose(i, i % 40)) for i in range(120)] + [
        (7, prose(7, 7)),
        (200, None),
        (201, prose(0, 3000)),
        (202, "a " * 63),
        (None, "x"),
    ]
    documents = make_df(
        spark, rows, "doc_id long, text string", ["piece", "ids", "phase"]
    )
    pieces_df = packing.tokenize_into_pieces(
        documents, max_tokens=64, phase=(col("doc_id") >= 100).cast("int")
    ).withColumn("offset", lit("stale"))
    packed_df = packing.pack(
        pieces_df, packing.PackingLimits(tokens=64), shard_pieces=100
    ).cache()
    packed_rows = packed_df.collect()

    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, start, tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    assert (
        Counter(
            (
                row.doc_id,
                row.piece,
                row.start,
                tuple(np.frombuffer(row.ids, "<u4").tolist()),
            )
            for row in packed_rows
        )
        == expected
    )

    sequences = packing.assemble_sequences(packed_df).collect()
    for sequence in sequences:
        sequence_pieces = sorted(
            (row for row in packed_rows if row.sequence_id == sequence.sequence_id),
            key=lambda row: row.offset,
        )
        assert [row.offset for row in sequence_pieces] == [
            0,
            *itertools.accumulate(sequence.lengths),
        ][:-1]
        assert (
            sequence.ids == b"".join(row.ids for row in sequence_pieces)
            and len(sequence.ids) <= 4 * 64
        )
    assert len(sequences) <= sum(row.length for row in packed_rows) / 64 * 1.05 + 6
    assert max(row.sequence_id for row in packed_rows if row.phase == 0) < min(
        row.sequence_id for row in packed_rows if row.phase == 1
    )


def test_duplicate_rows_are_spread_across_shards(spark):
    pieces_df = make_df(
        spark, [(1, 0, 1, 0)] * 1000, "doc_id long, piece int, length long, phase long"
    )
    piece_counts = (
        packing.pack(pieces_df, shard_pieces=100)
        .groupBy("sequence_id")
        .count()
        .collect()
    )
    assert len(piece_counts) == 10 and max(row["count"] for row in piece_counts) < 200


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_enforces_all_limits(rule):
    lengths = np.sort(np.random.default_rng(0).geometric(0.08, 600).clip(1, 50))[::-1]
    sequence_ids, _ = packing.best_fit(
        lengths, packing.PackingLimits(100, 6, 0.3, (1, 1, 1)), rule
    )
    assert np.bincount(sequence_ids, lengths).max() == 100
    assert np.bincount(sequence_ids).max() == 6
    assert 2500 < np.bincount(sequence_ids, lengths**2).max() <= 3000


def test_norm_picks_least_and_dot_picks_most_remaining_capacity():
    lengths = np.array([7, 6, 3])
    limits = packing.PackingLimits(10)
    assert [
        values.tolist() for values in packing.best_fit(lengths, limits, "norm")
    ] == [[0, 1, 0], [0, 0, 7]]
    assert [values.tolist() for values in packing.best_fit(lengths, limits, "dot")] == [
        [0, 1, 1],
        [0, 0, 6],
    ]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_matches_brute_force(rule):
    limits = packing.PackingLimits(64, 4, 0.25, (1, 0.5, 0.25))
    capacities = (64, 4, 1024)
    lengths = sorted(
        np.random.default_rng(1).geometric(0.07, 300).clip(1, 64).tolist(), reverse=True
    )
    sequences, expected = [], []
    for length in lengths:
        demands, candidates = (length, 1, length**2), []
        for sequence_id, piece_lengths in enumerate(sequences):
            residuals = (
                64 - sum(piece_lengths),
                4 - len(piece_lengths),
                1024 - sum(n**2 for n in piece_lengths),
            )
            terms = [
                (residual - demand) ** 2 if rule == "norm" else -residual * demand
                for residual, demand in zip(residuals, demands)
            ]
            if all(residual >= demand for residual, demand in zip(residuals, demands)):
                cost = sum(
                    weight * term / capacity**2
                    for weight, term, capacity in zip(limits.weights, terms, capacities)
                )
                candidates.append((cost, sequence_id))
        sequence_id = min(candidates)[1] if candidates else len(sequences)
        sequences += [[]] * (not candidates)
        expected.append((sequence_id, sum(sequences[sequence_id])))
        sequences[sequence_id].append(length)
    assert list(zip(*packing.best_fit(np.array(lengths), limits, rule))) == expected
