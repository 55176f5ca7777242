"""Compute word shingle sets for batches of texts, as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpace.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    mix_hash64,
    iter_text_slices,
)
from roadpace.llm.words import hash_words, split_words

_SLICE_BYTES = 2**20
_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def iter_shingle_batches(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-text offsets and a flat array of shingle hashes for each slice of `texts`.

    Only ASCII letters are lowercased. A text with fewer than `width` words has one shingle, or none if it has no words.
    """
    for _, text_slice in iter_text_slices(texts, _SLICE_BYTES):
        offsets, words = split_words(pc.ascii_lower(text_slice))
        n_words = np.diff(offsets)
        padded_offsets = offsets + np.arange(len(offsets)) * width
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hash_words(words)
        window_hashes = padded_hashes[: len(padded_hashes) - width + 1]
        for shift in range(1, width):
            window_hashes = (
                window_hashes * _WORD_HASH_MULTIPLIER
                + padded_hashes[shift : shift + len(window_hashes)]
            )
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        yield counts_to_offsets(n_shingles), mix_hash64(
            window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
        )


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's shingles, sorted and deduplicated."""
    for offsets, shingles in iter_shingle_batches(texts, width):
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            sorted_shingles = np.sort(shingles[start:end])
            duplicate_indices = np.flatnonzero(
                sorted_shingles[1:] == sorted_shingles[:-1]
            )
            yield (
                np.delete(sorted_shingles, duplicate_indices)
                if len(duplicate_indices)
                else sorted_shingles
            )


def compute_fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a shingle set."""
    return (
        shingles.sum().tobytes() + np.bitwise_xor.reduce(shingles * shingles).tobytes()
    )


def to_list_array(sets: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(shingles) for shingles in sets]).astype(np.int32), values
    )
