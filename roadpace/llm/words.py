"""Words are the runs of characters between ASCII white space. Here they are found in SQL and in numpy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

from roadpace.llm.arrays import counts_to_offsets, concat_ranges, mix_hash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(extract_words(text)).cast("long")


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts in a row, and the offsets at which each text's words begin."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    bounds = counts_to_offsets(pc.list_value_length(pieces).to_numpy())
    return counts_to_offsets(filled)[bounds], (
        flat if filled.all() else flat.filter(filled)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty word's bytes, read eight at a time."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, bounds, data = words.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))

    lengths = np.diff(bounds)
    lanes = (lengths + 7) // 8
    skipped = concat_ranges(np.zeros_like(lanes), lanes) * 8
    left = (np.repeat(lengths, lanes) - skipped).astype(np.uint64)
    values = eight_bytes[np.repeat(bounds[:-1], lanes) + skipped] << (
        64 - 8 * np.minimum(left, 8)
    )
    return np.add.reduceat(
        mix_hash64(mix_hash64(values) + left), counts_to_offsets(lanes)[:-1]
    )
