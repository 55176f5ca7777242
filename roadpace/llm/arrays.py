"""Array helpers for executor-side code, and distributed aggregation of fixed-size arrays."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_NUM_STRIPES = 16
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Split a text column into slices of about `max_bytes`, yielding each slice's start index and the slice.

    Nulls become empty strings. Individual texts are never split, so a slice can exceed `max_bytes`.
    """
    texts = pc.fill_null(texts, "")
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // max_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
        yield start, texts.slice(start, end - start)


def aggregate_arrays(
    df: DataFrame,
    update_fn: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Accumulate each task's batches into a zeroed array with `update_fn`, and return the element-wise sum.

    The arrays are summed in stripes on the executors, so the driver receives a single array of `shape`
    regardless of the number of rows and tasks.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            update_fn(batch, acc)
        yield from _serialize_stripes(
            dict(enumerate(np.array_split(acc.ravel(), _NUM_STRIPES)))
        )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, values in _deserialize_stripes(batch, dtype):
                sums[stripe] = sums.get(stripe, 0) + values
        yield from _serialize_stripes(sums)

    schema = "stripe int, n_bytes long, data binary"
    stripe_sums = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition(_NUM_STRIPES, "stripe")
        .mapInArrow(merge_stripes, schema)
    )
    total = np.zeros(math.prod(shape), dtype)
    stripes = np.array_split(total, _NUM_STRIPES)
    for stripe, values in _deserialize_stripes(stripe_sums.toArrow(), dtype):
        stripes[stripe][:] = values
    return total.reshape(shape)


def _serialize_stripes(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for stripe, values in stripes.items():
        if values.any():
            data = pa.compress(values.tobytes(), "zstd", asbytes=True)
            yield pa.record_batch(
                {
                    "stripe": pa.array([stripe], pa.int32()),
                    "n_bytes": [values.nbytes],
                    "data": [data],
                }
            )


def _deserialize_stripes(
    batch: pa.RecordBatch | pa.Table, dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    for stripe, n_bytes, data in zip(*batch.columns):
        yield stripe.as_py(), np.frombuffer(
            pa.decompress(data.as_py(), n_bytes.as_py(), "zstd"), dtype
        )
