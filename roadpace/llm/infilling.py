"""Build fill-in-the-middle (FIM) examples (Bavarian et al., 2022) from texts stored as seekable compressed frames.

`to_frames` stores a text as independent Zstandard frames with cumulative unit and character counts. That table can
be written once and split again with a different seed for every epoch. `apply_fim` locates the two split points
from the counts, decompresses only the frames that contain them, and reorders the other frames unchanged.
Concatenated frames form a valid Zstandard stream, so the output is also a framed text. No step requires a shuffle.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    least,
    lit,
    sha2,
    struct,
    substring,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

UNITS = ("line", "char")

# Sentinel tokens that precede the prefix, middle and suffix, and the segment order for each FIM format.
SENTINELS = ("<P>", "<M>", "<S>")
_SEGMENT_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_SENTINEL_PATTERN = re.compile("|".join(SENTINELS).encode())
_SENTINEL_BYTES = 3


@dataclass(frozen=True)
class FimConfig:
    """The random seed, the percentage of texts to transform, and the percentage of those that use the SPM format."""

    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50


class ZstdCodec:
    """Zstandard contexts, created once per batch because they are expensive to build and cannot be serialised."""

    def __init__(self) -> None:
        self.pack = ZstdCompressor().compress
        self.unpack = ZstdDecompressor().decompress


def to_frames(
    documents_df: DataFrame, unit: str = "line", frame_bytes: int = 2**14
) -> DataFrame:
    """Compress each document's text into independent frames.

    Returns one row per input row with `doc_id`, `unit`, `has_sentinel`, `frames`, and the cumulative `units` and
    `chars` counts at the end of each frame.

    A unit is a code point (`char`) or a `line` including its line feed, which the last line may lack. Each frame
    holds about `frame_bytes` of text, so a very long line spans many frames. A null or empty text has no frames.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    text = coalesce(col("text").cast("string"), lit(""))
    texts_df = documents_df.select(
        col("doc_id").cast("long"),
        lit(unit).alias("unit"),
        text.rlike(_SENTINEL_PATTERN.pattern.decode()).alias("has_sentinel"),
        text.cast("binary").alias("data"),
    )
    return _with_fields(
        texts_df,
        lambda codec, data: compress_frames(codec, data, unit, frame_bytes),
        ["data"],
        "frames array<binary>, units array<long>, chars array<long>",
    ).drop("data")


def apply_fim(frames_df: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply the FIM transformation to the output of `to_frames`.

    Returns one row per input row with `doc_id`, the unit count `n`, `form`, `prefix_chars`, `middle_chars` and the
    reordered `frames`.

    The SHA-256 of the seed and id selects two of the n + 1 unit boundaries as split points, as well as the format:
    `psm` is `<P>prefix<S>suffix<M>middle` and `spm` is `<S>suffix<P>prefix<M>middle`. Equal split points give an
    empty middle. A text that is empty, contains a sentinel or is not sampled stays `plain`, with null character
    counts. Rows with the same id get the same random draws, and a null id is hashed as an empty string.
    """
    digest = sha2(
        concat(lit(f"{config.seed}:"), coalesce(col("doc_id").cast("string"), lit(""))),
        256,
    )
    draws = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    split_points = [draw % (col("n") + 1) for draw in draws[:2]]
    is_plain = (
        (col("n") == 0) | col("has_sentinel") | (draws[2] % 100 >= config.percent)
    )
    splits_df = frames_df.withColumns(
        {"digest": digest, "n": coalesce(try_element_at("units", lit(-1)), lit(0))}
    ).withColumns(
        {
            "form": when(is_plain, "plain")
            .when(draws[3] % 100 < config.suffix_first_percent, "spm")
            .otherwise("psm"),
            "places": array(least(*split_points), greatest(*split_points)),
        }
    )
    examples_df = _with_fields(
        splits_df,
        rearranged,
        ["frames", "units", "chars", "unit", "form", "places"],
        "prefix_chars long, middle_chars long, frames array<binary>",
    )
    return examples_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"
    )


def with_text(df: DataFrame) -> DataFrame:
    """Replace the `frames` column with the decompressed `text`."""

    def decompress_text(codec: ZstdCodec, frames: list[bytes]) -> tuple[str]:
        return (b"".join(map(codec.unpack, frames)).decode(errors="replace"),)

    return _with_fields(df, decompress_text, ["frames"], "text string").drop("frames")


def with_digests(examples_df: DataFrame) -> DataFrame:
    """Replace `frames` in the output of `apply_fim` with `output_sha256` and `restored_sha256`.

    `restored_sha256` hashes the text restored to its original order using only the sentinels and format, so it
    matches the original text's digest if no data was lost. Frames are decompressed one at a time.
    """
    schema_ddl = "output_sha256 string, restored_sha256 string"
    return _with_fields(examples_df, digests, ["frames", "form"], schema_ddl).drop(
        "frames"
    )


def _with_fields(
    df: DataFrame,
    row_fn: Callable[..., tuple],
    input_cols: Sequence[str],
    schema_ddl: str,
) -> DataFrame:
    """Add or replace the columns in `schema_ddl` by calling `row_fn` with a codec and each row's `input_cols`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_fields_udf(batch: pa.Array) -> pa.Array:
        codec = ZstdCodec()
        columns = [column.to_pylist() for column in batch.flatten()]
        return pa.array([row_fn(codec, *row) for row in zip(*columns)], arrow_type)

    result_df = df.withColumn("_fields", compute_fields_udf(struct(*input_cols)))
    return result_df.withColumns(
        {name: col("_fields")[name] for name in schema.names}
    ).drop("_fields")


def compress_frames(
    codec: ZstdCodec, data: bytes, unit: str, frame_bytes: int
) -> tuple[list[bytes], list[int], list[int]]:
    """Return the compressed frames of `data` with their cumulative unit and character counts.

    Frames are split on code point boundaries. A unit is counted in the frame where it ends.
    """
    starts = sorted(
        {
            0,
            *(
                _find_char_start(data, offset)
                for offset in range(frame_bytes, len(data), frame_bytes)
            ),
        }
    )
    chunks = [
        data[start:end] for start, end in pairwise([*starts, len(data)]) if start < end
    ]
    chars = list(accumulate(map(_count_chars, chunks)))
    units = (
        chars
        if unit == "char"
        else list(accumulate(chunk.count(b"\n") for chunk in chunks))
    )
    if unit == "line" and data and not data.endswith(b"\n"):
        units[-1] += 1
    return [codec.pack(chunk) for chunk in chunks], units, chars


def rearranged(
    codec: ZstdCodec,
    frames: list[bytes],
    units: list[int],
    chars: list[int],
    unit: str,
    form: str,
    places: list[int],
) -> tuple[int | None, int | None, list[bytes]]:
    """Split the text at `places`. Return the prefix and middle character counts and the frames in `form` order."""
    if form == "plain":
        return None, None, frames

    def locate_split(n_units: int) -> tuple[int, bytes, int, int]:
        """Locate the split point after `n_units` units.

        Returns the frame index, its decompressed data, the byte offset in that frame and the character offset in
        the whole text.
        """
        index = bisect_left(units, n_units)
        data = codec.unpack(frames[index])
        units_before = units[index - 1] if index else 0
        offset = _unit_bounds(data, unit)[n_units - units_before]
        return index, data, offset, chars[index] - _count_chars(data[offset:])

    def compress(data: bytes) -> list[bytes]:
        return [codec.pack(data)] if data else []

    (first_idx, first_data, start, prefix_chars), (
        last_idx,
        last_data,
        end,
        chars_before_suffix,
    ) = map(locate_split, places)
    if first_idx == last_idx:
        middle = compress(first_data[start:end])
    else:
        middle = (
            compress(first_data[start:])
            + frames[first_idx + 1 : last_idx]
            + compress(last_data[:end])
        )
    segments = (
        frames[:first_idx] + compress(first_data[:start]),
        middle,
        compress(last_data[end:]) + frames[last_idx + 1 :],
    )
    output = [
        frame
        for i in _SEGMENT_ORDERS[form]
        for frame in compress(SENTINELS[i].encode()) + segments[i]
    ]
    return prefix_chars, chars_before_suffix - prefix_chars, output


def digests(codec: ZstdCodec, frames: list[bytes], form: str) -> tuple[str, str]:
    """Return the SHA-256 digests of the output text and of the text restored to its original order.

    The first pass hashes the output and locates its sentinels. The second seeks to each segment in original order.
    """
    output_hash = hashlib.sha256()
    restored_hash = hashlib.sha256()
    starts, sentinel_offsets, carryover = [0], [], b""
    for data in map(codec.unpack, frames):
        output_hash.update(data)
        buffer = carryover + data
        sentinel_offsets += [
            starts[-1] - len(carryover) + match.start()
            for match in _SENTINEL_PATTERN.finditer(buffer)
        ]
        starts.append(starts[-1] + len(data))
        carryover = buffer[1 - _SENTINEL_BYTES :]
    if form == "plain":
        return output_hash.hexdigest(), output_hash.hexdigest()

    for _, (sentinel_offset, end) in sorted(
        zip(
            _SEGMENT_ORDERS[form],
            pairwise([*sentinel_offsets, starts[-1]]),
            strict=True,
        )
    ):
        start = sentinel_offset + _SENTINEL_BYTES
        for index in range(bisect_right(starts, start) - 1, bisect_left(starts, end)):
            restored_hash.update(
                codec.unpack(frames[index])[
                    max(start - starts[index], 0) : end - starts[index]
                ]
            )
    return output_hash.hexdigest(), restored_hash.hexdigest()


def _unit_bounds(data: bytes, unit: str) -> np.ndarray:
    """Return the byte offsets of the frame's start, the end of each unit that ends in it, and the frame's end."""
    byte_values = np.frombuffer(data, np.uint8)
    is_unit_end = (
        byte_values == ord("\n") if unit == "line" else _is_char_start(byte_values[1:])
    )
    return np.concatenate([[0], np.flatnonzero(is_unit_end) + 1, [len(data)]])


def _is_char_start(byte_values: np.ndarray | int) -> np.ndarray | bool:
    """Check whether each byte starts a code point. In UTF-8, only continuation bytes begin with the bits 10."""
    return byte_values >> 6 != 0b10


def _find_char_start(data: bytes, offset: int) -> int:
    while offset and not _is_char_start(data[offset]):
        offset -= 1
    return offset


def _count_chars(data: bytes) -> int:
    return int(np.count_nonzero(_is_char_start(np.frombuffer(data, np.uint8))))
