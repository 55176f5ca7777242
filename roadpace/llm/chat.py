"""Format conversations with text, image, audio and document parts for supervised training.

A turn is rendered as `<turn>ROLE\\nCONTENT</turn>\\n`, with a placeholder such as `<image/>` for each
attachment. Backslashes and `<` in text are escaped, so every `<` in the output comes from the template
and message content cannot inject a turn. The escaping is reversible.
"""

import hashlib
import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpace.llm.arrays import iter_text_slices
from roadpace.llm.tokens import BatchEncoder, broadcast_tokenizer

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_TURN_START, _TURN_END = "<turn>", "</turn>\n"
_TURN_PATTERN = re.compile(rf"{_TURN_START}([^\n<]*)\n(.*?){_TURN_END}", re.DOTALL)
_ESCAPES = {"\\": r"\\", "<": r"\x3c", "\n": r"\n"}
_ESCAPED_PATTERN = re.compile("|".join(map(re.escape, _ESCAPES.values())))
_UNESCAPES = {escaped: plain for plain, escaped in _ESCAPES.items()}

_FORMATTED_SCHEMA = (
    "text string, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, start: long, n_tokens: long>>, n_tokens long"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long"
)
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class AttachmentTokenRates:
    """Rates at which the model's encoders convert attachments to tokens. Missing sizes count as one unit."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768


class _TurnFlattener:
    """Visitor that renders a turn's parts in order as text or placeholders and records their offsets."""

    def __init__(self, role: str, is_trained: bool, token_rates: AttachmentTokenRates):
        self._trained = is_trained
        self._expansion = token_rates
        self._pieces = [_TURN_START + escape(role).replace("\n", _ESCAPES["\n"]) + "\n"]
        self._length = len(self._pieces[0])
        self._loss_spans: list[dict] = []
        self._attachments: list[dict] = []
        self.plain_texts = [role]

    def visit(self, part: dict) -> None:
        visitors = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        visitors.get(part["type"], self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        if part["text"]:
            self.plain_texts.append(escape(part["text"]))
            start = self._write(self.plain_texts[-1])
            if self._trained:
                self._loss_spans.append({"start": start, "end": self._length})

    def visit_image(self, part: dict) -> None:
        patches = [
            _count_units(part[dim], 1 / self._expansion.patch_pixels)
            for dim in ("width", "height")
        ]
        self._attach(part, math.prod(patches))

    def visit_audio(self, part: dict) -> None:
        self._attach(
            part, _count_units(part["seconds"], self._expansion.tokens_per_second)
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            part, _count_units(part["pages"], 1) * self._expansion.tokens_per_page
        )

    def result(self) -> dict:
        """Return the formatted turn. `n_tokens` counts attachments and the two turn markers, but not `plain_texts`."""
        n_tokens = 2 + sum(attachment["n_tokens"] for attachment in self._attachments)
        text = "".join(self._pieces) + _TURN_END
        return {
            "text": text,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "n_tokens": n_tokens,
        }

    def _attach(self, part: dict, n_tokens: int) -> None:
        start = self._write(f"<{part['type']}/>")
        self._attachments.append(
            {
                "type": part["type"],
                "uri": part["uri"],
                "start": start,
                "n_tokens": n_tokens,
            }
        )

    def _write(self, piece: str) -> int:
        self._pieces.append(piece)
        self._length += len(piece)
        return self._length - len(piece)


def escape(text: str) -> str:
    return text.replace("\\", _ESCAPES["\\"]).replace("<", _ESCAPES["<"])


def unescape(text: str) -> str:
    return _ESCAPED_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain `text` column into a `parts` array containing a single text part."""
    attachment_fields = {
        "uri": "string",
        "width": "int",
        "height": "int",
        "seconds": "double",
        "pages": "int",
    }
    part = struct(
        lit("text").alias("type"),
        col("text").cast("string").alias("text"),
        *[
            lit(None).cast(data_type).alias(name)
            for name, data_type in attachment_fields.items()
        ],
    )
    return turns.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_turns(
    turns: DataFrame,
    trained_role: str = "assistant",
    token_rates: AttachmentTokenRates = AttachmentTokenRates(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Flatten each row of `conv_id`, `turn`, `role` and `parts` (an array of `PART_SCHEMA`), without a shuffle.

    Returns each turn's `text`, `loss_spans` (code point ranges of `trained_role` content, excluding markers
    and placeholders), `attachments` (type, URI, offset and token count) and total `n_tokens`.
    A null role or text is treated as empty, null parts are skipped, and unknown part types are treated as text.
    Text is never truncated. Duplicate rows are preserved, other columns are ignored, and empty input yields
    empty output.
    """
    broadcast_definition = broadcast_tokenizer(turns.sparkSession, tokenizer)
    schema = StructType.fromDDL(f"conv_id long, turn long, {_FORMATTED_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(broadcast_definition.value)
        for rows in itertools.batched(_iter_rows(batches), 8 * _ROWS_PER_BATCH):
            formatted, texts, turn_indices = [], [], []
            for row in rows:
                flattener = _TurnFlattener(
                    row["role"] or "", row["role"] == trained_role, token_rates
                )
                for part in filter(None, row["parts"] or []):
                    flattener.visit(part)
                texts += flattener.plain_texts
                turn_indices += [len(formatted)] * len(flattener.plain_texts)
                formatted.append(
                    {
                        "conv_id": row["conv_id"],
                        "turn": row["turn"],
                        **flattener.result(),
                    }
                )
            token_counts = [
                np.diff(encoder.encode(text_slice)[0])
                for _, text_slice in iter_text_slices(
                    pa.array(texts, pa.large_string()), 2**22
                )
            ]
            for turn, n_tokens in zip(
                formatted, np.bincount(turn_indices, np.concatenate(token_counts))
            ):
                turn["n_tokens"] += int(n_tokens)
            yield pa.RecordBatch.from_pylist(formatted, arrow_schema)

    input_columns = [
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        col("role").cast("string"),
        col("parts").cast(f"array<{PART_SCHEMA}>"),
    ]
    return turns.select(*input_columns).mapInArrow(format_batches, schema)


def join_turns(formatted_df: DataFrame, segment_chars: int = 2**20) -> DataFrame:
    """Concatenate the output of `format_turns` into conversations, adjusting span and attachment offsets.

    Turns are ordered by `turn` with nulls last, and ties are broken by text. Rows with a null `conv_id` form one
    conversation. Turns are streamed in sorted order, and a conversation that reaches `segment_chars` continues
    in a new row with the next `segment` number, so a whole conversation never has to fit in memory.
    """
    schema = StructType.fromDDL(f"conv_id long, segment long, {_FORMATTED_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, turns in itertools.groupby(
            _iter_rows(batches), lambda row: row["conv_id"]
        ):
            for segment, first_turn in enumerate(turns):
                texts, spans, attachments, length, n_tokens = [], [], [], 0, 0
                for turn in itertools.chain([first_turn], turns):
                    texts.append(turn["text"])
                    spans += [
                        {"start": span["start"] + length, "end": span["end"] + length}
                        for span in turn["loss_spans"]
                    ]
                    attachments += [
                        attachment | {"start": attachment["start"] + length}
                        for attachment in turn["attachments"]
                    ]
                    length, n_tokens = (
                        length + len(turn["text"]),
                        n_tokens + turn["n_tokens"],
                    )
                    if length >= segment_chars:
                        break
                yield dict(
                    zip(
                        arrow_schema.names,
                        (
                            conv_id,
                            segment,
                            "".join(texts),
                            spans,
                            attachments,
                            n_tokens,
                        ),
                    )
                )

    def build_segment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(iter_segments(batches), 32):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", col("turn").asc_nulls_last(), "text", "attachments"
    )
    return sorted_df.mapInArrow(build_segment_batches, schema)


def compute_audit_digests(conversations: DataFrame) -> DataFrame:
    """Compute per-conversation digests for auditing the output of `join_turns`, relying on its existing row order.

    `turns_sha256` covers each turn's role and content, unescaped and each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, segments in itertools.groupby(
            _iter_rows(batches), lambda row: row["conv_id"]
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            n_tokens = 0
            for segment in segments:
                for role, content in _TURN_PATTERN.findall(segment["text"]):
                    turns_hash.update(
                        f"{unescape(role)}\n{unescape(content)}\n".encode()
                    )
                    n_turns += 1
                loss_text = "".join(
                    unescape(segment["text"][span["start"] : span["end"]])
                    for span in segment["loss_spans"]
                )
                loss_hash.update(loss_text.encode())
                loss_chars = loss_chars + len(loss_text)
                n_chars = n_chars + len(segment["text"])
                n_tokens = n_tokens + segment["n_tokens"]
            yield dict(
                zip(
                    arrow_schema.names,
                    (
                        conv_id,
                        n_turns,
                        turns_hash.hexdigest(),
                        loss_chars,
                        loss_hash.hexdigest(),
                        n_chars,
                        n_tokens,
                    ),
                )
            )

    def build_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(iter_digests(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return conversations.mapInArrow(build_digest_batches, schema)


def _count_units(size: float | None, rate: float) -> int:
    return (
        max(1, math.ceil(round(size * rate, 6))) if size and math.isfinite(size) else 1
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()
