"""Batch tokenization that produces the same ids as encoding each text with the `tokenizers` library."""

import itertools
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from roadpace.llm.arrays import counts_to_offsets, concat_ranges
from roadpace.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Splits a word into a stem of leading Latin-1 letters and a suffix, provided the suffix is empty or starts with ASCII.
_STEM_SUFFIX_PATTERN = r"(?s)^(?:(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>(?:[^A-Za-z[:^ascii:]].*)?)|(?P<whole>.*))$"

# Normalizer and pre-tokenizer settings of BPE tokenizers that lowercase, drop whitespace and split off runs of letters.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}

_MAX_CACHE_SIZE = 500_000


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer's JSON file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return tokenizer_path.read_text(encoding="utf-8")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON definition to the executors."""
    return spark.sparkContext.broadcast(read_tokenizer(path))


class BatchEncoder:
    """Encodes texts without adding special tokens.

    If the tokenizer handles each word independently, each distinct word is encoded only once, and letter-only
    stems are passed directly to its BPE model. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(tokenizer_json))
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = {
            code_point: byte_level.pre_tokenize_str(chr(code_point))[0][0]
            for code_point in range(0xC0, 0x100)
        }
        self._model = self._tokenizer.model
        self._stems = _TokenCache(self._encode_stem)
        self._tails = _TokenCache(self._encode_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and a flat array of the token ids of all texts."""
        if not self._wordwise:
            return _flatten_lists(
                [self._encode_text(text) for text in texts.to_pylist()]
            )
        word_offsets, words = split_words(texts)
        distinct_words = words.dictionary_encode()
        parts = pc.extract_regex(distinct_words.dictionary, _STEM_SUFFIX_PATTERN)
        stems = pc.utf8_lower(parts.field("stem")).dictionary_encode()
        suffixes = pc.coalesce(
            pc.if_else(pc.equal(parts.field("stem"), ""), None, parts.field("tail")),
            parts.field("whole"),
        )
        suffixes = suffixes.dictionary_encode()
        encoded_parts = _flatten_lists(
            self._stems.ids(stems.dictionary) + self._tails.ids(suffixes.dictionary)
        )

        part_indices = np.column_stack(
            [
                stems.indices.to_numpy(),
                suffixes.indices.to_numpy() + len(stems.dictionary),
            ]
        )
        part_offsets, word_token_ids = _gather_lists(
            *encoded_parts, part_indices.ravel()
        )
        id_offsets, ids = _gather_lists(
            part_offsets[::2], word_token_ids, distinct_words.indices.to_numpy()
        )
        return id_offsets[word_offsets], ids

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_stem(self, stem: str) -> list[int]:
        return [
            token.id
            for token in self._model.tokenize(
                stem if stem.isascii() else stem.translate(self._spelling)
            )
        ]


class _TokenCache(dict):
    """Caches token ids by string. The cache is cleared once it exceeds `_MAX_CACHE_SIZE` entries."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode

    def __missing__(self, text: str) -> tuple[int, ...]:
        self[text] = ids = tuple(self._encode(text))
        return ids

    def ids(self, texts: pa.Array) -> list[tuple[int, ...]]:
        if len(self) > _MAX_CACHE_SIZE:
            self.clear()
        return list(map(self.__getitem__, texts.to_numpy(zero_copy_only=False)))


def _is_wordwise(tokenizer_config: dict) -> bool:
    steps = (tokenizer_config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        (tokenizer_config.get("normalizer") or {}).get("normalizers")
        == _WORDWISE_NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == _WORDWISE_SPLIT
        and not steps[1]["add_prefix_space"]
        and all(
            token["content"].startswith("<") and " " not in token["content"]
            for token in tokenizer_config["added_tokens"]
        )
    )


def _flatten_lists(lists: list) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
    return offsets, np.fromiter(
        itertools.chain.from_iterable(lists), np.uint32, offsets[-1]
    )


def _gather_lists(
    offsets: np.ndarray, values: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(offsets)[indices]
    return counts_to_offsets(counts), values[concat_ranges(offsets[indices], counts)]
