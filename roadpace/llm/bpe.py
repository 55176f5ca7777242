"""Backtracking byte-pair encoding (van Antwerpen and Neubeck, 2024) and offset-table decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
re-encoding the pair on its own yields the same two tokens. Merges therefore never need to be applied. An
Aho-Corasick automaton finds the longest token ending at each position of a word. The encoder scans backwards from
the end of the word and accepts that token if it is compatible with the following one. Otherwise it tries the next
shorter token, and backtracks when no candidates remain. Only one compatible sequence reaches any position, so each
position is visited at most once and encoding takes linear time.

Word boundaries come from the tokenizer's own normalizer and pre-tokenizer, since they depend on its Unicode tables.
A vectorized pass first splits texts into chunks at guaranteed word boundaries. Distinct chunks that consist of one
short, plain word are batch-encoded (see `bpe_lockstep`), and each remaining distinct chunk is encoded once in Python.
No shuffle is needed; only the vocabulary lookup tables are broadcast.
"""

import itertools
import json
import re
from array import array
from collections.abc import Callable, Hashable, Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from roadpace.llm.arrays import counts_to_offsets, iter_text_slices
from roadpace.llm.bpe_lockstep import LockstepEncoder, TokenArrays, build_automaton
from roadpace.llm.tokens import read_tokenizer

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points starting at 256.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Code point offset added to the last symbol of a word when the vocabulary uses an end-of-word suffix.
_WORD_END = 0x400

# Lookup mask of the UTF-8 lead bytes of code points that may be whitespace.
_MAYBE_BLANK = np.isin(np.arange(256), [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])

# Fast path: a plain word (Latin-1 letters only) is mapped to vocabulary symbols without calling the tokenizer.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD_PATTERN = re.compile(f" ?{_PLAIN_LETTER}++")
_SHORT_PLAIN_WORD_PATTERN = f"^ ?{_PLAIN_LETTER}{{1,32}}$"
_PLAIN_LETTERS = "".join(filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
_IS_PLAIN_LETTER = np.array([chr(code) in _PLAIN_LETTERS for code in range(256)])
_PROBE_TEXT = f"It's 12 34,  A - b.\n\nc d,e\nf\n(g {_PLAIN_LETTERS} "

_NO_MERGE_RANK = 2**31
_SLICE_BYTES = 2**21
_MAX_CACHE_ENTRIES = 50_000


class MergeTables(NamedTuple):
    """Encoder lookup tables, indexed by token rank: base symbols first, then one token per merge in merge order.

    For each token, `ids` holds its vocabulary id, `parts` the pair it is merged from, and `shorter` the longest
    token that is a proper suffix of it, or -1. `merges` maps a pair to its merged token. `arrays` holds the same
    data as NumPy arrays.
    """

    automaton: ahocorasick.Automaton
    ids: list[int]
    lengths: list[int]
    parts: list[tuple[int, int] | None]
    shorter: list[int]
    merges: dict[tuple[int, int], int]
    word_end: int
    arrays: TokenArrays | None = None


def encode(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each row's `text` and return `doc_id` and the token `ids`, without adding special tokens.

    `tokenizer` is the JSON file of a byte-level BPE tokenizer. Special tokens that appear in a text map to their
    ids. Null or empty text yields an empty list; nothing is truncated or padded, regardless of text or word length.
    Merges of equal rank apply left to right. Duplicate rows and null document ids are preserved, other columns are
    ignored, and empty input yields empty output.
    """
    definition = json.loads(read_tokenizer(tokenizer))
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        (
            tuple(build_merge_tables(definition["model"])),
            extract_pretokenizer(definition),
        )
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, pretokenizer = broadcast_tables.value
        encode_texts = make_column_encoder(MergeTables(*tables), pretokenizer)
        for batch in batches:
            for start, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(start, len(texts)),
                        "ids": encode_texts(texts),
                    }
                )

    texts_df = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts_df.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode `ids`, including special tokens, into a `text` column, replacing any existing column of that name.

    As in the `tokenizers` library, a tokenizer without a decoder joins the token strings with spaces.
    Null and unknown ids are skipped, a null `ids` array yields an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_table = encoded_df.sparkSession.sparkContext.broadcast(
        build_offset_table(json.loads(read_tokenizer(tokenizer)))
    )

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decode_token_ids(id_lists, *broadcast_table.value)

    return encoded_df.withColumn("text", decode_udf("ids"))


def build_merge_tables(model: dict) -> MergeTables:
    """Build the encoder's lookup tables from the `model` section of a tokenizer's JSON."""
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("the tokenizer's model must be plain BPE")
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    symbols = {name: name for name in vocabulary if len(name) == 1}
    symbols |= {
        name: chr(ord(name[0]) + _WORD_END)
        for name in vocabulary
        if suffix and name[1:] == suffix
    }
    ranks = {name: token for token, name in enumerate(symbols)}
    parts = [None] * len(symbols)
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in ranks or right not in ranks or left + right in ranks:
            raise ValueError(
                f"{left + right!r} must come from exactly one merge, of two earlier tokens"
            )
        ranks[left + right], symbols[left + right] = (
            len(parts),
            symbols[left] + symbols[right],
        )
        parts.append((ranks[left], ranks[right]))

    token_strs = list(symbols.values())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    tables = MergeTables(
        automaton,
        ids=[vocabulary[name] for name in symbols],
        lengths=[len(token_str) for token_str in token_strs],
        parts=parts,
        shorter=[],
        merges={pair: token for token, pair in enumerate(parts) if pair},
        word_end=_WORD_END if suffix else 0,
    )
    # A token is unreachable if an earlier merge crosses the boundary between its two parts.
    reachable: dict[str, int] = {}
    for token, pair in enumerate(parts):
        if not pair or (
            all(token_strs[part] in reachable for part in pair)
            and _stay_apart(tables, *pair, token)
        ):
            reachable[token_strs[token]] = token
            automaton.add_word(token_strs[token], token)
    automaton.make_automaton()
    for token_str in token_strs:
        token_suffixes = (token_str[start:] for start in range(1, len(token_str)))
        tables.shorter.append(
            next(
                (
                    reachable[candidate]
                    for candidate in token_suffixes
                    if candidate in reachable
                ),
                -1,
            )
        )
    token_columns = (
        np.array(column, np.int32)
        for column in (tables.ids, tables.lengths, tables.shorter)
    )
    merge_pairs = np.array(list(tables.merges), np.int32).reshape(-1, 2)
    return tables._replace(
        arrays=TokenArrays(*build_automaton(reachable), *token_columns, merge_pairs)
    )


def _stay_apart(
    tables: MergeTables, left: int, right: int, rank_limit: int = _NO_MERGE_RANK
) -> bool:
    """Return whether no merge ranked below `rank_limit` crosses the boundary between the two tokens.

    Repeatedly splits the token that was merged later. Merges of equal rank apply left to right, so a merge across
    the boundary wins a tie only against one on its right.
    """
    merges, parts = tables.merges, tables.parts
    while merges.get((left, right), _NO_MERGE_RANK) >= rank_limit:
        if left > right and parts[left]:
            rank_limit, left = left, parts[left][1]
        elif parts[right]:
            rank_limit, right = right + 1, parts[right][0]
        else:
            return True
    return False


def make_word_encoder(tables: MergeTables) -> Callable[[str], list[int]]:
    """Return a function that encodes a single word, given as vocabulary symbols, into token ids."""
    iter_matches = tables.automaton.iter
    ids = tables.ids
    lengths = tables.lengths
    shorter = tables.shorter
    check_counter = itertools.count(1)

    def check_compatibility(left: int, right: int) -> bool:
        if next(check_counter) % _MAX_CACHE_ENTRIES == 0:
            pair_cache.clear()
        return _stay_apart(tables, left, right)

    # `pair_cache[right][left]` is true if `left` may precede `right`. Any token may end a word.
    pair_cache = _BoundedCache(
        lambda right: _BoundedCache(partial(check_compatibility, right=right))
    )
    allow_all = _BoundedCache(lambda left: True)

    def encode_word(word: str) -> list[int]:
        # For matches ending at the same position, the automaton reports the longest first.
        longest_match = dict(
            reversed(
                list(iter_matches(word[:-1] + chr(ord(word[-1]) + tables.word_end)))
            )
        )
        stack = []
        end = len(word) - 1
        is_compatible = allow_all
        token = longest_match[end]
        while True:
            if is_compatible[token]:
                stack.append(token)
                end -= lengths[token]
                if end < 0:
                    return [ids[token] for token in reversed(stack)]
                is_compatible, token = pair_cache[token], longest_match[end]
            else:
                while (token := shorter[token]) < 0:
                    token = stack.pop()
                    end += lengths[token]
                    is_compatible = pair_cache[stack[-1]] if stack else allow_all

    return encode_word


def extract_pretokenizer(definition: dict) -> dict:
    """Return the tokenizer's JSON without its vocabulary, after validating that chunking at word ends is safe."""
    pretokenizer = definition | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
    if '"ByteLevel"' not in json.dumps(
        definition["pre_tokenizer"]
    ) or not _splits_at_word_boundaries(pretokenizer):
        raise ValueError(
            "the tokenizer must work on bytes, and end a word of letters at white space or punctuation"
        )
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(definition["normalizer"]),
    )
    for token in definition["added_tokens"]:
        if any(map(token.get, unsupported_options)) or not re.fullmatch(
            r"[^\w\s]\S*", token["content"]
        ):
            raise ValueError(
                f"the added token {token['content']!r} must be a marker that is matched as it stands"
            )
    return pretokenizer


def _splits_at_word_boundaries(pretokenizer: dict) -> bool:
    split_words, symbol_map = _make_word_splitter(pretokenizer)
    chunks = split_into_chunks(
        pa.array([_PROBE_TEXT]), _find_split_punctuation(pretokenizer)
    )[1].to_pylist()
    chunk_words = [
        (
            [chunk.translate(symbol_map)]
            if _PLAIN_WORD_PATTERN.fullmatch(chunk)
            else split_words(chunk)
        )
        for chunk in chunks
    ]
    return list(itertools.chain(*chunk_words)) == split_words(_PROBE_TEXT)


def _find_split_punctuation(pretokenizer: dict) -> list[int]:
    """Return the punctuation bytes that are safe split points after a word because no added token contains them."""
    return [
        ord(char)
        for char in ".,"
        if not any(char in token["content"] for token in pretokenizer["added_tokens"])
    ]


def split_into_chunks(
    texts: pa.Array, punctuation: list[int]
) -> tuple[np.ndarray, pa.Array]:
    """Split non-null texts into chunks, returning each text's chunk offset and a flat array of all chunks.

    A chunk ends before a space or newline that is not preceded by whitespace, and before `punctuation` that follows
    a Latin-1 letter. A newline between two such chunks becomes its own chunk. Missing a split point is harmless: it
    only produces a longer chunk.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    utf8 = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    candidates = (
        np.flatnonzero(np.isin(np.arange(256), [*b" \n", *punctuation])[utf8[1:]]) + 1
    )
    prev_char_start = candidates - 1
    for _ in range(3):
        prev_char_start -= utf8[prev_char_start] >> 6 == 0b10
    lead_byte = utf8[prev_char_start]
    last_byte = utf8[candidates - 1]
    # UTF-8 encodes U+00C0 to U+00FF as the byte C3 followed by the code point minus 64.
    after_letter = np.where(
        lead_byte == 0xC3,
        _IS_PLAIN_LETTER[last_byte | 64],
        _IS_PLAIN_LETTER[last_byte] & (lead_byte < 0x80),
    )
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[candidates] = np.where(
        np.isin(utf8[candidates], punctuation), after_letter, ~_MAYBE_BLANK[lead_byte]
    )
    newlines = candidates[(utf8[candidates] == ord("\n")) & is_boundary[candidates]]
    is_boundary[newlines + 1] |= ~_MAYBE_BLANK[utf8.take(newlines + 1, mode="clip")]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_string(), len(starts) - 1, [None, *map(pa.py_buffer, (starts, utf8))]
    )
    return np.searchsorted(starts, offsets), chunks


def _make_word_splitter(
    pretokenizer: dict,
) -> tuple[Callable[[str], list[str]], dict[int, str | None]]:
    """Return a function that splits text into words of vocabulary symbols, and a translation table for plain words."""
    tokenizer = Tokenizer.from_str(json.dumps(pretokenizer | {"added_tokens": []}))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str

    def split_words(text: str) -> list[str]:
        return [word for word, _ in split(normalize(text))]

    return split_words, {
        ord(char): "".join(split_words(f"{char}a"))[:-1] or None
        for char in f" {_PLAIN_LETTERS}"
    }


def make_column_encoder(
    tables: MergeTables, pretokenizer: dict
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes non-null texts into lists of ids, deduplicating chunks within each call."""
    (split_words, symbol_map), encode_word = _make_word_splitter(
        pretokenizer
    ), make_word_encoder(tables)
    special_ids = {
        token["content"]: array("i", [token["id"]]).tobytes()
        for token in pretokenizer["added_tokens"]
    }
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
    )
    word_cache = _BoundedCache(lambda word: array("i", encode_word(word)).tobytes())

    def encode_chunk(chunk: str) -> bytes:
        if _PLAIN_WORD_PATTERN.fullmatch(chunk):
            return word_cache[chunk.translate(symbol_map)]
        return b"".join(
            [
                special_ids.get(part)
                or b"".join(map(word_cache.__getitem__, split_words(part)))
                for part in special_pattern.split(chunk)
            ]
        )

    chunk_cache = _BoundedCache(encode_chunk)
    punctuation = _find_split_punctuation(pretokenizer)
    lockstep = LockstepEncoder(tables.arrays, tables.word_end)
    symbols = pa.array(
        [[*map(ord, symbol_map.get(code) or "")] for code in range(256)],
        pa.list_(pa.int32()),
    )

    def encode_vectorized(chunks: pa.Array) -> pa.Array:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(chunks)], chunks.cast(pa.string())), ""
        )[0].as_py()
        letters = np.frombuffer(joined.encode("latin-1"), np.uint8)
        return lockstep.encode(
            _concat_lists(
                symbols.take(letters),
                counts_to_offsets(pc.utf8_length(chunks).to_numpy()),
            )
        )

    def encode_individually(chunks: pa.Array) -> pa.Array:
        packed_ids = list(
            map(chunk_cache.__getitem__, chunks.to_numpy(zero_copy_only=False))
        )
        offsets = counts_to_offsets(
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        chunk_offsets, chunks = split_into_chunks(texts, punctuation)
        dict_array = chunks.dictionary_encode()
        is_short = pc.match_substring_regex(
            dict_array.dictionary, _SHORT_PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        short_words, other_chunks = (
            dict_array.dictionary.filter(mask) for mask in (is_short, ~is_short)
        )
        id_lists = pa.concat_arrays(
            [encode_vectorized(short_words), encode_individually(other_chunks)]
        )
        positions = (
            np.where(
                is_short,
                np.cumsum(is_short),
                np.count_nonzero(is_short) + np.cumsum(~is_short),
            )
            - 1
        )
        return _concat_lists(
            id_lists.take(positions).take(dict_array.indices), chunk_offsets
        )

    return encode_texts


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `group_offsets` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class _BoundedCache(dict):
    """Cache for tables too large to precompute. Computes entries on first access and clears itself when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


def build_offset_table(definition: dict) -> tuple[np.ndarray, bytes, bytes]:
    """Return the byte offset of each token id, all token bytes concatenated in id order, and the token separator."""
    id_to_token = {
        token_id: name for name, token_id in definition["model"]["vocab"].items()
    }
    if definition["decoder"] is None:
        token_bytes, separator = {
            token_id: name.encode() for token_id, name in id_to_token.items()
        }, b" "
    elif definition["decoder"]["type"] == "ByteLevel":
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        to_latin1 = dict(enumerate(remapped_bytes, 256))
        token_bytes, separator = {
            token_id: name.translate(to_latin1).encode("latin-1")
            for token_id, name in id_to_token.items()
        }, b""
    else:
        raise ValueError("the tokenizer's decoder must be byte-level or absent")
    token_bytes |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    ordered_bytes = [
        token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)
    ]
    return (
        counts_to_offsets([len(content) for content in ordered_bytes]),
        b"".join(ordered_bytes),
        separator,
    )


def decode_token_ids(
    id_lists: pa.Array, offsets: np.ndarray, data: bytes, separator: bytes
) -> pa.Array:
    """Decode each list of ids into text using the output of `build_offset_table`."""
    table = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
    is_known = (
        (ids >= 0) & (ids < len(table)) & (np.diff(offsets).take(ids, mode="clip") > 0)
    )
    row_offsets = counts_to_offsets(is_known)[
        counts_to_offsets(pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy())
    ]
    tokens = pa.LargeListArray.from_arrays(row_offsets, table.take(ids[is_known]))
    joined = pc.binary_join(tokens, pa.scalar(separator, pa.large_binary()))
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
