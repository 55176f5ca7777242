import itertools
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadpace.llm import bpe, bpe_lockstep
from roadpace.llm.tokens import DEFAULT_TOKENIZER, read_tokenizer
from tests.llm.samples import make_df, prose

TEXTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_FRAGMENTS = [
    *"aZéÀßİΣς'’.,<|>1٣中😀 \t\n\r\x1c\x85\xa0̸́᠎\0",
    "  ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "</w>",
]
EDGE_CASE_FRAGMENTS += [*"×÷ÿ\u1680\u2003\u2028\u3000あ\x7f"]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def path(request) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


def reference_bpe_merge(
    word: str, merges: list[tuple[str, str]], suffix: str
) -> list[str]:
    """Tokenize a word with standard BPE, repeatedly applying the highest-priority merge at its leftmost position."""
    tokens = [*word[:-1], word[-1] + suffix]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(itertools.pairwise(tokens))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("suffix", ["", "</w>"])
def test_backtracking_matches_reference_bpe_on_random_vocabularies(suffix):
    """Use random merge rules to cover overlapping merges, ties and unreachable tokens."""
    for seed in range(30):
        rng, merges = random.Random(seed), []
        vocab = list(dict.fromkeys(["a", "b", f"a{suffix}", f"b{suffix}"]))
        while len(merges) < 25:
            left = rng.choice([token for token in vocab if "<" not in token])
            right = rng.choice(vocab)
            if (
                left + right not in vocab
                and len(left + right.removesuffix(suffix)) <= 5
            ):
                merges.append((left, right))
                vocab.append(left + right)
        rng.shuffle(vocab)
        model = {
            "type": "BPE",
            "vocab": dict(zip(vocab, itertools.count())),
            "merges": merges,
        }
        tables = bpe.build_merge_tables(model | {"end_of_word_suffix": suffix})
        words = [
            "".join(letters)
            for n in range(1, 9)
            for letters in itertools.product("ab", repeat=n)
        ]
        expected = [
            [*map(vocab.index, reference_bpe_merge(word, merges, suffix))]
            for word in words
        ]
        assert list(map(bpe.make_word_encoder(tables), words)) == expected
        lockstep_encoder = bpe_lockstep.LockstepEncoder(tables.arrays, tables.word_end)
        assert (
            lockstep_encoder.encode(
                pa.array([[*map(ord, word)] for word in words])
            ).to_pylist()
            == expected
        )


def test_compatibility_table_handles_slot_collisions(path, monkeypatch):
    monkeypatch.setattr(bpe_lockstep, "_PAIR_SLOTS", 16)
    definition = json.loads(read_tokenizer(path))
    rng = random.Random(0)
    encode_column = bpe.make_column_encoder(
        bpe.build_merge_tables(definition["model"]),
        bpe.extract_pretokenizer(definition),
    )
    words = [
        "".join(rng.choices("eetanrsoiÉéßH", k=rng.randint(1, 40)))
        for _ in range(3_000)
    ]
    text = "".join(
        rng.choice([" ", " ", "\n", "\n\n", " \n", ".\n", "\n "]) + word
        for word in words
    )
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert [encode_column(pa.array([text])).to_pylist() for _ in range(2)] == [
        [expected]
    ] * 2


def test_rejects_out_of_vocabulary_symbol():
    tables = bpe.build_merge_tables({"type": "BPE", "vocab": {"a": 0}, "merges": []})
    with pytest.raises(ValueError, match="every symbol"):
        bpe_lockstep.LockstepEncoder(tables.arrays, 0).encode(pa.array([[*b"ab"]]))


def test_encode_and_decode_match_reference_tokenizer(path):
    definition = json.loads(read_tokenizer(path))
    reference_tokenizer = Tokenizer.from_file(path)
    encode_column = bpe.make_column_encoder(
        bpe.build_merge_tables(definition["model"]),
        bpe.extract_pretokenizer(definition),
    )
    offset_table = bpe.build_offset_table(definition)

    @settings(deadline=None, max_examples=500, database=None)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
        | st.text(),
        st.lists(st.integers(0, 300) | st.integers(0, 51_000)),
    )
    def assert_matches_reference(text, ids):
        texts = [text, "", text[::-1]]
        expected = [
            reference_tokenizer.encode(sample, add_special_tokens=False).ids
            for sample in texts
        ]
        assert (
            encode_column(pa.array(["passed over", *texts]).slice(1)).to_pylist()
            == expected
        )
        decoded = bpe.decode_token_ids(
            pa.array([ids], pa.list_(pa.int32())), *offset_table
        )
        assert decoded.to_pylist() == [
            reference_tokenizer.decode(ids, skip_special_tokens=False)
        ]

    assert_matches_reference()


def test_chunks_do_not_split_after_whitespace_or_inside_added_tokens():
    whitespace_chars = [char for char in map(chr, range(0x3100)) if char.isspace()]
    assert bpe.split_into_chunks(
        pa.array([f"{char} a" for char in whitespace_chars]), []
    )[0].tolist() == [*range(len(whitespace_chars) + 1)]

    definition = json.loads(read_tokenizer())
    definition["added_tokens"].append(
        definition["added_tokens"][0] | {"content": "<a.b>", "id": 49_408}
    )
    reference_tokenizer = Tokenizer.from_str(json.dumps(definition))
    text = "so, one.<a.b> two"
    encode_column = bpe.make_column_encoder(
        bpe.build_merge_tables(definition["model"]),
        bpe.extract_pretokenizer(definition),
    )
    assert encode_column(pa.array([text])).to_pylist() == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert encode_column(pa.array([""])).to_pylist() == [[]]


def test_long_word_encoding_visits_each_position_and_match_at_most_once():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, token):
            self.reads += 1
            return super().__getitem__(token)

    tables = bpe.build_merge_tables(json.loads(read_tokenizer())["model"])
    for word in (
        "a" * 50_001,
        "ha" * 25_000,
        "".join(filter(str.isalpha, prose(0, 9_000).lower())),
    ):
        lengths = ReadCountingList(tables.lengths)
        shorter = ReadCountingList(tables.shorter)
        bpe.make_word_encoder(tables._replace(lengths=lengths, shorter=shorter))(word)
        assert 0 < lengths.reads <= 2 * len(word)
        assert shorter.reads <= len(list(tables.automaton.iter(word)))


def test_encodes_and_decodes_edge_case_rows_without_truncation(spark, path):
    rows = [(i, prose(i, 3 * i, lang)) for i, lang in enumerate(["en", "de", "ru"] * 5)]
    rows += [
        rows[4],
        (20, None),
        (21, " \n"),
        (None, "A<|endoftext|>b"),
        (22, prose(0, 150_000)),
        (23, "z" * 100_000),
    ]
    documents_df = make_df(spark, rows, TEXTS_SCHEMA, ["ids", "n_tokens"])
    actual = bpe.decode(bpe.encode(documents_df, path), path).collect()

    reference_tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert actual == [
        (doc_id, ids, reference_tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    if reference_tokenizer.decoder:
        assert [row.text for row in actual] == [text or "" for _, text in rows]


def test_decode_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    ids_df = make_df(
        spark, [(None,), ([],), ([None, 0, -1, 10**6, 1],)], "ids array<long>", ["text"]
    )
    assert [row.text for row in bpe.decode(ids_df).collect()] == ["", "", '! "']
    assert bpe.decode(bpe.encode(make_df(spark, [], TEXTS_SCHEMA))).collect() == []


def test_rejects_unsupported_tokenizer_configs():
    definition = json.loads(read_tokenizer())
    no_regex_pretokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    }
    with pytest.raises(ValueError, match="white space"):
        bpe.extract_pretokenizer(definition | {"pre_tokenizer": no_regex_pretokenizer})
    with pytest.raises(ValueError, match="as it stands"):
        bpe.extract_pretokenizer(
            definition
            | {"added_tokens": [definition["added_tokens"][0] | {"lstrip": True}]}
        )
    with pytest.raises(ValueError, match="earlier tokens"):
        bpe.build_merge_tables(
            definition["model"] | {"merges": definition["model"]["merges"][::-1]}
        )
    with pytest.raises(ValueError, match="plain BPE"):
        bpe.build_merge_tables(definition["model"] | {"dropout": 0.1})
