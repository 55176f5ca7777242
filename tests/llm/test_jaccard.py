import itertools
import random
import string
from collections import Counter
from unittest.mock import patch

import pytest

from roadpace.llm import jaccard, links, set_tiles
from roadpace.llm.set_tiles import TilingConfig
from tests.llm.samples import (
    apply_random_edits,
    make_df,
    prose,
    smallest_linked,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TWENTY_SHINGLE_TEXT = " ".join(f"w{n}" for n in range(22))


def make_corpus() -> list[tuple[int, str | None]]:
    base_text = prose(1, 400)
    shared_passage = prose(2, 70)
    long_text = prose(3, 30_000)
    revision_chain = list(
        itertools.accumulate(
            range(8),
            lambda text, seed: apply_random_edits(text, seed, 3),
            initial=prose(4, 250),
        )
    )
    texts = [
        *(apply_random_edits(base_text, seed, seed % 9) for seed in range(70)),
        *(f"{shared_passage} {prose(seed, seed % 12)}" for seed in range(50)),
        *(prose(seed, seed) for seed in range(10, 50)),
        *(
            apply_random_edits(prose(seed // 3, 60 + seed // 3), seed, seed % 3)
            for seed in range(300, 360)
        ),
        *revision_chain,
        *[base_text] * 5,
        long_text,
        apply_random_edits(long_text, 0, 40),
        long_text[: len(long_text) // 2] + prose(5, 15_000),
        *(
            TWENTY_SHINGLE_TEXT,
            TWENTY_SHINGLE_TEXT.rsplit(" ", 2)[0],
            TWENTY_SHINGLE_TEXT.rsplit(" ", 3)[0],
        ),
        *(
            None,
            "",
            " \t\n",
            None,
            "One",
            "oNE",
            "one two",
            "one\vTWO ",
            "É",
            "é",
            "a b c",
            "a b c",
            "a a a a a a",
            "a a a",
        ),
    ]
    random.Random(0).shuffle(texts)
    return [(3 * i - 40, text) for i, text in enumerate(texts)]


def brute_force_jaccard(
    rows: list[tuple[int, str | None]], shingle_size: int, threshold_percent: int
) -> dict[int, tuple[int, int, int]]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(text and text.translate(ASCII_LOWERCASE_TABLE))
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_by_id = smallest_linked(shingle_sets, pairs)
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_by_id[doc_id],
            sum(doc_id in pair for pair in pairs),
        )
        for doc_id in shingle_sets
    }


@pytest.mark.parametrize(
    "join",
    [
        jaccard.JaccardJoin(
            3, 90, counters=2**16, tiling=TilingConfig(sets=16, shingles=20_000)
        ),
        jaccard.JaccardJoin(5, 80, counters=64, long_list=6, boundary=0),
        jaccard.JaccardJoin(
            3, 60, counters=2**16, boundary=70, tiling=TilingConfig(sets=40)
        ),
    ],
    ids=["boundary by cost", "lists only with a useless order", "both ways"],
)
def test_links_match_brute_force(spark, join):
    rows = make_corpus()
    documents_df = make_df(
        spark,
        [*rows, *rows[:9], (None, rows[0][1])],
        "doc_id long, text string",
        ["node", "size", "n_links"],
    )
    actual = jaccard.link_documents(documents_df, join).collect()
    assert len(actual) == len(rows)
    assert {
        row.doc_id: (row.n_shingles, row.component_id, row.n_links) for row in actual
    } == brute_force_jaccard(rows, join.width, join.percent)


def test_long_revision_chain_replicates_each_set_to_few_tiles(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(120)]
    revisions = []
    for revision in range(20_000):
        words[rng.randrange(len(words))] = f"r{revision}"
        revisions.append(tuple(words))
    doc_ids = rng.sample(range(len(revisions)), len(revisions))
    documents_df = make_df(
        spark, zip(doc_ids, map(" ".join, revisions)), "doc_id long, text string"
    ).repartition(8)
    with patch.object(set_tiles, "_compare", wraps=set_tiles._compare) as compare_spy:
        actual = jaccard.link_documents(
            documents_df, jaccard.JaccardJoin(3, 90)
        ).collect()
    assert compare_spy.call_args.args[0].count() < 6 * len(revisions)

    # Replaced words never reappear, so the scan can stop at the first later revision below the similarity threshold.
    shingle_sets = [set(zip(words, words[1:], words[2:])) for words in revisions]
    n_links = Counter()
    for i, shingles in enumerate(shingle_sets):
        for j in range(i + 1, len(shingle_sets)):
            if 10 * len(shingles & shingle_sets[j]) < 9 * len(
                shingles | shingle_sets[j]
            ):
                break
            n_links.update((doc_ids[i], doc_ids[j]))
    assert {row.doc_id: (row.component_id, row.n_links) for row in actual} == {
        doc_id: (0, n_links[doc_id]) for doc_id in doc_ids
    }


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 1, 1)),
        (8, prose(2, 200)),
        (8, "shorter"),
        (9, None),
        (10, None),
        (None, text),
    ]
    documents_df = make_df(spark, rows, "doc_id long, text string", ["surplus", "row"])
    deduplicated_df = jaccard.drop_near_duplicates(
        documents_df, jaccard.JaccardJoin(counters=1024)
    )
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(
        (row.doc_id or 0, row.surplus) for row in deduplicated_df.collect()
    ) == [(doc_id, "extra") for doc_id in (0, 5, 8, 9, 10)]


def test_size_threshold_is_chosen_by_estimated_cost(spark):
    def make_node(size: int, n_tokens: int, posting_list_length: int) -> tuple:
        return (
            size,
            size,
            [
                {"token": token, "length": posting_list_length}
                for token in range(n_tokens)
            ],
        )

    few_tokens_with_many_pairs = make_node(30, 4, 20)
    large_cluster_member = make_node(150, 20, 5000)
    many_tokens_with_few_pairs = make_node(900, 90, 2)
    schema = "node long, size int, tokens array<struct<token: long, length: long>>"
    shared_tokens_df = make_df(
        spark,
        [few_tokens_with_many_pairs, large_cluster_member, many_tokens_with_few_pairs],
        schema,
    )
    assert (
        30 / 0.8
        <= jaccard.choose_size_threshold(shared_tokens_df, jaccard.JaccardJoin())
        < 150
    )


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((500, n) for n in range(100, 130)),
        (700, 700),
    ]
    actual = links.connected_components(
        make_df(spark, edges, "a long, b long"), links_per_task=40
    ).collect()
    assert dict(actual) == smallest_linked(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )


def test_rejects_threshold_reachable_with_one_shared_shingle():
    with pytest.raises(ValueError, match="percent"):
        jaccard.JaccardJoin(percent=50)
