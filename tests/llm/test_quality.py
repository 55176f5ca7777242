import math
import re
import statistics
from collections import Counter

import pytest

from roadpace.llm import quality
from roadpace.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.samples import DOCUMENTS_SCHEMA, make_df, prose, split_words

CLEAN_DOCS = [
    (i, prose(i, 20 + 9 * i, lang), lang, "s")
    for i, lang in enumerate(["en", "de", "ru"] * 14)
]

# Synthetic low-quality texts.
JUNK_TEXTS = [
    " | ".join(split_words(prose(1, 300))),
    " ".join(word + "###" for word in split_words(prose(2, 200))),
    prose(3, 200).upper(),
    " ".join(word for word in split_words(prose(4, 900)) if len(word) > 4),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n \n",
    "a\nb\n a\na\n\n\n\t\n\t\nb",
    "😀 é <#> \x1c\vx",
    "x " * 8,
    "x " * 9,
    prose(5, 40) * 3,
    prose(6, 60_000) + " " + prose(6, 11),
]


def reference_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


@pytest.fixture(scope="module")
def documents(spark):
    junk = [(100 + i, text, "en", "s") for i, text in enumerate(JUNK_TEXTS)]
    edge_cases = [(200 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return make_df(
        spark,
        [*CLEAN_DOCS, CLEAN_DOCS[0], *junk, *edge_cases],
        DOCUMENTS_SCHEMA,
        ["kept", "word", "n_words", "row", "reference"],
    )


@pytest.fixture(scope="module")
def references(documents):
    return quality.learn_references(documents, common_words=6)


@pytest.fixture(scope="module")
def verdicts(documents, references):
    return {
        row.doc_id: row
        for row in quality.assess_quality(documents, references).collect()
    }


@pytest.fixture(scope="module")
def by_language(references):
    return {row.lang: row.reference for row in references.languages.table.collect()}


def char_class_shares(text: str) -> list[float]:
    def classify_char(char: str) -> int:
        matches = (
            char.islower() or char.isspace(),
            char.isupper(),
            char.isdigit(),
            char in "#*$%&|<>",
            char in ".,",
        )
        return (*matches, True).index(True)

    class_counts = Counter(map(classify_char, text))
    return [class_counts[class_id] / len(text) for class_id in range(6)]


def jensen_shannon(observed: list[float], reference: list[float]) -> float:
    return math.sqrt(
        sum(
            x * math.log2(2 * x / (p + q)) / 2
            for p, q in zip(observed, reference)
            for x in (p, q)
            if x
        )
    )


def test_references_contain_common_words_per_language(by_language):
    assert by_language.keys() == {"en", "de", "ru"}
    assert {word for (word,) in by_language["de"].ranked} == {
        "der",
        "die",
        "und",
        "das",
        "von",
        "mit",
    }


def test_reference_shrinks_language_medians_toward_pooled_reference(
    references, by_language
):
    shares = [
        char_class_shares(text) for _, text, lang, _ in CLEAN_DOCS if lang == "de"
    ]
    medians = [statistics.median_low(column) for column in zip(*shares)]
    pooled = references.pooled["classes"]
    weight = 14 / (14 + 100)
    assert by_language["de"].classes == pytest.approx(
        [weight * p + (1 - weight) * q for p, q in zip(medians, pooled)], abs=2e-4
    )


def test_counts_match_brute_force(documents, verdicts):
    assert {doc_id: tuple(row)[1:7] for doc_id, row in verdicts.items()} == {
        row.doc_id: reference_base_counts(row.text) for row in documents.collect()
    }


def test_distances_match_jensen_shannon_to_language_reference(by_language, verdicts):
    reference = by_language["en"]
    for doc_id, text in [(30, CLEAN_DOCS[30][1]), *enumerate(JUNK_TEXTS, 100)]:
        word_shares = [
            split_words(text).count(word) / len(split_words(text))
            for (word,) in reference.ranked
        ]
        reference_shares = [*reference.shares, 1 - sum(reference.shares)]
        assert verdicts[doc_id].word_distance == pytest.approx(
            jensen_shannon([*word_shares, 1 - sum(word_shares)], reference_shares)
        )
        assert verdicts[doc_id].class_distance == pytest.approx(
            jensen_shannon(char_class_shares(text), reference.classes)
        )
    assert verdicts[0].word_distance is None


def test_filter_drops_junk_and_keeps_clean_texts(documents, references, verdicts):
    assert [
        (verdicts[100 + i].base_failed, verdicts[100 + i].kept)
        for i in range(len(JUNK_TEXTS))
    ] == [(False, False)] * len(JUNK_TEXTS)
    passing_df = quality.filter_passing_documents(documents, references)
    assert passing_df.columns == documents.columns
    assert sorted(row.doc_id for row in passing_df.collect()) == [
        0,
        *range(len(CLEAN_DOCS)),
        208,
    ]


@pytest.mark.parametrize(
    ("separator", "sizes"), [(" ", (50, 60, 75, 90)), (" | ", (18, 24, 30, 45))]
)
def test_rejects_short_junk(spark, references, separator, sizes):
    reference = {
        "classes": [0.9605, 0.0143, 0.0003, 0.0003, 0.0243, 0.0003],
        "ranked": [["the"], ["of"], ["and"], ["to"], ["in"], ["is"]],
        "shares": [0.035] * 6,
    }
    # Synthetic junk: word lists that contain no common words.
    rare_words = [word for word in split_words(prose(7, 400)) if len(word) > 5]
    junk_df = make_df(
        spark,
        [(size, separator.join(rare_words[:size]), None, "s") for size in sizes],
        DOCUMENTS_SCHEMA,
    )
    results = quality.assess_quality(
        junk_df, quality.ReferenceHistograms(references.languages, reference)
    ).collect()
    assert [(row.base_failed, row.kept) for row in results] == [(False, False)] * len(
        sizes
    )


@pytest.mark.parametrize(
    "limit", [2**28, 0], ids=["references broadcast", "references shuffled"]
)
def test_drops_junk_under_any_label_without_contaminating_references(
    own_session, limit
):
    own_session.conf.set(BROADCAST_LIMIT_SETTING, limit)
    labels = ["en", "EN", "", None, *["und"] * 10]
    junk = [
        (1000 + i, text, lang, "s")
        for i, text in enumerate(JUNK_TEXTS)
        for lang in labels
    ]
    clean = [(i, prose(i, 120), "en", "s") for i in range(100)]
    clean += [
        (100 + i, prose(i, 150, ("de", "ru")[i % 2]), f"dialect-{i}", "s")
        for i in range(105)
    ]
    documents = make_df(own_session, clean + junk, DOCUMENTS_SCHEMA)
    references = quality.learn_references(documents, common_words=6)
    assert references.languages.size.rows == 4 + 105
    assert sorted(
        row.doc_id
        for row in quality.filter_passing_documents(documents, references).collect()
    ) == list(range(205))


def test_only_texts_without_known_label_may_match_any_language(spark, references):
    text = prose(1, 300, "ru")
    rows = [
        (0, text, "ru", "s"),
        (1, text, None, "s"),
        (2, text, "new", "s"),
        (3, text, "en", "s"),
    ]
    documents = make_df(
        spark, [*rows, (4, JUNK_TEXTS[3], "new", "s")], DOCUMENTS_SCHEMA
    )
    assert [
        row.doc_id
        for row in quality.filter_passing_documents(documents, references).collect()
    ] == [0, 1, 2]
    assert [
        row.doc_id
        for row in quality.filter_passing_documents(
            documents.drop("lang"), references
        ).collect()
    ] == [0, 1, 2, 3]


def test_only_base_rules_apply_without_references(spark, documents):
    empty_references = quality.learn_references(make_df(spark, [], DOCUMENTS_SCHEMA))
    results = quality.assess_quality(
        documents.where("doc_id < 208"), empty_references
    ).collect()
    assert all(row.kept != row.base_failed for row in results)


def test_assessment_plan_has_no_python_udf_or_shuffle(documents, references):
    plan = (
        quality.assess_quality(documents, references)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|(?<!Broadcast)Exchange", plan)
