import itertools
import math
import pickle
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from roadpace.llm import language
from tests.llm.samples import DOCUMENTS_SCHEMA, make_df, prose

LANGUAGES = ("en", "de", "ru")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, prose(i, 120, lang), lang, "s")
        for i, lang in enumerate(["en", *LANGUAGES] * 15)
    ]
    edge_cases = [
        (90, None, "en", None),
        (91, prose(0, 50, "de"), None, None),
        (92, "123", "digits", None),
        rows[0],
    ]
    return language.train(
        make_df(spark, rows + edge_cases, DOCUMENTS_SCHEMA, ["place", "chars"]),
        chars_per_language=10_000,
    )


def detect_languages(spark, model, texts):
    prediction_col = language.identify_language(spark, model, col("text")).alias(
        "found"
    )
    return [
        row.found
        for row in make_df(spark, [(text,) for text in texts], "text string")
        .select(prediction_col)
        .collect()
    ]


def test_identifies_language_of_unseen_texts(spark, model):
    cases = [
        (prose(1000 + i, 6 + i, lang), lang) for i, lang in enumerate(LANGUAGES * 20)
    ]
    predictions = detect_languages(spark, model, [text for text, _ in cases])
    assert set(model.languages) == set(LANGUAGES)
    assert [result.lang_pred for result in predictions] == [lang for _, lang in cases]
    assert all(0.9 < result.score <= 1 for result in predictions)


def test_handles_mixed_language_and_edge_case_texts(spark, model):
    english = prose(1, 40)
    german = prose(2, 100, "de")
    russian = prose(3, 1, "ru")
    texts = [
        f"😀 {english} {german} {russian}",
        f"{english} schungkeit {english}",
        f"{english} {prose(4, 40_000, 'de')}",
        "日本語",
        None,
        "",
        "1 + ́",
    ]
    mixed, loanword, long, unseen_script, *no_letters = detect_languages(
        spark, model, texts
    )
    assert [(texts[0][span.start : span.end], span.lang) for span in mixed.spans] == [
        (english, "en"),
        (german, "de"),
        (russian, "ru"),
    ]
    assert mixed.lang_pred == "de" and 0.6 < mixed.score < 0.9
    assert [span.lang for span in loanword.spans] == ["en"]
    assert long.lang_pred == "de"
    assert (unseen_script.lang_pred, unseen_script.score) == (model.languages[0], 0)
    assert [tuple(result) for result in no_letters] == [("und", 0, [])] * 3


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    rows = [
        (1, prose(1, 30)),
        (1, prose(1, 30)),
        (2, prose(2, 30, "de")),
        (3, None),
        (4, "42"),
        (5, "日本語"),
    ]
    documents = make_df(spark, rows, "doc_id long, text string", ["score", "lang_pred"])
    identified_rows = language.filter_identified(documents, model).collect()
    assert [(row.doc_id, row.score) for row in identified_rows] == [
        (1, "extra"),
        (1, "extra"),
        (2, "extra"),
    ]


def test_identifies_rarest_of_many_languages(spark):
    rows = [(i, prose(i, 60), f"dialect-{i}", "s") for i in range(205)] + [
        (205, prose(0, 20, "ru"), "ru", "s")
    ]
    model = language.train(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert len(model.languages) == 206 and model.languages[-1] == "ru"
    assert detect_languages(spark, model, [prose(1, 30, "ru")])[0].lang_pred == "ru"


def test_empty_training_set_predicts_undetermined(spark):
    model = language.train(make_df(spark, [], DOCUMENTS_SCHEMA))
    assert [
        tuple(result) for result in detect_languages(spark, model, ["word", None])
    ] == [("und", 0, [])] * 2


def test_viterbi_finds_optimal_path():
    scores = np.random.default_rng(0).normal(0, 2, (3, 24)).astype(np.float32)
    offsets = np.array([0, 5, 5, 12, 13, 18, 24])
    path = language.viterbi(scores, offsets, 1.5)
    for start, end in itertools.pairwise(offsets):
        paths = itertools.product(range(3), repeat=end - start)
        best_path = max(
            paths,
            key=lambda states: scores[list(states), np.arange(start, end)].sum()
            - 1.5 * np.count_nonzero(np.diff(states)),
        )
        assert tuple(path[start:end]) == best_path


def test_spans_match_brute_force_search(spark):
    """Compare spans with a reference that scores unhashed n-grams and tries every labelling of a text's words."""

    def extract_ngrams(word: str) -> list[str]:
        padded = f"  {word.lower()} "
        return [
            padded[i - lookback : i + 2]
            for i in range(2, len(word) + 2)
            for lookback in range(3)
        ]

    corpus = {lang: prose(0, 600, lang) for lang in ("de", "en")}
    ngram_counts = [
        Counter(
            ngram for word in re.findall(r"\w+", text) for ngram in extract_ngrams(word)
        )
        for text in corpus.values()
    ]

    def score_word(word: str) -> np.ndarray:
        scores = [
            sum(
                math.log(counts[ngram] / counts.total() + 0.1 / 2**16)
                for ngram in extract_ngrams(word)
            )
            / 3
            for counts in ngram_counts
        ]
        return np.maximum(np.array(scores) - max(scores), -6)

    def find_best_labels(text: str) -> list[str]:
        scores = np.array([score_word(word) for word in re.findall(r"\w+", text)])
        paths = np.array(list(itertools.product(range(2), repeat=len(scores))))
        path_scores = scores[np.arange(len(scores)), paths].sum(
            1
        ) - 15 * np.count_nonzero(np.diff(paths), axis=1)
        return [list(corpus)[i] for i in paths[path_scores.argmax()]]

    span_lengths = itertools.product((1, 3, 5), (2, 6), (0, 3))
    texts = [
        f"{prose(a, a)} {prose(b, b, 'de')} {prose(9, c)}" for a, b, c in span_lengths
    ]
    model = language.train(make_df(spark, corpus.items(), "lang string, text string"))
    for text, prediction in zip(texts, detect_languages(spark, model, texts)):
        assert [
            span.lang
            for span in prediction.spans
            for _ in text[span.start : span.end].split()
        ] == find_best_labels(text)


def test_model_stores_only_observed_ngrams_for_rare_labels(spark):
    model = language.train(
        make_df(
            spark,
            [(i, "a few words", f"typo-{i}", "s") for i in range(2000)],
            DOCUMENTS_SCHEMA,
        )
    )
    assert (
        len(pickle.dumps(model.log_probabilities))
        < 400 * len(model.languages)
        == 400 * 2000
    )
