import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from roadpace.llm import recurrent, toxicity
from tests.llm.samples import make_df, prose, split_words

# Stems of made-up insults; each occurrence gets a random suffix.
TOXIC_STEMS = ("grobnak", "zilbuff", "wuxmorp")
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = split_words(prose(seed, n_words))
    for _ in range(2 + n_words // 50):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(TOXIC_STEMS) + "".join(rng.choices("aeiost", k=2)),
        )
    return " ".join(words)


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in make_df(spark, [(text,) for text in texts], "text string")
        .select(toxicity.predict_toxicity(spark, model, col("text")))
        .collect()
    ]


def test_classifies_unseen_texts_regardless_of_insult_position(spark):
    rows = [
        (i, (insulting if i % 5 == 0 else prose)(i, 20 + i % 130)) for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 1),
        (300, 1),
        (301, None),
        (None, 1),
        (999, 1),
    ]
    documents = make_df(
        spark,
        [*rows, rows[0], (300, None), (301, "x"), (None, "y")],
        "doc_id long, text string",
        ["toxic", "position"],
    )
    model = toxicity.train_toxicity_model(
        documents,
        make_df(spark, labels, LABELS_SCHEMA, ["text"]),
        toxicity.TrainingConfig(steps=80),
    )

    long_text = prose(7, 50_000)
    toxic = [
        *(insulting(seed, 100) for seed in range(1000, 1030)),
        f"{long_text} {insulting(1, 200)}",
    ]
    clean = [
        *(prose(seed, 100) for seed in range(2000, 2030)),
        long_text,
        "x" * 100_000,
        "|",
        "日本",
    ]
    scores = score_texts(spark, model, [*toxic, *clean, None, "", " \n"])
    assert [score >= 0.5 for score in scores[:-3]] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert scores[-3:] == [0, 0, 0]


def test_no_text_is_flagged_without_labels(spark):
    model = toxicity.train_toxicity_model(
        make_df(spark, [], "doc_id long, text string"),
        make_df(spark, [], LABELS_SCHEMA),
    )
    assert score_texts(spark, model, ["some words", None]) == pytest.approx([1 / 3, 0])


def test_windows_overlap_and_cover_every_word():
    counts, windows, mask = recurrent.build_windows(
        np.array([0, 2, 2, 10]),
        np.arange(1, 11),
        recurrent.NetworkConfig(window=4, stride=3),
    )
    assert counts.tolist() == [1, 0, 3]
    assert windows.T.tolist() == [
        [1, 2, 0, 0],
        [3, 4, 5, 6],
        [6, 7, 8, 9],
        [9, 10, 0, 0],
    ]
    assert np.array_equal(mask, windows > 0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    config = recurrent.NetworkConfig(window=5, stride=3, stretch=2, hidden=3)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in recurrent.init_weights(4, config, rng).items()
    }
    embeddings = rng.normal(size=(4, 7))
    offsets = np.array([0, 3, 20])
    word_ids = rng.integers(1, 7, 20)
    labels = np.array([1, 0])
    sample_weights = np.array([0.3, 0.7])

    def compute_loss() -> float:
        logits = recurrent.compute_logits(
            weights, embeddings, offsets, word_ids, config
        )
        return sample_weights @ (np.logaddexp(0, logits) - labels * logits)

    gradients, embedding_gradients = recurrent.compute_loss_gradients(
        weights, embeddings, offsets, word_ids, labels, sample_weights, config
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (embeddings[:, 1:], embedding_gradients[:, 1:]),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-6


def test_logits_match_unbatched_forward_pass():
    rng = np.random.default_rng(1)
    config = recurrent.NetworkConfig(window=5, stride=3, stretch=2, hidden=3)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in recurrent.init_weights(4, config, rng).items()
    }
    embeddings = rng.normal(size=(4, 7))
    texts = [rng.integers(1, 7, size).tolist() for size in (1, 5, 6, 19)]

    def run_gru(window: list[int], direction: int) -> np.ndarray:
        state, outputs = np.zeros(3), []
        for word_id in window:
            input_proj = (
                weights["input"] @ embeddings[:, [word_id]] + weights["gate_bias"]
            )[direction].reshape(3, 3)
            state_proj = (weights["state"][direction] @ state).reshape(3, 3)
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            outputs.append(weights["readout"][direction] @ state)
        return np.array(outputs)

    def reference_logit(text: list[int]) -> float:
        window_outputs = []
        for start in range(0, max(len(text) - 2, 1), 3):
            padded = [*text[start : start + 5], 0, 0, 0, 0][:5]
            window_outputs.append(
                (run_gru(padded, 0) + run_gru(padded[::-1], 1)[::-1])[
                    : len(text) - start
                ]
            )
        segments = [
            np.concatenate(window_outputs[i : i + 2])
            for i in range(max(len(window_outputs) - 1, 1))
        ]
        pooled = [
            np.average(4 * segment[:, 1], weights=np.exp(0.3 * segment[:, 0]))
            for segment in segments
        ]
        return max(pooled) + weights["bias"][0]

    logits = recurrent.compute_logits(
        weights,
        embeddings,
        np.cumsum([0, *map(len, texts)]),
        np.concatenate(texts),
        config,
    )
    assert logits.tolist() == pytest.approx([reference_logit(text) for text in texts])
