"""Score documents for toxicity with a recurrent network over word and subword embeddings.

Each word is represented by two embeddings: a word embedding and the mean of its character n-gram
embeddings, which also covers inflected and out-of-vocabulary forms. Only features that are significantly more
frequent in toxic texts, plus the most frequent words, get an embedding. This keeps the model small and
prevents it from overfitting a small labelled set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from roadpace import workspace
from roadpace.llm import recurrent
from roadpace.llm.arrays import counts_to_offsets, concat_ranges, iter_text_slices
from roadpace.llm.words import hash_words, split_words

_BUCKET_BITS = 22
_WORD_BUCKETS = 2**20
_NGRAM_BYTE_LENGTHS = (5, 6, 7, 8)
_EDGE_PUNCTUATION = ".,;:!?\"'()[]*#$%&|<>_-“”‘’"
_EMBEDDING_SIZE = 6
_SLICE_BYTES = 2 * 2**20

_MIN_LIFT = 3.0
_MIN_G_STATISTIC = 18.0
_MIN_FEATURES = 24
_CONTEXT_WORDS = 24


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Samples at most `texts_per_class` texts per label, none longer than `max_chars`."""

    texts_per_class: int = 1500
    max_chars: int = 12_000
    max_features: int = 4096
    steps: int = 150
    batch_per_class: int = 16
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the hash buckets that have an embedding, and the network weights including the embeddings."""

    features: np.ndarray
    weights: recurrent.Weights
    shape: recurrent.NetworkConfig


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    network_config: recurrent.NetworkConfig = recurrent.NetworkConfig(),
) -> ToxicityModel:
    """Train on a bounded, hash-based sample of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Null labels, null ids and texts without words are ignored. Texts are deduplicated, and an id with both labels
    is treated as toxic. If the sample lacks a class, the model predicts a constant score biased towards the other.
    """
    labels_df = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    labels_df = workspace.spool(
        labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    class_dfs = [
        labels_df.filter(col("toxic") == label).orderBy(xxhash64("doc_id"), "doc_id")
        for label in (0, 1)
    ]
    sampled_df = (
        class_dfs[0]
        .limit(config.texts_per_class)
        .union(class_dfs[1].limit(config.texts_per_class))
    )
    texts_df = documents.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_df), "doc_id"
    )
    texts_df = (
        texts_df.filter((length("text") <= config.max_chars) & col("text").rlike(r"\S"))
        .select("text", "toxic")
        .distinct()
    )
    sample = (
        texts_df.orderBy("text", "toxic").limit(2 * config.texts_per_class).toArrow()
    )
    prior_odds = (class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 1)
    return fit(
        pa.array(sample["text"].to_pylist(), pa.string()),
        sample["toxic"].to_numpy(),
        prior_odds,
        config,
        network_config,
    )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    prior_odds: float,
    config: TrainingConfig,
    network_config: recurrent.NetworkConfig,
) -> ToxicityModel:
    """Train with Adam on class-balanced batches, reweighted towards the corpus's `prior_odds` of a toxic text."""
    rng = np.random.default_rng(config.seed)
    weights = recurrent.init_weights(2 * _EMBEDDING_SIZE, network_config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        constant_weights = {
            "readout": 0 * weights["readout"],
            "bias": np.log([prior_odds]),
            "embeddings": np.zeros((1, _EMBEDDING_SIZE), np.float32),
        }
        return ToxicityModel(
            np.zeros(0, np.int64), weights | constant_weights, network_config
        )

    features, log_lifts = _select_features(texts, labels, config.max_features)
    weights["embeddings"] = (
        rng.normal(0, 0.05, (len(features) + 1, _EMBEDDING_SIZE))
        + np.append(0, log_lifts)[:, None] / 6
    ).astype(np.float32)
    weights["bias"][0] = np.log(prior_odds) / 2
    offsets, word_ids, vocab = _encode(texts, _build_feature_lookup(features))
    batch_labels = np.repeat([0, 1], config.batch_per_class)
    sample_weights = (
        np.where(batch_labels, np.sqrt(prior_odds), 1) / config.batch_per_class
    )

    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch = np.concatenate(
            [rng.choice(indices, config.batch_per_class) for indices in class_indices]
        )
        word_counts = np.diff(offsets)[batch]
        unique_ids, batch_word_ids = np.unique(
            np.append(0, word_ids[concat_ranges(offsets[batch], word_counts)]),
            return_inverse=True,
        )
        batch_vocab = vocab.of(unique_ids)
        inputs = batch_vocab.inputs(weights["embeddings"])
        gradients, input_gradients = recurrent.compute_loss_gradients(
            weights,
            inputs,
            counts_to_offsets(word_counts),
            batch_word_ids[1:],
            batch_labels,
            sample_weights,
            network_config,
        )
        gradients["embeddings"] = batch_vocab.embedding_gradients(
            input_gradients, len(features) + 1
        )
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - step / config.steps) + 0.05
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            update = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-4)
            )
            weights[name] -= (
                learning_rate * (0.3 if name == "embeddings" else 1) * update
            )
    return ToxicityModel(features, weights, network_config)


def predict_toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return the probability that each text is toxic, using all of its windows. Null or wordless texts score 0.

    Each score depends only on its own text, so duplicate rows get the same score up to rounding. No other column
    is read, regardless of its name, and empty input produces empty output.
    """
    broadcast_params = spark.sparkContext.broadcast((model.features, model.weights))
    network_config = model.shape

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            score_texts(ToxicityModel(*broadcast_params.value, network_config), texts)
        )

    return score(text.cast("string"))


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    feature_lookup = _build_feature_lookup(model.features)
    scores = np.zeros(len(texts))
    for start, chunk in iter_text_slices(texts, _SLICE_BYTES):
        offsets, word_ids, vocab = _encode(chunk, feature_lookup)
        logits = recurrent.compute_logits(
            model.weights,
            vocab.inputs(model.weights["embeddings"]),
            offsets,
            word_ids,
            model.shape,
        )
        scores[start : start + len(chunk)] = recurrent.sigmoid(logits)
    return scores


@dataclass(frozen=True)
class _Spelling:
    """The features of each word id: its word feature in `own`, and its n-gram features in `grams` at `offsets`.

    Feature 0 and word id 0 are reserved to mean "no feature".
    """

    own: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray

    def of(self, word_ids: np.ndarray) -> "_Spelling":
        counts = np.diff(self.offsets)[word_ids]
        return _Spelling(
            self.own[word_ids],
            counts_to_offsets(counts),
            self.grams[concat_ranges(self.offsets[word_ids], counts)],
        )

    def inputs(self, embeddings: np.ndarray) -> np.ndarray:
        word_ids, ngram_weights = self._owners()
        ngram_means = [
            np.bincount(word_ids, column[self.grams] * ngram_weights, len(self.own))
            for column in embeddings.T
        ]
        return np.vstack([embeddings[self.own].T * (self.own > 0), ngram_means]).astype(
            embeddings.dtype
        )

    def embedding_gradients(
        self, input_gradients: np.ndarray, n_features: int
    ) -> np.ndarray:
        word_ids, ngram_weights = self._owners()
        return np.column_stack(
            [
                np.bincount(self.own, word_gradient * (self.own > 0), n_features)
                + np.bincount(
                    self.grams, ngram_gradient[word_ids] * ngram_weights, n_features
                )
                for word_gradient, ngram_gradient in zip(*np.split(input_gradients, 2))
            ]
        )

    def _owners(self) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(self.offsets)
        word_ids = np.repeat(np.arange(len(counts)), counts)
        return word_ids, 1 / counts[word_ids]


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return per-text offsets, word indices and the distinct terms, which are lowercased, trimmed and space-padded."""
    offsets, words = split_words(texts)
    raw_words = words.dictionary_encode()
    normalised = pc.utf8_trim(
        pc.utf8_lower(raw_words.dictionary), _EDGE_PUNCTUATION
    ).cast(pa.string())
    terms = pc.binary_join_element_wise(" ", normalised, " ", "").dictionary_encode()
    return (
        offsets,
        terms.indices.to_numpy()[raw_words.indices.to_numpy()],
        terms.dictionary,
    )


def _hash_to_buckets(terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's word bucket, per-term row offsets, and a row of n-gram buckets per start byte (0 if none)."""
    lengths = pc.binary_length(terms).to_numpy().astype(np.int64)
    byte_offsets = counts_to_offsets(lengths)
    data = np.concatenate(
        [
            np.frombuffer(terms.buffers()[2] or b"", np.uint8)[: byte_offsets[-1]],
            np.zeros(8, np.uint8),
        ]
    )
    counts = np.maximum(lengths - _NGRAM_BYTE_LENGTHS[0] + 1, 0)
    ngram_starts = concat_ranges(byte_offsets[:-1], counts)
    remaining_bytes = np.repeat(byte_offsets[1:], counts) - ngram_starts
    byte_windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))[ngram_starts]
    ngram_buckets = np.empty((len(ngram_starts), len(_NGRAM_BYTE_LENGTHS)), np.int32)
    for column, n_bytes in enumerate(_NGRAM_BYTE_LENGTHS):
        hashed = (byte_windows & np.uint64(2 ** (8 * n_bytes) - 1)) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> (64 - _BUCKET_BITS)
        ngram_buckets[:, column] = (hashed + _WORD_BUCKETS) * (
            remaining_bytes >= n_bytes
        )
    return (
        (1 + hash_words(terms) % (_WORD_BUCKETS - 1)).astype(np.int64),
        counts_to_offsets(counts),
        ngram_buckets,
    )


def _build_feature_lookup(features: np.ndarray) -> np.ndarray:
    lookup = np.zeros(_WORD_BUCKETS + 2**_BUCKET_BITS, np.uint16)
    lookup[features] = np.arange(1, len(features) + 1)
    return lookup


def _encode(
    texts: pa.Array, feature_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray, _Spelling]:
    """Return per-text offsets, word ids and the features of each id. Words without any feature get id 0."""
    offsets, term_indices, terms = _dictionary_encode_words(texts)
    word_features, ngram_offsets, ngram_features = _hash_to_buckets(terms)
    word_features = feature_lookup[word_features]
    ngram_features = feature_lookup.take(ngram_features).ravel()
    known_indices = np.flatnonzero(ngram_features)
    counts = np.diff(
        np.searchsorted(known_indices, ngram_offsets * len(_NGRAM_BYTE_LENGTHS))
    )
    has_features = (word_features > 0) | (counts > 0)
    vocab = _Spelling(
        np.append(0, word_features[has_features]),
        counts_to_offsets(np.append(0, counts[has_features])),
        ngram_features[known_indices],
    )
    return offsets, (np.cumsum(has_features) * has_features)[term_indices], vocab


def _select_features(
    texts: pa.Array, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the buckets most associated with toxic texts by a G-test, plus the most frequent words.

    Returns the buckets and their log lifts (0 for the frequent words). Each word is counted once per text, so
    that a single repetitive text cannot skew the selection.
    """
    counts = np.zeros((2, _WORD_BUCKETS + 2**_BUCKET_BITS), np.float32)
    class_totals = np.zeros(2)
    for label in (0, 1):
        for _, chunk in iter_text_slices(
            texts.filter(labels == label), _SLICE_BYTES // 2
        ):
            offsets, term_indices, terms = _dictionary_encode_words(chunk)
            doc_term_pairs = np.unique(
                np.repeat(np.arange(len(chunk)), np.diff(offsets)) * len(terms)
                + term_indices
            )
            doc_freq = np.bincount(doc_term_pairs % len(terms)).astype(np.float32)
            word_buckets, ngram_offsets, ngram_buckets = _hash_to_buckets(terms)
            np.add.at(counts[label], word_buckets, doc_freq)
            np.add.at(
                counts[label],
                ngram_buckets.ravel(),
                np.repeat(doc_freq, np.diff(ngram_offsets) * len(_NGRAM_BYTE_LENGTHS)),
            )
            class_totals[label] += len(doc_term_pairs)

    candidates = 1 + np.flatnonzero(counts[1, 1:] >= 2)
    observed = counts[:, candidates].astype(np.float64)
    expected = observed.sum(0) * class_totals[:, None] / class_totals.sum()
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(0)
    lift = observed[1] / class_totals[1] / ((observed[0] + 0.5) / class_totals[0])
    ranked = np.argsort(-g_statistic, kind="stable")
    ranked = ranked[lift[ranked] >= _MIN_LIFT]
    ranked = ranked[
        : min(
            max_features,
            max(_MIN_FEATURES, np.sum(g_statistic[ranked] >= _MIN_G_STATISTIC)),
        )
    ]

    term_indices = candidates[candidates < _WORD_BUCKETS]
    context_words = np.setdiff1d(
        term_indices[
            np.argsort(-counts[:, term_indices].sum(0), kind="stable")[:_CONTEXT_WORDS]
        ],
        candidates[ranked],
    )
    return np.concatenate([candidates[ranked], context_words]), np.concatenate(
        [np.log(lift[ranked]), np.zeros(len(context_words))]
    )
