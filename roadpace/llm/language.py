"""Identify the language of each span of a text.

A word is defined as a run of letters in one script. The script limits the candidates to the languages that
use it, and naive Bayes over character n-grams scores those candidates. Viterbi decoding then assigns a language
to every word, with a penalty for each language switch so that an isolated loanword does not start a new span.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from roadpace import workspace
from roadpace.llm.arrays import counts_to_offsets, iter_text_slices
from roadpace.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable, Size

UNDETERMINED = "und"

# Unicode ranges by script. All other letters share one fallback script. Japanese mixes kana with Han.
_SCRIPTS = {
    "latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x0400, 0x052F),),
    "armenian": ((0x0530, 0x058F),),
    "hebrew": ((0x0590, 0x05FF),),
    "arabic": ((0x0600, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x0900, 0x097F),),
    "bengali": ((0x0980, 0x09FF),),
    "tamil": ((0x0B80, 0x0BFF),),
    "thai": ((0x0E00, 0x0E7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_N_SCRIPTS = len(_SCRIPTS) + 2
_MIN_SCRIPT_SHARE = 0.01

_BUCKET_BITS = 16
_NGRAM_CHARS = 4
_SMOOTHING = 0.1 / 2**_BUCKET_BITS
_CELL_BYTES = 12
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4
_SLICE_BYTES = 2**20
_SCORES_PER_DECODE_BATCH = 2**23

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"

# For each language, the n-gram hash buckets observed in training and their log-probabilities.
NGramCounts = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of frequency, with a script mask (`writes`) and n-gram log-probabilities."""

    languages: tuple[str, ...]
    writes: np.ndarray
    log_probabilities: NGramCounts


class _TokenizedWords(NamedTuple):
    """The words in a batch of texts. `starts` indexes the `grams` arrays, which hold one hash bucket per character."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    text_starts: np.ndarray
    grams: list[np.ndarray]
    in_word: np.ndarray


def train(labelled_df: DataFrame, chars_per_language: int = 5_000_000) -> LanguageModel:
    """Train a language identification model on the rows with non-null `text` and `lang`.

    Languages with more than `chars_per_language` characters are downsampled to about that size by keeping the
    texts with the smallest hashes. Every language is included, however rare, and only its observed n-grams are
    stored. Raises ValueError if the model exceeds the broadcast limit. If no labelled text contains letters (e.g.
    empty input), the model has no languages and labels every text as undetermined. Other columns are ignored.
    """
    spark = labelled_df.sparkSession
    rows = labelled_df.select(col("lang").cast("string"), col("text").cast("string"))
    rows = rows.filter((col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    sample_key = pmod(xxhash64("text"), lit(2**30)) / 2**30
    total_chars = F.sum(length("text"))
    sample_rate = greatest(chars_per_language / total_chars, F.min(sample_key)).alias(
        "rate"
    )
    lang_stats = LookupTable.of(
        rows.groupBy("lang").agg(total_chars.alias("chars"), sample_rate),
        ["lang"],
        "chars",
        workspace.spool,
    )
    feature_counts = workspace.spool(
        _count_features(
            lang_stats.join(rows, ["rate"]).filter(sample_key <= col("rate"))
        )
    )
    if not Size(
        bytes=lang_stats.size.bytes + _CELL_BYTES * feature_counts.count()
    ).fits_one_task(spark):
        raise ValueError(
            f"a model of {lang_stats.size.rows} languages exceeds {BROADCAST_LIMIT_SETTING}"
        )

    features_by_lang = feature_counts.groupBy("lang").agg(
        collect_list(struct("cell", "count")).alias("cells")
    )
    model_table = (
        features_by_lang.join(lang_stats.table, "lang")
        .toArrow()
        .sort_by([("chars", "descending"), ("lang", "ascending")])
    )
    script_mask = np.zeros((len(model_table), _N_SCRIPTS), bool)
    log_probabilities = []
    for lang_idx, features in enumerate(model_table["cells"]):
        feature_ids, counts = (
            column.to_numpy() for column in features.values.flatten()
        )
        is_script = feature_ids < _N_SCRIPTS
        letter_counts = counts[is_script]
        ngram_counts = counts[~is_script]
        script_mask[lang_idx, feature_ids[is_script]] = (
            letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum()
        )
        buckets = (feature_ids[~is_script] - _N_SCRIPTS).astype(np.uint16)
        log_probabilities.append(
            (
                buckets,
                np.log(ngram_counts / ngram_counts.sum() + _SMOOTHING).astype(
                    np.float32
                ),
            )
        )
    return LanguageModel(
        tuple(model_table["lang"].to_pylist()), script_mask, log_probabilities
    )


def _count_features(sample_df: DataFrame) -> DataFrame:
    """Count features per `lang`. `cell` is the feature id: letters per script first, then n-grams per hash bucket."""
    char_tables = sample_df.sparkSession.sparkContext.broadcast(_build_char_tables())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
            )
            for lang, texts in zip(grouped["lang"], grouped["text_list"]):
                for _, text_slice in iter_text_slices(texts.values, _SLICE_BYTES):
                    words = _tokenize_words(text_slice, *char_tables.value)
                    ngram_ids = [
                        _N_SCRIPTS + buckets[words.in_word] for buckets in words.grams
                    ]
                    histogram = np.unique_counts(
                        np.concatenate(
                            [np.repeat(words.scripts, words.lengths), *ngram_ids]
                        )
                    )
                    columns = [
                        pa.repeat(lang, len(histogram.values)),
                        histogram.values.astype(np.int32),
                        histogram.counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "cell", "count"])

    partial_counts = sample_df.select("lang", "text").mapInArrow(
        count_partition, "lang string, cell int, count long"
    )
    return partial_counts.groupBy("lang", "cell").agg(F.sum("count").alias("count"))


def identify_language(
    spark: SparkSession,
    model: LanguageModel,
    text: Column,
    switch_penalty: float = 15.0,
) -> Column:
    """Return a struct column of `lang_pred`, `score` and `spans`, computed over the full text.

    `spans` are code point ranges `[start, end)`, each covering consecutive words in one language.
    `lang_pred` is the language whose spans contain the most letters, with ties going to the more frequent language.
    `score` is the fraction of all letters that are in those spans and in one of the language's scripts, multiplied
    by the language's probability given those words. Mixed, ambiguous and unknown-language texts therefore score low.
    Null texts and texts without letters return `und`, with score 0 and no spans. Results are deterministic.
    No other column is read, regardless of its name, and empty input gives empty output.
    """
    broadcast_model = spark.sparkContext.broadcast(
        (_build_char_tables(), model.writes, model.log_probabilities)
    )
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())

    @arrow_udf(_RESULT_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        char_tables, script_mask, log_probabilities = broadcast_model.value
        batch_bytes = 4 * _SCORES_PER_DECODE_BATCH // (len(script_mask) + 4)
        return pa.concat_arrays(
            [
                _predict_languages(
                    batch,
                    char_tables,
                    script_mask,
                    log_probabilities,
                    labels,
                    switch_penalty,
                )
                for _, batch in iter_text_slices(texts, batch_bytes)
            ]
        )

    return predict_udf(text.cast("string"))


def filter_identified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose language score is at least `min_score`, optionally restricted to `languages`.

    All columns are preserved. Null texts and texts without letters are dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = identify_language(documents.sparkSession, model, col("text"))
    return documents.filter(
        (prediction["score"] >= min_score)
        & prediction["lang_pred"].isin(languages or list(model.languages))
    )


def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script id and to lowercase code point, with 0 for non-letters.

    Combining marks are not letters, but get a lowercase entry so that they extend the preceding word.
    """
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    script_table = np.full(len(characters), _N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(_SCRIPTS.values(), 1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    is_letter = np.strings.isalpha(characters)
    lowercase_table = np.where(is_letter, characters.view(np.uint32), 0).astype(
        np.uint32
    )
    for code_point in np.flatnonzero(
        np.strings.isupper(characters) & is_letter
    ).tolist():
        lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    combining_marks = [
        code_point
        for code_point in range(0x300, 0x2000)
        if unicodedata.category(chr(code_point)).startswith("M")
    ]
    lowercase_table[combining_marks] = combining_marks
    return script_table * is_letter, lowercase_table


def _tokenize_words(
    texts: pa.Array, script_table: np.ndarray, lowercase_table: np.ndarray
) -> _TokenizedWords:
    strings = texts.to_pylist()
    code_points = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), np.uint32)
    text_starts = (
        counts_to_offsets(np.fromiter(map(len, strings), np.int64, len(strings)) + 1)
        + 1
    )
    scripts = script_table.take(code_points)
    lowercased = lowercase_table.take(code_points)
    mark_indices = np.flatnonzero((scripts == 0) & (lowercased != 0))
    if len(mark_indices):
        base_indices = np.maximum.accumulate(
            np.where(np.diff(mark_indices, prepend=-1) > 1, mark_indices - 1, 0)
        )
        scripts[mark_indices] = scripts[base_indices]

    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    start_boundary_indices = np.flatnonzero(scripts[boundaries])
    starts = boundaries[start_boundary_indices]

    hashes = np.roll(lowercased, -1)
    within_word = np.ones(len(code_points), bool)
    ngram_buckets = []
    for lag in range(_NGRAM_CHARS - 1):
        lagged_chars = np.roll(lowercased, lag) * within_word
        hashes = (hashes * np.uint32(0x01000193) + lagged_chars) * np.uint32(0x9E3779B1)
        within_word = lagged_chars != 0
        ngram_buckets.append((hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp))
    return _TokenizedWords(
        np.searchsorted(starts, text_starts),
        starts,
        boundaries[start_boundary_indices + 1] - starts,
        scripts[starts],
        text_starts,
        ngram_buckets,
        scripts != 0,
    )


def _score_words(
    words: _TokenizedWords, script_mask: np.ndarray, log_probabilities: NGramCounts
) -> np.ndarray:
    """Return each word's log-likelihood per language, relative to its best language (all 0 for unknown scripts)."""
    scores = np.full((len(script_mask), len(words.starts)), _EXCLUDED_SCORE, np.float32)
    is_candidate = script_mask[:, words.scripts]
    for lang_idx in np.flatnonzero(is_candidate.any(1)):
        bucket_log_probs = np.full(2**_BUCKET_BITS, np.log(_SMOOTHING), np.float32)
        bucket_log_probs.put(*log_probabilities[lang_idx])
        char_scores = (
            sum(bucket_log_probs.take(buckets) for buckets in words.grams)
            * words.in_word
        )
        scores[lang_idx] = np.add.reduceat(char_scores, words.starts) / len(words.grams)
    scores[~is_candidate] = -np.inf
    has_candidate = is_candidate.any(0)
    best_scores = np.where(has_candidate, scores.max(0, initial=-np.inf), 0)
    return np.where(
        is_candidate,
        np.maximum(scores - best_scores, -_MAX_WORD_EVIDENCE),
        _EXCLUDED_SCORE * has_candidate,
    ).astype(np.float32)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the most likely language for each word (column of `scores`), vectorised across texts.

    Words are arranged in time-major order, longest text first, so that each step reads one contiguous block.
    The switch penalty is the same for every language pair, so a step only needs the best previous state.
    """
    word_counts = np.diff(offsets)
    length_rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    active_counts = len(word_counts) - np.cumsum(np.bincount(word_counts))[:-1]
    step_offsets = counts_to_offsets(active_counts)
    trellis_indices = step_offsets[
        np.arange(offsets[-1]) - np.repeat(offsets[:-1], word_counts)
    ] + np.repeat(length_rank, word_counts)
    trellis = np.empty_like(scores)
    trellis[:, trellis_indices] = scores
    steps = list(zip(step_offsets.tolist(), active_counts.tolist()))

    prev_scores = np.zeros((len(scores), len(word_counts)), np.float32)
    for start, width in steps:
        block = trellis[:, start : start + width]
        block += prev_scores[:, :width]
        block -= block.max(0)
        prev_scores = np.maximum(block, -penalty)

    path = trellis.argmax(0)
    text_indices = np.arange(len(word_counts))
    for (start, _), (next_start, width) in zip(steps[-2::-1], steps[:0:-1]):
        next_states = path[next_start : next_start + width]
        np.copyto(
            path[start : start + width],
            next_states,
            where=trellis[next_states, start + text_indices[:width]] >= -penalty,
        )
    return path[trellis_indices]


def _predict_languages(
    texts: pa.Array,
    char_tables: tuple,
    script_mask: np.ndarray,
    log_probabilities: NGramCounts,
    labels: pa.Array,
    penalty: float,
) -> pa.Array:
    slice_results = []
    for _, text_slice in iter_text_slices(texts, _SLICE_BYTES):
        words = _tokenize_words(text_slice, *char_tables)
        word_counts = np.diff(words.offsets) * bool(len(script_mask))
        word_slice = slice(word_counts.sum())
        starts = words.starts[word_slice] - np.repeat(
            words.text_starts[:-1], word_counts
        )
        slice_results.append(
            (
                word_counts,
                starts,
                words.lengths[word_slice],
                words.scripts[word_slice],
                _score_words(words, script_mask, log_probabilities)[:, word_slice],
            )
        )
    word_counts, starts, lengths, scripts, scores = (
        np.concatenate(column, axis=-1) for column in zip(*slice_results)
    )
    n_texts = len(texts)
    n_languages = len(script_mask)
    offsets = counts_to_offsets(word_counts)
    path = viterbi(scores, offsets, penalty) if len(starts) else np.zeros(0, np.intp)
    text_indices = np.repeat(np.arange(n_texts), word_counts)

    letter_counts = np.bincount(
        text_indices * (n_languages + 1) + path,
        lengths * script_mask[path, scripts],
        n_texts * (n_languages + 1),
    )
    letter_counts = letter_counts.reshape(n_texts, n_languages + 1)
    predicted_lang = np.where(word_counts > 0, letter_counts.argmax(1), n_languages)
    coverage = letter_counts.max(1) / np.maximum(
        np.bincount(text_indices, lengths, n_texts), 1
    )
    in_predicted_lang = path == predicted_lang[text_indices]
    log_likelihoods = np.array(
        [np.bincount(text_indices, row * in_predicted_lang, n_texts) for row in scores],
        float,
    ).reshape(n_languages, n_texts)
    confidence = 1 / np.maximum(
        np.exp(log_likelihoods - log_likelihoods.max(0, initial=-np.inf)).sum(0), 1
    )

    span_first_words = np.flatnonzero(
        (np.diff(path, prepend=-1) != 0) | (np.diff(text_indices, prepend=-1) != 0)
    )
    span_last_words = np.append(span_first_words, len(path))[1:] - 1
    bounds = [
        starts[span_first_words].astype(np.int32),
        (starts[span_last_words] + lengths[span_last_words]).astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, labels.take(path[span_first_words])], ["start", "end", "lang"]
    )
    span_lists = pa.ListArray.from_arrays(
        np.searchsorted(span_first_words, offsets).astype(np.int32), spans
    )
    return pa.StructArray.from_arrays(
        [labels.take(predicted_lang), pa.array(coverage * confidence), span_lists],
        ["lang_pred", "score", "spans"],
    )
