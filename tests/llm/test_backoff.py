import math
import string
from collections import Counter
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import array

from roadpace import workspace
from roadpace.llm import backoff
from roadpace.llm.words import hash_words
from tests.llm.samples import make_df, prose, split_words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS_SCHEMA = "doc_id long, text string"


def brute_force_backoff(rows: list[tuple], order: int) -> list[tuple]:
    tokenized_docs = [
        split_words(text and text.translate(ASCII_LOWERCASE_TABLE)) for _, text in rows
    ]
    counts = Counter(
        tuple(words[i : i + n])
        for words in tokenized_docs
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    total_words = sum(map(len, tokenized_docs))

    def score_ngram(ngram: tuple, backoffs: int = 0) -> tuple[float, int]:
        if len(ngram) == 1:
            return 0.4**backoffs * counts[ngram] / total_words, backoffs
        if counts[ngram] > 1:
            return (
                0.4**backoffs * (counts[ngram] - 1) / (counts[ngram[:-1]] - 1),
                backoffs,
            )
        return score_ngram(ngram[1:], backoffs + 1)

    expected = []
    for (doc_id, _), words in zip(rows, tokenized_docs):
        scores = [
            score_ngram(tuple(words[max(0, end - order) : end]))
            for end in range(1, len(words) + 1)
        ]
        log10_score = sum(math.log10(value) for value, _ in scores)
        perplexity = 10 ** (-log10_score / len(words)) if words else None
        expected.append(
            (
                doc_id,
                len(words),
                sum(backoffs for _, backoffs in scores),
                log10_score,
                perplexity,
            )
        )
    return expected


@pytest.mark.parametrize(
    ("order", "block_bytes"),
    [(3, 20_000), (2, 2**20)],
    ids=["many blocks", "one block"],
)
def test_scores_match_brute_force(spark, order, block_bytes):
    rows = [(i, prose(i % 50, i)) for i in range(80)] + [
        (80, prose(1, 40_000)),
        (7, prose(7, 7)),
    ]
    rows += [
        (81, None),
        (82, " \n"),
        (83, "THE É"),
        (84, "the é"),
        (85, "a a a a"),
        (None, "of the"),
    ]
    documents_df = make_df(spark, rows, TEXTS_SCHEMA, ["block", "partition", "n_words"])
    actual = backoff.score_documents(
        documents_df, order, block_bytes=block_bytes
    ).collect()

    def sort_key(row: tuple) -> int:
        return -1 if row[0] is None else row[0]

    expected = sorted(brute_force_backoff(rows, order), key=sort_key)
    assert [tuple(row) for row in sorted(actual, key=sort_key)] == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_text_scores_correctly_without_shuffle_skew(spark, hot_id):
    rows = [(hot_id, prose(1, 30))] * 300 + [(i, prose(i, 30)) for i in range(100, 200)]
    documents_df = make_df(spark, rows, TEXTS_SCHEMA)
    shuffle_key_dfs = []
    original_repartition = type(documents_df).repartition

    def spy_repartition(df, n_partitions, *key_cols):
        shuffle_key_dfs.append(df.select(array(*key_cols).alias("key")))
        return original_repartition(df, n_partitions, *key_cols)

    with patch.object(type(documents_df), "repartition", spy_repartition):
        actual = (
            backoff.score_documents(documents_df, block_bytes=100_000)
            .orderBy("doc_id")
            .collect()
        )
    assert [tuple(row) for row in actual] == [
        pytest.approx(row) for row in brute_force_backoff(rows, 3)
    ]
    assert (
        max(
            Counter(
                tuple(row.key) for df in shuffle_key_dfs for row in df.collect()
            ).values()
        )
        < 10
    )


def test_intermediate_tables_split_trigram_gains_and_separate_keys_from_words(spark):
    rows = [(i, prose(i % 20, 200)) for i in range(40)]
    stored_dfs, original_stored = [], backoff._stored

    def spy_stored(df):
        stored_dfs.append(original_stored(df))
        return stored_dfs[-1]

    with patch.object(backoff, "_stored", spy_stored):
        actual = (
            backoff.score_documents(
                make_df(spark, rows, TEXTS_SCHEMA), block_bytes=20_000
            )
            .orderBy("doc_id")
            .collect()
        )
    assert [tuple(row) for row in actual] == [
        pytest.approx(row) for row in brute_force_backoff(rows, 3)
    ]
    gain_row_counts = [
        df.count() for df in stored_dfs if df.columns == ["key", "count", "gain"]
    ]
    assert max(gain_row_counts) < sum(gain_row_counts) / 2
    assert not any({"key", "w1"} <= {*df.columns} for df in stored_dfs)


@pytest.mark.parametrize(
    "block_bytes", [100_000, 2**26], ids=["hash ranges", "one range"]
)
def test_count_ngrams_is_exact_and_shuffles_far_fewer_rows_than_ngrams(
    spark, block_bytes
):
    rows = [(i, prose(i % 45, 300)) for i in range(50)]
    rows += [
        (50, None),
        (51, "a"),
        (52, "a a"),
        (53, "a b " * 900),
        (54, ""),
        (55, "b"),
    ]
    documents_df = make_df(spark, rows, TEXTS_SCHEMA).coalesce(1)
    sc = spark.sparkContext
    job_group = f"counting-{block_bytes}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with patch.object(backoff, "_SLICE_WORDS", 5_000, create=True):
            counts_df = backoff.count_ngrams(documents_df, block_bytes=block_bytes)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    hashed_docs = [
        hash_words(
            pa.array(split_words(text and text.translate(ASCII_LOWERCASE_TABLE)))
        )
        .view("int64")
        .tolist()
        for _, text in rows
    ]
    counts = Counter(
        tuple(hashes[i : i + n])
        for hashes in hashed_docs
        for n in (1, 2, 3)
        for i in range(len(hashes) - n + 1)
    )
    expected = [
        (ngram, count)
        for ngram, count in counts.items()
        if len(ngram) == 1 or count > 1
    ]
    assert sorted(
        (row[1 : row.n + 1], row["count"]) for row in counts_df.collect()
    ) == sorted(expected)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )
        < len(counts) / 5
    )


def test_scores_new_corpus_by_joining_saved_counts(spark, tmp_path):
    backoff.count_ngrams(
        make_df(spark, [(1, "a b a b"), (2, "A c")], TEXTS_SCHEMA), order=2
    ).write.parquet(f"{tmp_path}/counts")
    new_documents_df = make_df(spark, [(9, "a b new a c")], TEXTS_SCHEMA)
    scores_df = backoff.score_documents(
        new_documents_df, order=2, counts=spark.read.parquet(f"{tmp_path}/counts")
    )
    (actual,) = scores_df.collect()
    expected = 4 / 7 * 2 / 3 * (0.4 * 1 / 7) * (0.4 * 4 / 7) * (0.4 * 2 / 7)
    assert (actual.n_backoffs, actual.log10_score) == (
        3,
        pytest.approx(math.log10(expected)),
    )
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert (
        all(operator in plan for operator in ("Generate", "Join", "HashAggregate"))
        and "Arrow" not in plan
    )


def test_intermediate_tables_have_no_arrays_and_count_files_are_cleaned_up(spark):
    rows = [(i, prose(i % 20, 100)) for i in range(30)] + [
        (30, None),
        (31, "a"),
        (32, "a a"),
    ]
    stored_tables = []
    original_stored = backoff._stored

    def spy_stored(df):
        stored_df = original_stored(df)
        stored_tables.append(
            (stored_df, [Path(urlparse(uri).path) for uri in stored_df.inputFiles()])
        )
        return stored_df

    with patch.object(backoff, "_stored", spy_stored):
        actual = (
            backoff.score_documents(
                make_df(spark, rows, TEXTS_SCHEMA), block_bytes=20_000
            )
            .orderBy("doc_id")
            .collect()
        )
    assert [tuple(row) for row in actual] == [
        pytest.approx(row) for row in brute_force_backoff(rows, 3)
    ]
    assert not any(
        dtype.startswith("array") for df, _ in stored_tables for _, dtype in df.dtypes
    )
    count_files = [
        path
        for df, paths in stored_tables
        if "w2" in df.columns and "gain" not in df.columns
        for path in paths
    ]
    assert count_files and not any(path.exists() for path in count_files)


def test_scoring_preserves_caller_provided_counts(spark):
    documents_df = make_df(spark, [(1, "a b a b"), (2, "a c")], TEXTS_SCHEMA)
    counts_df = workspace.spool(backoff.count_ngrams(documents_df, order=2))
    rows_before = Counter(counts_df.collect())
    assert backoff.score_documents(documents_df, order=2, counts=counts_df).count() == 2
    workspace.release([spark.read.parquet(*counts_df.inputFiles())])
    assert Counter(counts_df.collect()) == rows_before


def test_corpus_without_words_has_no_perplexity(spark):
    assert backoff.score_documents(
        make_df(spark, [(1, None)], TEXTS_SCHEMA)
    ).collect() == [(1, 0, 0, 0.0, None)]
    assert backoff.score_documents(make_df(spark, [], TEXTS_SCHEMA)).collect() == []
