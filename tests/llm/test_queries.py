"""Test the queries with production settings on the supplied dataset and on empty tables."""

import html
import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from roadpace.llm import queries
from roadpace.llm.__main__ import JOBS, main
from roadpace.llm.centroids import KMeans
from roadpace.llm.tokens import read_tokenizer
from tests.llm.samples import split_words
from tests.llm.test_centroids import reference_kmeans
from tests.llm.test_infilling import reference_infill, sha256

TABLES = ("documents", "labels", "embeddings", "pages")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def tables(folder) -> dict[str, dict[int, dict]]:
    rows_by_table = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }
    return {
        name: {next(iter(row.values())): row for row in rows}
        for name, rows in rows_by_table.items()
    }


def test_identifies_language_of_held_out_documents(spark, folder, tables):
    held_out = [
        row
        for row in queries.document_languages(spark, folder).collect()
        if row.held_out
    ]
    assert (
        sum(
            row.lang_pred == tables["documents"][row.doc_id]["lang"] for row in held_out
        )
        >= 0.98 * len(held_out)
        > 100
    )


def test_held_out_toxic_documents_rank_above_clean_ones(spark, folder, tables):
    held_out = [
        row
        for row in queries.toxicity_scores(spark, folder).collect()
        if row.held_out and row.doc_id in tables["labels"]
    ]
    clean, toxic = (
        [
            row.score
            for row in held_out
            if tables["labels"][row.doc_id]["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert (
        sum(toxic_score > clean_score for toxic_score in toxic for clean_score in clean)
        >= 0.85 * len(toxic) * len(clean)
        > 0
    )


def test_quality_filter_agrees_with_labels(spark, folder, tables):
    results = [
        row
        for row in queries.document_quality(spark, folder).collect()
        if row.doc_id in tables["labels"] and not row.base_failed
    ]
    low_quality_kept, high_quality_kept = (
        [
            row.kept
            for row in results
            if tables["labels"][row.doc_id]["quality"] == label
        ]
        for label in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.2 * len(low_quality_kept)


def test_packing_is_near_optimal(spark, folder):
    pieces = queries.packed_sequences(spark, folder).collect()
    assert (
        len({piece.sequence_id for piece in pieces})
        <= sum(piece.length for piece in pieces) / 2048 + 3
    )


def test_mix_size_matches_corpus_size(spark, folder, tables):
    plan_rows = queries.curriculum_mix(spark, folder).collect()
    n_words = sum(len(split_words(row["text"])) for row in tables["documents"].values())
    assert sum({row.source: row.target for row in plan_rows}.values()) == pytest.approx(
        n_words
    )
    assert sum(row.taken for row in plan_rows) == pytest.approx(n_words, rel=0.03)


def test_cli_extracts_article_text(spark, folder, tables, tmp_path):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    main(["extract", "--data", folder, "--output", f"{tmp_path}/texts"])
    actual = {
        row.page_id: row.text
        for row in spark.read.parquet(f"{tmp_path}/texts").collect()
    }
    assert actual == {
        page_id: extract_article(row["html"])
        for page_id, row in tables["pages"].items()
    }


def test_token_digests_match_reference_tokenizer(spark, folder, tables):
    tokenizer = Tokenizer.from_str(read_tokenizer())

    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )

    actual = {
        row.doc_id: row[1:]
        for row in queries.token_round_trips(spark, folder).collect()
    }
    assert actual == {
        doc_id: compute_digests(row["text"])
        for doc_id, row in tables["documents"].items()
    }


def test_infilling_examples_round_trip_to_original_text(spark, folder, tables):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        *metadata, output = reference_infill(doc_id, text)
        return *metadata, sha256(output), sha256(text)

    assert sorted(queries.infilling_examples(spark, folder).collect()) == sorted(
        build_expected_row(doc_id, row["text"])
        for doc_id, row in tables["documents"].items()
    )


def test_embedding_clusters_match_brute_force(spark, folder, tables):
    assignments, centroids = reference_kmeans(
        [(vec_id, row["embedding"]) for vec_id, row in tables["embeddings"].items()],
        KMeans(),
    )
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster_id)
        for cluster_id in range(40)
    ]
    assert sorted(queries.embedding_clusters(spark, folder).collect()) == sorted(
        (
            *row,
            inertias[row[1]],
            sum(inertias),
            sha256(",".join(map(str, centroids[row[1]]))),
        )
        for row in assignments
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_no_rows(spark, folder, tmp_path, job):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert JOBS[job](spark, str(tmp_path)).collect() == []
