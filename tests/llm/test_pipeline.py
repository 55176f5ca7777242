import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roadpace import workspace
from roadpace.llm.tokens import read_tokenizer
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    make_df,
    prose,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (i, prose(i, 150, lang), lang, ("a", "b", None)[i % 3])
        for i, lang in enumerate(["en", "de"] * 18)
    ]
    clean += [(36, prose(36, 30_000), None, "b")]
    junk = [
        (100, None, None, None),
        (101, "", "en", "a"),
        (102, " | ".join(split_words(prose(102, 300))), "en", "a"),
    ]
    unknown_language = [(103, prose(103, 40, "ru"), None, "a")]
    duplicates = [
        (104, clean[1][1], "de", "a"),
        (105, apply_random_edits(clean[2][1], 0, 1), "en", "a"),
        clean[3],
    ]
    documents = make_df(
        spark,
        clean + junk + unknown_language + duplicates,
        DOCUMENTS_SCHEMA,
        ["kept", "score", "size", "row", "piece"],
    )

    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(workspace.spool(stage(spark, results[-1], "")))
    passing_ids, identified_ids, deduplicated_ids, mixed_ids, packed_ids = (
        [row.doc_id for row in df.collect()] for df in results[1:]
    )

    assert all(df.columns == documents.columns for df in results[:-2])
    assert results[-2].columns == [*documents.columns, "copy", "position"]
    assert sorted(passing_ids) == sorted(
        row[0] for row in clean + unknown_language + duplicates
    )
    assert sorted(identified_ids) == sorted(row[0] for row in clean + duplicates)
    assert sorted(deduplicated_ids) == list(range(37))
    assert mixed_ids.count(0) == 3 and mixed_ids.count(36) <= 1
    assert set(packed_ids) == set(mixed_ids) and packed_ids.count(0) == 3


@pytest.mark.parametrize("n_files", [1, 7])
def test_sequences_contain_all_copies_in_curriculum_order_regardless_of_file_layout(
    spark, tmp_path, n_files
):
    texts = {i: prose(i, 20 + i % 90) for i in range(300)} | {None: prose(300, 50)}
    rows = [
        (doc_id, text, "en", "abc"[(doc_id or 0) % 3]) for doc_id, text in texts.items()
    ]
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_df(spark, rows, DOCUMENTS_SCHEMA, ["copy", "position", "ids"]), ""
    )
    stored_df = workspace.spool(
        mixed_df.repartition(n_files).sortWithinPartitions("text")
    )
    packed_df = workspace.spool(corpus_pipeline.pack_sequences(spark, stored_df, ""))
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    position_by_copy = {
        (row.doc_id, row["copy"]): row.position for row in stored_df.collect()
    }
    assert {
        (row.doc_id, row["copy"]): row.position for row in pieces
    } == position_by_copy and (None, 0) in position_by_copy
    assert (
        len(pieces)
        == len(position_by_copy)
        > len({doc_id for doc_id, _ in position_by_copy})
    )
    positions = np.array([row.position for row in pieces])
    assert (
        np.maximum.accumulate(positions) - positions
    ).max() < 1 / corpus_pipeline.PHASES

    corpus_pipeline.write_sequences(packed_df, f"{tmp_path}/sequences")
    written_sequences = [
        ids
        for file in sorted(tmp_path.glob("sequences/*.parquet"))
        for ids in pq.read_table(file)["ids"]
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    assert len(written_sequences) == len({row.sequence_id for row in pieces})
    assert np.frombuffer(
        b"".join(ids.as_py() for ids in written_sequences), "<u4"
    ).tolist() == [
        token
        for row in pieces
        for token in [
            *tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids,
            0,
        ]
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
