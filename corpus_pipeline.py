"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the output of the previous one. Intermediate results are written as Parquet to
shared storage, so losing an executor only requires recomputing the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, lit

from roadpace import workspace
from roadpace.llm import jaccard, language, mixing, packing, quality, queries

# Number of training phases. Pieces are packed within their phase, which bounds how far packing can reorder them.
PHASES = 20


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or atypical for its language.

    Without `lang`, texts are compared against the whole corpus. Long texts are not truncated, and duplicate rows
    and null ids get no special handling. All input columns are preserved regardless of name, and empty input
    yields empty output.
    """
    return quality.filter_passing_documents(docs, quality.learn_references(docs))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages learned from `lang`.

    Long texts are not truncated, and duplicate rows and null ids get no special handling. All input columns are
    preserved regardless of name, and empty input yields empty output.
    """
    queries.use_small_batches(spark)
    return language.filter_identified(docs, queries.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each group whose five-word shingles have a Jaccard similarity of 0.8 or more.

    Long texts are not truncated. Rows that share an id are deduplicated to one; rows with a null id or no words
    are all kept. All input columns are preserved regardless of name, and empty input yields empty output.
    """
    queries.use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs, jaccard.JaccardJoin(width=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents until each source meets its target, in curriculum order.

    Appends `copy` (the copy number) and `position` (the position in training), replacing any existing columns
    with those names. Long texts are never sampled partially, and texts without words are dropped. A null source
    counts as a separate source, duplicate rows and null ids get no special handling, and empty input yields
    empty output.
    """
    return mixing.mix_with_positions(docs, queries.CURRICULUM)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each copy into pieces of token `ids` and pack them into sequences whose ids increase with `position`.

    Unmixed documents have no order to preserve and default to copy 0 at position 0. Long texts are split into
    pieces, and a null or empty text yields only the end token. Duplicate rows and null ids get no special
    handling. Other columns are ignored, and empty input yields empty output.
    """
    queries.use_small_batches(spark)
    defaults = {
        name: lit(value)
        for name, value in (("copy", 0), ("position", 0.0))
        if name not in docs.columns
    }
    phase = floor(col("position").try_cast("double") * PHASES)
    pieces = packing.tokenize_into_pieces(
        docs.withColumns(defaults), phase=phase, carried=["copy", "position"]
    )
    return (
        packing.pack(pieces)
        .withColumn("ids_crc32", crc32("ids"))
        .select(*queries.PACKED_PIECE_COLUMNS, "copy", "position", "ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return each piece with its token ids and position in a sequence."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.spool(stage(spark, docs, sf_dir))
    return docs


def write_sequences(pieces: DataFrame, path: str) -> None:
    """Write `run_pipeline` output to a new directory in training order, one row of token ids per sequence."""
    sequences = packing.assemble_sequences(pieces.repartitionByRange("sequence_id"))
    sequences.sortWithinPartitions("sequence_id").write.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the training sequences"
    )
    args = parser.parse_args()
    write_sequences(
        run_pipeline(
            SparkSession.builder.appName("corpus_pipeline").getOrCreate(), args.data
        ),
        args.output,
    )
