"""Queries that run the operators with production parameters on the full tables of a dataset directory."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    count,
    crc32,
    lit,
    sha2,
    size,
    try_sum,
    when,
)

from roadpace.llm import (
    backoff,
    bpe,
    centroids,
    embeddings,
    extraction,
    infilling,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    toxicity,
)

# The mean weights are 5, 2 and 1. Training starts with a broad mix and shifts toward the higher-weighted sources.
CURRICULUM = ((4.0, 5.0, 6.0), (2.0, 2.0, 2.0), (1.5, 1.0, 0.5))

PACKED_PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)

_NUM_FOLDS = 5
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB to limit executor memory use, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate that is true for the 20% of documents held out from classifier training."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def train_language_model(documents: DataFrame) -> language.LanguageModel:
    return language.train(documents.filter(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and label its spans."""
    documents = read_table(spark, data_dir, "documents")
    prediction = language.identify_language(
        spark, train_language_model(documents), col("text")
    )
    return documents.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and a checksum of its ids."""
    pieces = packing.tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).select(*PACKED_PIECE_COLUMNS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality from its counts and its distance from the corpus's reference histograms."""
    documents = read_table(spark, data_dir, "documents")
    return quality.assess_quality(documents, quality.learn_references(documents))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how often and when each document is trained on, for a mix the same size as the corpus."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), CURRICULUM)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on the labels that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = documents.select(
        "doc_id",
        held_out().alias("held_out"),
        toxicity.predict_toxicity(spark, model, col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    linked = jaccard.link_documents(
        read_table(spark, data_dir, "documents"),
        jaccard.JaccardJoin(width=3, percent=90),
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98, keeping one per group."""
    return embeddings.link_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Stupid Backoff model built from the trigram counts of all documents."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"), order=3)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        """Hash each row's ids. Arrow converts hundreds of millions of ids to strings much faster than a SQL cast."""
        joined_ids = pc.binary_join(token_ids.cast(pa.list_(pa.string())), " ")
        return pa.array(
            [hashlib.sha256(text.as_buffer()).hexdigest() for text in joined_ids],
            pa.string(),
        )

    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples, with digests of each example and the text restored from it."""
    frames = infilling.to_frames(read_table(spark, data_dir, "documents"), unit="line")
    return infilling.with_digests(infilling.apply_fim(frames))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 40 centroids and report the per-cluster and total inertia."""
    assignments, clusters = centroids.cluster(read_table(spark, data_dir, "embeddings"))
    (total_inertia,) = clusters.agg(
        when(count("inertia") == count("*"), try_sum("inertia"))
    ).first()
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(total_inertia).cast("long").alias("inertia"),
        _array_sha256("centroid", ",").alias("centroid_sha256"),
    )
    return assignments.join(broadcast(cluster_stats), "cluster", "left").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def _array_sha256(column_name: str, separator: str) -> Column:
    return sha2(array_join(col(column_name).cast("array<string>"), separator), 256)
