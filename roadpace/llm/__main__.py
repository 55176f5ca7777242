"""Apply one of the operators, with production parameters, to a dataset folder and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadpace.llm import queries

JOBS = {
    "extract": queries.page_texts,
    "quality": queries.document_quality,
    "language": queries.document_languages,
    "toxicity": queries.toxicity_scores,
    "perplexity": queries.document_perplexities,
    "similar-documents": queries.similar_documents,
    "similar-embeddings": queries.similar_embeddings,
    "mix": queries.curriculum_mix,
    "pack": queries.packed_sequences,
    "tokenize": queries.token_round_trips,
    "infill": queries.infilling_examples,
    "cluster": queries.embedding_clusters,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m roadpace.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of Parquet tables such as documents.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("roadpace.llm").getOrCreate()
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
