"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which also contains
``labels`` and ``benchmark``. Every stage except the last preserves its input columns. Null text is treated as
an empty string, and every stage accepts an empty table.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arrbook.llm import bpe, decontamination, jaccard_join, quality, secret_scan
from arrbook.llm.queries import read_table, token_digests, read_training_labels
from arrbook.llm.steps import compute_input_version, materialize_once
from arrbook.session import session_builder
from arrbook.sources import files
from arrbook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality model on labelled documents and drop documents that score below 0.5."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the lowest ID in each cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from each document and drop documents with no remaining text."""
    return decontamination.remove_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker."""
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of their decoded bytes."""
    return token_digests(bpe.round_trip(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Like :func:`run`, but checkpoint each stage's output under ``output_dir`` and return the locations by stage.

    An interrupted job resumes after its last completed stage. If an input file has changed, all stages rerun into
    a new subdirectory. Use a new ``output_dir`` after changing a stage or the tokenizer.
    """
    version_dir = files.join(
        output_dir,
        compute_input_version(spark, sf_dir, ["documents", "labels", "benchmark"]),
    )
    docs = read_table(spark, sf_dir, "documents")
    locations = {}
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        locations[name] = materialize_once(
            spark,
            files.join(version_dir, f"{stage_number}-{name}"),
            partial(stage, spark, docs, sf_dir),
        )
        docs = spark.read.parquet(locations[name])
    return locations


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus from the command line and print each stage's document count and output location."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir",
        help="folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "output_dir", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = session_builder("arrbook corpus").getOrCreate()
    for name, location in build(spark, args.corpus_dir, args.output_dir).items():
        print(name, spark.read.parquet(location).count(), location, sep="\t")


if __name__ == "__main__":
    main()
