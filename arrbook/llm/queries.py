"""Queries that run each operator, with its production settings, over a full table in a corpus directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
Results include counts and digests so that two runs can be compared without comparing the full texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.llm import (
    bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    licenses,
    neighbours,
    pii,
    quality,
    secret_scan,
    sharding,
)
from arrbook.llm.spans import format_spans, filter_spans_by_kind
from arrbook.sources.tables import parquet_location

QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20
NUM_SHARDS = 40


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(parquet_location(corpus_dir, table_name))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_extraction.extract_main_text(
        read_table(spark, corpus_dir, "pages")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's contaminated word count, matching benchmark items and spans to remove."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    formatted_spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(formatted_spans, ",").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBOURS
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize the PII spans in each document."""
    findings = pii.find_pii(read_table(spark, corpus_dir, "documents"))
    return findings.select("doc_id", *_span_summary_columns(pii.BASE_KINDS))


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize the credentials in each document, with counts of live secrets and widely copied examples."""
    findings = secret_scan.scan_secrets(read_table(spark, corpus_dir, "documents"))

    def count_with_verdict(verdict: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.verdict == verdict))
            .cast("long")
            .alias(f"n_{verdict}")
        )

    return findings.select(
        "doc_id",
        *_span_summary_columns(secret_scan.BASE_KINDS),
        count_with_verdict("live"),
        count_with_verdict("example"),
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return token_digests(
        bpe.round_trip(read_table(spark, corpus_dir, "documents"))
    ).drop("token_ids")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the token ids and decoded bytes to a round-trip result, dropping the decoded bytes."""
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests, "token_ids")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    scores = quality.score_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, corpus_dir))
    )
    predicted = (
        (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_lines",
        "n_bad_lines",
    )


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, corpus_dir, "labels").filter(~_is_held_out())


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size.

    Adding a shard would move the boundaries, so assignments are not stable under resharding and ``grown_shard`` is null.
    """
    return sharding.assign_shards(
        read_table(spark, corpus_dir, "documents"), NUM_SHARDS
    ).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's confirmed licence families, with counts of predicted and confirmed paragraphs."""
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    return licenses.scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("findings").cast("long").alias("n_predicted"),
        F.size(confirmed).cast("long").alias("n_confirmed"),
        F.array_max(confirmed["probability"]).alias("probability"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard threshold 0.8 on five-word shingles."""
    return jaccard_join.find_similarity_classes(
        read_table(spark, corpus_dir, "documents")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _span_summary_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the span count per base kind, a digest of those spans, and the formatted list of all spans."""
    spans = F.col("spans")
    counts = [
        F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]
