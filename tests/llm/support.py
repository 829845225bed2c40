"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "!!!",
    "x",
    "\x00\x1f",
    "İß 😀 日本語 é",
    "long " * 30_000,
    "y" * 50_000,
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "spans",
        "score",
        "size",
        "salt",
        "digest",
        "bucket",
        "shard",
        "key",
        "document",
        "rule",
        "number",
    ),
    *(
        "n_words",
        "n_tokens",
        "new_text",
        "paragraph",
        "words",
        "quality",
        "class_id",
        "rank",
        "a.b",
    ),
)


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **metadata,
) -> DataFrame:
    """Create a DataFrame with the schema of the ``documents`` table. IDs default to a sequence starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(metadata.get(name, [None] * len(texts)), pa.string())
            for name in ("lang", "source")
        },
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which an operator must neither read nor drop."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def prose(seed: int, num_words: int) -> list[str]:
    """Generate a list of random words. Lists from different seeds have almost no overlap."""
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
