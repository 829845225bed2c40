"""Column expressions shared by several operators."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_columns(*names: str) -> Column:
    """Pack the named columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(named, names)).alias("row")


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing null with an empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a composite ``document`` key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty()).alias("content")
    ).alias("document")


def unpack_with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct, using ``new_text`` where it is not null and updating ``n_chars`` if present."""
    row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    row_schema = docs.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        docs.withColumn("new_text", new_text).select(row.alias("row")).select("row.*")
    )


def typed_literal(value: list, schema: str) -> Column:
    """Build a single typed literal from nested lists and dicts, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), schema, {"mode": "FAILFAST"})
