"""Validate every file of a Parquet table against the declared schema. Footers are read on the executors."""

from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from arrbook.functions.frames import union_by_name
from arrbook.sources import files

_MAX_REPORTED_FILES = 5


def find_schema_errors(
    spark: SparkSession, location: str, schema: StructType
) -> list[str]:
    """Return the table's schema errors. Without this check, Spark would silently read a missing column as nulls."""
    signature = files.get_file_signature(spark, location)
    if signature:
        return _find_type_mismatches(
            _cached_column_types(spark, location, signature), schema
        )
    try:
        actual_types = dict(
            spark.read.option("mergeSchema", True).parquet(location).dtypes
        )
    except (Py4JJavaError, PySparkException) as error:
        conflicts = [
            line
            for line in str(error).splitlines()
            if "CANNOT_MERGE" in line or "Failed to merge" in line
        ]
        if not conflicts:
            raise
        return [f"its files disagree on the type of a column ({conflicts[-1].strip()})"]
    return _find_type_mismatches(
        actual_types, schema
    ) or _find_partially_missing_columns(spark, location, schema)


@lru_cache(maxsize=256)
def _cached_column_types(
    spark: SparkSession, location: str, stamp: tuple[int, int]
) -> dict[str, str]:
    """Return a file's column types, cached by ``stamp`` (size, mtime). Directories have none and are not cached."""
    return dict(spark.read.parquet(location).dtypes)


def _find_type_mismatches(
    actual_types: dict[str, str], schema: StructType
) -> list[str]:
    return [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]


def _find_partially_missing_columns(
    spark: SparkSession, location: str, schema: StructType
) -> list[str]:
    """Find columns that are missing from only some files, which schema merging hides.

    Spark fills a missing column with its declared default, so a file lacks the column if and only if its first
    row returns each of two different sentinel defaults. The sentinels are far outside the range of real values,
    so Parquet statistics let Spark skip valid files without reading their rows.
    """
    # A filter is pushed down only if all its predicates can be, so scan types that may block pushdown separately.
    may_block_pushdown = [
        field.dataType.simpleString() in ("boolean", "timestamp") for field in schema
    ]
    field_groups = [
        [field for field, flag in zip(schema, may_block_pushdown) if flag == group_flag]
        for group_flag in set(may_block_pushdown)
    ]
    defaulted_df = union_by_name(
        _find_defaulted_columns(spark, location, fields, variant)
        for fields in field_groups
        for variant in (1, 2)
    )
    missing_df = (
        defaulted_df.groupBy("column", "file_path")
        .count()
        .filter("count = 2")
        .orderBy("column", "file_path")
    )
    return [
        f"{row.column} is missing in {row.file_path}"
        for row in missing_df.take(_MAX_REPORTED_FILES)
    ]


def _find_defaulted_columns(
    spark: SparkSession, location: str, fields: list[StructField], variant: int
) -> DataFrame:
    """Return each ``column`` and ``file_path`` where the file's first row equals the column's sentinel default."""
    defaults = {
        field.name: _sentinel_literal(field.dataType, variant) for field in fields
    }
    schema = StructType()
    for field in fields:
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": defaults[field.name]},
        )
    predicates = {name: f"{name} = {default}" for name, default in defaults.items()}
    matched_df = (
        spark.read.schema(schema)
        .parquet(location)
        .filter(" OR ".join(predicates.values()))
    )
    name_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in predicates.items()
    )
    first_rows = matched_df.filter("_metadata.row_index = 0")
    return first_rows.selectExpr(
        f"explode(array_compact(array({name_exprs}))) AS column", "_metadata.file_path"
    )


def _sentinel_literal(data_type: DataType, variant: int) -> str:
    """Return a SQL literal near the limit of the type's range."""
    if isinstance(data_type, DecimalType):
        return f"-{10 ** (data_type.precision - data_type.scale) - variant}.{'0' * data_type.scale}"
    return {
        "string": f"'\U0010fffd{variant}'",
        "boolean": str(variant == 1),
        "int": f"{variant - 2**31}",
        "bigint": f"{variant - 2**63}L",
        "date": f"DATE '9998-01-0{variant}'",
        "timestamp": f"TIMESTAMP '9998-01-0{variant} 00:00:00Z'",
    }[data_type.simpleString()]
