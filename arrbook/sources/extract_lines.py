"""Validate delivered CSV lines against the declared schemas and parse the valid ones into typed rows.

Spark's CSV reader tolerates stray quotes, rounds excess decimal places and accepts scientific notation. A
delivery must be rejected for these, so lines are split and validated with Spark's string functions instead.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

from arrbook.functions.frames import union_by_name
from arrbook.sources.schemas import (
    CORE_SOURCES,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SCHEMAS,
)

LOADED = "loaded"

# Match one RFC 4180 field and its comma, anchored to the previous match. Possessive quantifiers avoid backtracking.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_MONTH_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return non-header lines with their ``status`` and ``fields`` (null unless the line parses as one record).

    The status is the first match among ``malformed``, ``missing_key`` and ``bad_value``, otherwise ``loaded``.
    """
    raw_fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    is_fully_parsed = F.array_join("fields", ",") == F.col("line_text")
    parsed_df = (
        lines.filter(F.col("line_no") != 1)
        .withColumn("fields", raw_fields)
        .withColumn("fields", F.when(is_fully_parsed, F.transform("fields", _unquote)))
    )
    # Use one union branch per table: a single generated method with all the rules is too large for the JVM to compile.
    return union_by_name(
        parsed_df.filter(F.col("source_table") == table).withColumn(
            "status", _validation_status(table)
        )
        for table in CORE_SOURCES
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the details needed to locate and fix them."""
    return validated_df.filter(F.col("status") != LOADED).drop("fields")


def parse_loaded_rows(
    validated_df: DataFrame, table: str, deduplicate: bool = False
) -> DataFrame:
    """Cast one table's loaded lines to its declared schema.

    With ``deduplicate``, keep only the last delivered line for each primary key, if the table has one.
    """
    schema = SCHEMAS[table]
    columns = [
        _field_at(index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    loaded_df = validated_df.filter(
        (F.col("source_table") == table) & (F.col("status") == LOADED)
    )
    if not (deduplicate and table in PRIMARY_KEYS):
        return loaded_df.select(*columns)
    latest_row = F.max_by(F.struct(*schema.names), "line_id").alias("last")
    return (
        loaded_df.select("line_id", *columns)
        .groupBy(*PRIMARY_KEYS[table])
        .agg(latest_row)
        .select("last.*")
    )


def build_load_receipt(validated_df: DataFrame) -> DataFrame:
    """Return each line's status and, if loaded, its first field and USD amount, for the sender to reconcile."""
    is_loaded = F.col("status") == LOADED
    amounts = [
        F.when(
            F.col("source_table") == table, _field_at(index).try_cast(field.dataType)
        )
        for table in CORE_SOURCES
        for index, field in enumerate(SCHEMAS[table])
        if field.name.endswith("_usd")
    ]
    return validated_df.select(
        "line_id",
        "source_table",
        "status",
        F.when(is_loaded, _field_at(0)).alias("first_field"),
        F.when(is_loaded, F.coalesce(*amounts)).alias("usd_value"),
    )


def _field_at(index: int) -> Column:
    return F.get("fields", index)


def _unquote(field: Column) -> Column:
    """Strip CSV quoting and escaping from a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _validation_status(table: str) -> Column:
    schema = SCHEMAS[table]
    null_checks = [
        _field_at(schema.names.index(name)).isNull() for name in REQUIRED_COLUMNS[table]
    ]
    invalid_value_checks = [
        _is_invalid_value(_field_at(index), field) for index, field in enumerate(schema)
    ]
    return (
        F.when(~F.array_size("fields").eqNullSafe(len(schema)), "malformed")
        .when(reduce(operator.or_, null_checks), "missing_key")
        .when(reduce(operator.or_, invalid_value_checks), "bad_value")
        .otherwise(LOADED)
    )


def _is_invalid_value(value: Column, field: StructField) -> Column:
    """Check whether a non-null string has the wrong format for its column or is out of range for its type."""
    pattern = _format_pattern(field)
    if pattern is None:
        return F.lit(False)
    return value.isNotNull() & (
        ~value.rlike(rf"\A{pattern}\z") | value.try_cast(field.dataType).isNull()
    )


def _format_pattern(field: StructField) -> str | None:
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]+(?:\.[0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DateType):
        return _MONTH_PATTERN + "-[0-9]{2}"
    return _MONTH_PATTERN if field.name.endswith("_month") else None
