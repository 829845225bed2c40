"""Load the four source extracts from CSV into the warehouse, and export them back to CSV."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField

from arrbook.concurrency import run_concurrently_by_name
from arrbook.functions.frames import union_by_name
from arrbook.functions.numbers import total
from arrbook.sources import csv_files, extract_lines
from arrbook.sources.schemas import CORE_SOURCES, SCHEMAS
from arrbook.sources.scratch import materialize
from arrbook.warehouse.store import QUARANTINE, Warehouse

REJECTED_LINES = "rejected_lines"


def load_extracts(
    warehouse: Warehouse, lines: DataFrame, last_per_key: bool = False
) -> DataFrame:
    """Overwrite the four raw tables with the valid lines, quarantine the rest and return each line's status.

    With ``last_per_key``, lines are deduplicated by key, keeping the last one.
    """
    validated = materialize(extract_lines.validate_lines(lines))

    def write_table(name: str) -> None:
        if name == REJECTED_LINES:
            warehouse.replace(name, extract_lines.rejected_lines(validated), QUARANTINE)
        else:
            warehouse.replace(
                name, extract_lines.parse_loaded_rows(validated, name, last_per_key)
            )

    run_concurrently_by_name(
        warehouse.spark, [*CORE_SOURCES, REJECTED_LINES], write_table
    )
    return extract_lines.build_load_receipt(validated)


def export_sources(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> None:
    """Overwrite each source's CSV export, preserving duplicate rows."""

    def export_table(name: str) -> None:
        csv_files.write_csv(sources[name], warehouse.csv_folder(name))

    run_concurrently_by_name(warehouse.spark, sources, export_table)


def profile_exported_sources(warehouse: Warehouse) -> DataFrame:
    """Read each source's CSV export with its declared schema and profile it with :func:`profile_columns`."""

    def profile_table(name: str) -> DataFrame:
        exported = csv_files.read_csv(
            warehouse.spark, warehouse.csv_folder(name), SCHEMAS[name]
        )
        return profile_columns(exported).select(F.lit(name).alias("table_name"), "*")

    return union_by_name(map(profile_table, CORE_SOURCES))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts and a control total per column in one scan, for reconciling copies."""
    cells = df.select(
        F.posexplode(F.array(*map(_normalize_value, df.schema))).alias("place", "cell")
    )
    value_counts = cells.groupBy("place", "cell.text", "cell.number").count()
    column_positions = df.sparkSession.range(0, len(df.columns), numPartitions=1).toDF(
        "place"
    )
    return (
        union_by_name([value_counts, column_positions])
        .groupBy(
            F.get(F.lit(df.columns), F.col("place").cast("int")).alias("column_name")
        )
        .agg(
            total("count").alias("row_count"),
            total(F.when(F.isnull("number"), F.col("count"))).alias("null_count"),
            F.count("number").alias("distinct_count"),
            total(F.col("number") * F.col("count")).alias("value_total"),
        )
    )


def _normalize_value(field: StructField) -> Column:
    """Convert a column to a (text, number) struct. The number is a string's length or a date's epoch day."""
    text = F.lit(None).cast("string")
    number = F.col(field.name)
    if isinstance(field.dataType, StringType):
        text = F.col(field.name)
        number = F.length(field.name)
    elif isinstance(field.dataType, DateType):
        number = F.unix_date(field.name)
    return F.struct(text.alias("text"), number.cast("decimal(24,4)").alias("number"))
