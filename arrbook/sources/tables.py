"""Read source tables from a directory of Parquet or CSV extracts."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.sources import csv_files, files
from arrbook.sources.deliveries import read_delivered_lines
from arrbook.sources.parquet_checks import find_schema_errors
from arrbook.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def parquet_location(directory: str, name: str) -> str:
    """Return the table's Parquet path, which may be a single file or a directory."""
    return files.join(directory, f"{name}.parquet")


def csv_location(directory: str, name: str) -> str:
    """Return the table's CSV path, which may be a single file or a directory."""
    return files.join(directory, f"{name}.csv")


def source_location(spark: SparkSession, directory: str, name: str) -> str | None:
    """Return the table's path, preferring Parquet over CSV, or ``None`` if neither exists."""
    locations = parquet_location(directory, name), csv_location(directory, name)
    return next(
        (location for location in locations if files.exists(spark, location)), None
    )


def read_source(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema, falling back to ``<name>.csv``.

    A missing or mistyped column in any Parquet file raises :class:`SchemaError` here, before a job has written
    anything. ``raw_extract_lines`` also falls back to the raw files in the ``deliveries`` subdirectory.
    """
    schema = SCHEMAS[name]
    location = source_location(spark, directory, name)
    if location == parquet_location(directory, name):
        if errors := find_schema_errors(spark, location, schema):
            raise SchemaError(f"{name}: {'; '.join(errors)}")
        return spark.read.schema(schema).parquet(location)
    if location:
        return csv_files.read_csv(spark, location, schema)
    deliveries_dir = files.join(directory, "deliveries")
    if name == "raw_extract_lines" and files.exists(spark, deliveries_dir):
        return read_delivered_lines(spark, deliveries_dir)
    raise FileNotFoundError(
        f"Neither {parquet_location(directory, name)} nor {csv_location(directory, name)} exists"
    )


def source_files(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """List the ``file_path``, ``file_size`` and ``file_modification_time`` of a table's files without reading them."""
    files_df = spark.read.load(
        source_location(spark, directory, name), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
