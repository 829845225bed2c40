"""Directory layout and table I/O for job outputs."""

from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from arrbook.concurrency import run_concurrently_by_name
from arrbook.sources import files, scratch
from arrbook.sources.tables import csv_location, parquet_location

TABLES = "tables"
CSV = "csv"
REPORTS = "reports"
ANSWERS = "answers"
QUARANTINE = "quarantine"
MODELS = "models"
LOADS = "loads"
STREAMS = "streams"
RELEASES = "releases"


class Warehouse:
    """A root directory with one subdirectory per output type. Defaults to a new path in shared scratch storage.

    ``tables`` and ``csv`` use the source directory layout, so either can be the input to a :class:`arrbook.Book`.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (
            str(location) if location else scratch.new_scratch_path(spark, "warehouse")
        )

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return files.join(self.location, *parts)

    def csv_folder(self, name: str) -> str:
        """Return the directory of a table's CSV export."""
        return csv_location(self.path(CSV), name)

    def table(self, name: str, area: str = TABLES) -> DataFrame:
        """Read a stored table. If it is partitioned by month, the partition column comes last."""
        return self.spark.read.parquet(parquet_location(self.path(area), name))

    def table_names(self) -> list[str]:
        """List the names of all stored tables."""
        entries = files.list_entry_names(self.spark, self.path(TABLES))
        return [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]

    def has(self, name: str) -> bool:
        """Return whether a table exists, ignoring temporary files left by an interrupted write."""
        return any(not entry.startswith(("_", ".")) for entry in self._entries(name))

    def is_by_month(self, name: str) -> bool:
        """Return whether a table is partitioned by month."""
        return any(entry.startswith("metric_month=") for entry in self._entries(name))

    def replace(self, name: str, rows: DataFrame, area: str = TABLES) -> DataFrame:
        """Overwrite a table with ``rows`` and return the stored table."""
        location = parquet_location(self.path(area), name)
        rows.write.mode("overwrite").parquet(location)
        return self.spark.read.schema(rows.schema).parquet(location)

    def replace_by_month(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite a table with ``rows``, partitioned by month, and return the stored table."""
        return self._write_months(name, rows, "static", **options)

    def replace_months(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite only the month partitions present in ``rows`` and return the full table."""
        return self._write_months(name, rows, "dynamic", **options)

    def clear_month(self, name: str, month: str, like: DataFrame) -> None:
        """Overwrite one month partition with an empty file that uses the schema of ``like``."""
        partition_dir = files.join(
            parquet_location(self.path(TABLES), name), f"metric_month={month}"
        )
        like.drop("metric_month").limit(0).write.mode("overwrite").parquet(
            partition_dir
        )

    def month_folders(self, name: str) -> dict[str, str]:
        """Map each month of a partitioned table to its partition directory."""
        location = parquet_location(self.path(TABLES), name)
        entries = [
            entry for entry in self._entries(name) if entry.startswith("metric_month=")
        ]
        return {
            unquote(entry.removeprefix("metric_month=")): files.join(location, entry)
            for entry in entries
        }

    def month_files(self, name: str, months: Collection[str]) -> dict[str, list[str]]:
        """List the file names of each requested month partition that exists. Every write produces new names."""
        partition_dirs = self.month_folders(name)
        return {
            month: files.list_entry_names(self.spark, partition_dirs[month])
            for month in months
            if month in partition_dirs
        }

    def register_views(
        self, names: Iterable[str] | None = None
    ) -> dict[str, DataFrame]:
        """Register stored tables (all by default) as temporary views for ``spark.sql`` and return them."""
        tables = run_concurrently_by_name(
            self.spark, self.table_names() if names is None else names, self.table
        )
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return tables

    def _entries(self, name: str) -> list[str]:
        return files.list_entry_names(
            self.spark, parquet_location(self.path(TABLES), name)
        )

    def _write_months(
        self, name: str, rows: DataFrame, overwrite_mode: str, **options: str
    ) -> DataFrame:
        location = parquet_location(self.path(TABLES), name)
        writer = rows.write.options(**options).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.mode("overwrite").partitionBy("metric_month").parquet(location)
        if not self.is_by_month(name):
            # Write an empty placeholder partition, since readers need at least one file to infer the schema.
            self.clear_month(name, "none", like=rows)
        return (
            self.spark.read.schema(rows.schema).parquet(location).select(*rows.columns)
        )
