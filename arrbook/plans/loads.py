"""Jobs that load, refresh and export the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.plans.catalog import query
from arrbook.warehouse import extracts, health, incremental, marts, refresh, releases
from arrbook.warehouse.store import LOADS, Warehouse


@query
def warehouse_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw tables, fact table, marts, exports and reports, and return each table's control total."""
    stored_tables = refresh.refresh_warehouse(
        Warehouse(spark, output_dir), Book(spark, source_dir)
    )
    return refresh.control_totals(stored_tables)


@query
def source_csv_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV extract lines into the raw tables, quarantine invalid lines and return each line's status."""
    lines = Book(spark, source_dir).table("raw_extract_lines")
    return extracts.load_extracts(Warehouse(spark, output_dir), lines)


@query
def csv_warehouse_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the marts end to end from CSV extract lines, and return the stored revenue bridge."""
    lines = Book(spark, source_dir).table("raw_extract_lines")
    return refresh.build_from_extracts(Warehouse(spark, output_dir), lines)[
        "revenue_bridge"
    ]


@query
def source_csv_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four source tables as CSV, then read them back and profile every column."""
    warehouse = Warehouse(spark, output_dir)
    extracts.export_sources(warehouse, Book(spark, source_dir).core_sources)
    return extracts.profile_exported_sources(warehouse)


@query
def mart_csv_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven marts, export each as sorted CSV and return the records read back from the exports."""
    warehouse = Warehouse(spark, output_dir)
    stored_marts = marts.refresh_marts(warehouse, Book(spark, source_dir))
    marts.export_marts(warehouse, stored_marts)
    return marts.exported_records(warehouse, stored_marts)


@query
def metrics_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, late, restated and deleted account-months into the stored metrics, resuming any previous run."""
    book = Book(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    target = incremental.metrics_target(warehouse.path(LOADS, "metrics"), book.metrics)
    incremental.apply_feed(target, book.table("raw_metric_changes"))
    return target.rows()


@query
def accounts_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the CRM change feed into the stored accounts to update names, regions, segments and owners."""
    book = Book(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    target = incremental.accounts_target(
        warehouse.path(LOADS, "accounts"), book.accounts
    )
    incremental.apply_feed(target, book.table("raw_account_changes"))
    return target.rows()


@query
def health_incremental_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table months affected by changes or late-arriving source rows, then refresh the marts."""
    book = Book(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    target = health.HealthTarget(warehouse.path(LOADS, "health"), book, warehouse)
    incremental.apply_feed(target, book.table("raw_metric_changes"))
    target.refresh_marts()
    return target.rows()


@query
def feed_warehouse_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse from the CRM, billing, product, help desk and marketing feeds; return the renewals mart."""
    return refresh.build_from_feeds(
        Warehouse(spark, output_dir), Book(spark, source_dir)
    )["renewal_windows"]


@query
def warehouse_release(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a new release of the marts with all changes applied, and publish it if the quality checks pass."""
    book = Book(spark, source_dir)
    return releases.publish_release(
        Warehouse(spark, output_dir), book, refresh.apply_change_feeds(book)
    )
