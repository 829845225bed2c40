"""Full refreshes. Every step overwrites its output, so an interrupted run can safely be rerun."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.book import Book, FactBackedBook
from arrbook.concurrency import run_concurrently_by_name, run_concurrently
from arrbook.functions.frames import union_by_name
from arrbook.functions.numbers import total
from arrbook.operators import changes, engagement
from arrbook.operators.facts import distinct_metrics
from arrbook.sources import files
from arrbook.sources.schemas import CORE_SOURCES
from arrbook.sources.scratch import materialize
from arrbook.warehouse.executive import publish_executive_summary
from arrbook.warehouse.extracts import export_sources, load_extracts
from arrbook.warehouse.findings import publish_findings
from arrbook.warehouse.marts import (
    FACT_TABLE,
    MARTS,
    Marts,
    export_marts,
    refresh_marts,
    store_fact,
)
from arrbook.warehouse.snapshot import publish_snapshot
from arrbook.warehouse.store import CSV, TABLES, Warehouse

# The column summed as each table's control total, used to verify a complete write.
_CONTROL_COLUMNS = {
    "raw_accounts": "initial_arr_usd",
    "raw_monthly_metrics": "arr_usd",
    "raw_invoices": "amount_usd",
    "raw_marketing_spend": "spend_usd",
    **{name: layout.control_column for name, layout in MARTS.items()},
}

_PUBLISHERS = (
    export_marts,
    publish_snapshot,
    publish_findings,
    publish_executive_summary,
)


def refresh_warehouse(warehouse: Warehouse, book: Book) -> Mapping[str, DataFrame]:
    """Rebuild the raw tables, fact table, marts, CSV exports and reports, and register the tables as SQL views.

    Returns the stored sources and marts by name. The sources are validated before anything is overwritten.
    """
    _check_no_source_overwrite(warehouse, book)
    spark = warehouse.spark
    sources = book.core_sources

    def copy_sources() -> Mapping[str, DataFrame]:
        stored_sources = run_concurrently_by_name(
            spark, sources, lambda name: warehouse.replace(name, sources[name])
        )
        export_sources(warehouse, stored_sources)
        return stored_sources

    def build_and_publish() -> Marts:
        marts = refresh_marts(
            warehouse, FactBackedBook(book, store_fact(warehouse, book.health))
        )
        run_concurrently(
            spark, *(partial(publish, warehouse, marts) for publish in _PUBLISHERS)
        )
        return marts

    raw_tables, marts = run_concurrently(spark, copy_sources, build_and_publish)
    warehouse.register_views([*CORE_SOURCES, FACT_TABLE, *MARTS])
    return {**raw_tables, **marts}


def build_from_extracts(warehouse: Warehouse, lines: DataFrame) -> Marts:
    """Load CSV extract lines, keeping the last per key, and rebuild the marts from that data alone."""
    load_extracts(warehouse, lines, last_per_key=True)
    return refresh_marts(warehouse, Book(warehouse.spark, warehouse.path(TABLES)))


def apply_change_feeds(book: Book) -> Book:
    """Return a new book with all CRM changes and metric corrections applied."""
    accounts = changes.apply_account_changes(
        book.accounts, book.table("raw_account_changes")
    )
    metrics = changes.apply_metric_changes(
        distinct_metrics(book.metrics), book.table("raw_metric_changes")
    )
    accounts, metrics = run_concurrently(
        book.spark, partial(materialize, accounts), partial(materialize, metrics)
    )
    return Book(
        book.spark, book.source_dir, raw_accounts=accounts, raw_monthly_metrics=metrics
    )


def build_from_feeds(warehouse: Warehouse, book: Book) -> Marts:
    """Build and store the four source tables from the feeds, then rebuild the fact table and marts from them.

    For the months those feeds cover, seats and adoption come from product usage events, and ticket counts and
    CSAT scores from support tickets. All feeds are validated before anything is overwritten.
    """
    _check_no_source_overwrite(warehouse, book)
    spark = warehouse.spark
    updated_book = apply_change_feeds(book)
    events, features, tickets = map(
        book.table, ("raw_usage_events", "product_features", "raw_support_tickets")
    )
    usage, support = run_concurrently(
        spark,
        lambda: materialize(engagement.monthly_usage_extract(events, features)),
        lambda: materialize(engagement.monthly_support_extract(tickets)),
    )
    metrics = engagement.with_derived_measures(
        updated_book.metrics, usage, active_seats=0, feature_adoption_pct=0
    )
    metrics = engagement.with_derived_measures(
        metrics, support, support_tickets=0, csat_score=None
    )
    sources = {**updated_book.core_sources, "raw_monthly_metrics": metrics}
    stored_sources = run_concurrently_by_name(
        spark, sources, lambda name: warehouse.replace(name, sources[name])
    )
    stored_book = Book(spark, warehouse.path(TABLES), **stored_sources)
    marts = refresh_marts(
        warehouse,
        FactBackedBook(stored_book, store_fact(warehouse, stored_book.health)),
    )
    warehouse.register_views([*CORE_SOURCES, FACT_TABLE, *MARTS])
    return marts


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total of each stored source or mart."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(_CONTROL_COLUMNS[name]).cast("double").alias("control_total"),
        )
        for name, df in tables.items()
    )


def _check_no_source_overwrite(warehouse: Warehouse, book: Book) -> None:
    output_paths = {
        files.qualify_path(warehouse.spark, warehouse.path(area))
        for area in (TABLES, CSV)
    }
    if files.qualify_path(warehouse.spark, book.source_dir) in output_paths:
        raise ValueError(
            f"A refresh would overwrite its own sources in {book.source_dir}"
        )
