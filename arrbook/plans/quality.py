"""Data quality jobs for the source tables and marts."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.operators import engagement, quality
from arrbook.plans.catalog import query
from arrbook.warehouse import review
from arrbook.warehouse.marts import load_or_build_marts
from arrbook.warehouse.store import QUARANTINE, Warehouse


@query
def source_quality_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and quarantine duplicates, unknown accounts, missing attributes and invalid values in the sources."""
    sources = Book(spark, source_dir).core_sources
    violations = quality.source_violations(sources)
    stored_violations = Warehouse(spark, output_dir).replace(
        "source_violations", violations, QUARANTINE
    )
    return quality.source_quality_report(sources, stored_violations)


@query
def category_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find spelling variants of regions, segments and channels, each of which splits a group in the marts."""
    book = Book(spark, source_dir)
    return quality.category_spellings(book.accounts, book.spend)


@query
def mart_quality_checks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate four stored marts, building only those that are missing, and quarantine the failing rows."""
    warehouse = Warehouse(spark, output_dir)
    marts = load_or_build_marts(
        warehouse,
        Book(spark, source_dir),
        [check.mart for check in review.CHECKS.values()],
    )
    return review.run_checks(warehouse, marts)


@query
def mart_reconciliation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile four stored marts by month, and report the revenue bridge's unexplained residual."""
    mart_names = (
        "revenue_bridge",
        "region_scorecard",
        "segment_performance",
        "renewal_windows",
    )
    marts = load_or_build_marts(
        Warehouse(spark, output_dir), Book(spark, source_dir), mart_names
    )
    return quality.mart_reconciliation(*(marts[name] for name in mart_names))


@query
def reported_usage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare reported active seats and ticket counts with those derived from usage events and support tickets."""
    book = Book(spark, source_dir)
    events = book.table("raw_usage_events")
    tickets = book.table("raw_support_tickets")
    return engagement.reported_usage_audit(book.metrics, events, tickets)
