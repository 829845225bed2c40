"""Reports for the monthly business review."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.functions.frames import union_by_name
from arrbook.operators import watchlists
from arrbook.operators.totals import monthly_totals
from arrbook.plans.catalog import query
from arrbook.warehouse import executive, findings, review, snapshot
from arrbook.warehouse.marts import MARTS, refresh_marts, load_or_build_marts
from arrbook.warehouse.store import Warehouse


@query
def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest month's active accounts, ARR, renewal exposure, and new and churned ARR."""
    book = Book(spark, source_dir)
    accounts_with_metrics = book.accounts.join(
        book.metrics.select("account_id").distinct(), "account_id"
    )
    region_segments = accounts_with_metrics.select("region", "segment").distinct()
    return watchlists.kpi_summary(
        union_by_name([monthly_totals(book.current), region_segments])
    )


@query
def dashboard_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's nested JSON document, then read it back and return its flattened values."""
    warehouse = Warehouse(spark, output_dir)
    document = snapshot.publish_snapshot(
        warehouse, refresh_marts(warehouse, Book(spark, source_dir))
    )
    return snapshot.flatten_snapshot(document)


@query
def analysis_findings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the key findings and publish them as a Markdown report."""
    warehouse = Warehouse(spark, output_dir)
    return findings.publish_findings(
        warehouse, refresh_marts(warehouse, Book(spark, source_dir))
    )


@query
def executive_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the executive summary as HTML, and return its lines."""
    warehouse = Warehouse(spark, output_dir)
    marts = refresh_marts(warehouse, Book(spark, source_dir), executive.SOURCE_MARTS)
    return executive.publish_executive_summary(warehouse, marts)


@query
def business_question_pack(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer the six standard business questions using only the stored marts, building any that are missing."""
    warehouse = Warehouse(spark, output_dir)
    load_or_build_marts(warehouse, Book(spark, source_dir))
    return review.answer_questions(warehouse)


@query
def stored_warehouse_review(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    review_dir: str | None = None,
) -> DataFrame:
    """Run the quality checks and business questions on the existing warehouse, building it only if it has no marts.

    Failing rows and answers are written to ``review_dir`` (default: a new shared directory), not to the warehouse.
    """
    warehouse = Warehouse(spark, output_dir)
    if not any(map(warehouse.has, MARTS)):
        refresh_marts(warehouse, Book(spark, source_dir))
    return review.review_warehouse(spark, warehouse.location, review_dir)
