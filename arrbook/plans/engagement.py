"""Exact and approximate queries on product usage and support."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.operators import engagement, sketches
from arrbook.plans.catalog import query
from arrbook.warehouse.store import Warehouse


@query
def monthly_usage_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write active seats and feature adoption per account, overwriting only the months that have events."""
    book = Book(spark, source_dir)
    usage = engagement.monthly_usage_extract(
        book.table("raw_usage_events"), book.table("product_features")
    )
    return Warehouse(spark, output_dir).replace_months("monthly_usage_extract", usage)


@query
def monthly_support_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ticket counts, ratings and time to close per account, overwriting only the months that have tickets."""
    support = engagement.monthly_support_extract(
        Book(spark, source_dir).table("raw_support_tickets")
    )
    return Warehouse(spark, output_dir).replace_months(
        "monthly_support_extract", support
    )


@query
def approx_rolling_active_accounts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mergeable sketch per month and region, and estimate active accounts over the trailing year."""
    monthly_sketches = sketches.active_account_sketches(Book(spark, source_dir).months)
    stored_sketches = Warehouse(spark, output_dir).replace(
        "active_account_sketches", monthly_sketches
    )
    return sketches.rolling_active_accounts(stored_sketches)


@query
def approx_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active users per segment."""
    book = Book(spark, source_dir)
    return sketches.active_users(book.table("raw_usage_events"), book.accounts)


@query
def approx_health_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate ARR and health percentiles per month and segment, to show the spread behind the scorecard means."""
    return sketches.health_percentiles(Book(spark, source_dir).months)
