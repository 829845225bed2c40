"""Signup cohort queries."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.operators import cohorts, questions, watchlists
from arrbook.plans.catalog import query
from arrbook.warehouse.marts import build_mart, refresh_mart
from arrbook.warehouse.store import Warehouse


@query
def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the accounts with reported metrics per signup month."""
    return cohorts.cohort_sizes(Book(spark, source_dir).signups)


@query
def cohort_retention(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of retention rates per cohort and month since signup."""
    return refresh_mart(
        Warehouse(spark, output_dir), Book(spark, source_dir), "cohort_retention"
    )


@query
def best_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank cohorts by retention at month six."""
    return questions.best_cohorts(
        build_mart("cohort_retention", Book(spark, source_dir))
    )


@query
def cohort_focus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five lowest-retention cohorts at month twelve, falling back to nine or six if history is short."""
    return watchlists.cohort_focus(
        build_mart("cohort_retention", Book(spark, source_dir))
    )


@query
def cohort_retention_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the first and the largest drop in each cohort's retention curve."""
    return cohorts.cohort_retention_drop(
        build_mart("cohort_retention", Book(spark, source_dir))
    )


@query
def cohort_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute ARR-weighted cohort retention curves per segment."""
    book = Book(spark, source_dir)
    return cohorts.cohort_revenue_retention(book.months, book.signups)


@query
def weak_cohort_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the cohorts with the lowest twelve-month retention to the rest on onboarding, pricing and adoption."""
    book = Book(spark, source_dir)
    return cohorts.weak_cohort_drivers(book.months, book.signups, book.invoices)
