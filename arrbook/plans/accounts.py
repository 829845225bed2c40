"""Account-level queries: monthly health, subscription periods, data gaps, lifetimes, CRM history and hierarchies."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.operators import changes, families, lifecycle
from arrbook.plans.catalog import query
from arrbook.warehouse.marts import FACT_TABLE
from arrbook.warehouse.store import Warehouse


@query
def account_monthly_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the account-month fact table behind every mart, and register it as a temp view of the same name."""
    health = Book(spark, source_dir).health
    health.createOrReplaceTempView(FACT_TABLE)
    return health


@query
def subscription_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's contiguous active periods, which distinguish reactivations from new business."""
    book = Book(spark, source_dir)
    return lifecycle.subscription_spells(book.months, book.latest_month)


@query
def metric_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find paying accounts whose monthly metrics have gaps or end early."""
    book = Book(spark, source_dir)
    return lifecycle.metric_month_gaps(book.months, book.latest_month)


@query
def churn_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the survival curve per segment, treating accounts that are still subscribed as right-censored."""
    book = Book(spark, source_dir)
    return lifecycle.churn_survival_curve(
        book.accounts, book.metrics, book.latest_month
    )


@query
def winback_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each month's churn that later reactivated, which the bridge reports as new business."""
    return lifecycle.winback_rates(Book(spark, source_dir).months)


@query
def account_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per account with its active period, peak and last ARR, and lifetime billing."""
    book = Book(spark, source_dir)
    return lifecycle.account_lifetime_summary(
        book.accounts, book.metrics, book.invoices
    )


@query
def account_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CRM change feed as an SCD Type 2 account dimension with validity periods."""
    versions = changes.account_history(
        Book(spark, source_dir).table("raw_account_changes")
    )
    return Warehouse(spark, output_dir).replace("account_history", versions)


@query
def account_family_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the root of each account's corporate hierarchy and the number of accounts sharing that root."""
    book = Book(spark, source_dir)
    return families.with_family_sizes(
        families.resolve_account_roots(book.accounts, book.table("raw_account_links"))
    )
