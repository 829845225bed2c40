"""Billing and receivables queries for finance."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.operators import billing, facts
from arrbook.plans.catalog import query


@query
def invoice_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute total billing, mean discount and mean days to pay per account and month."""
    return facts.invoice_monthly(Book(spark, source_dir).invoices)


@query
def account_billing_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each invoice with its account's running total and trailing-year billing."""
    return billing.account_billing_ledger(Book(spark, source_dir).invoices)


@query
def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find account-months whose invoices do not match their contracted ARR."""
    book = Book(spark, source_dir)
    return billing.billing_reconciliation(book.metrics, book.invoices)


@query
def payment_terms_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize discounts and days to pay per month and segment."""
    book = Book(spark, source_dir)
    return billing.payment_terms_report(book.accounts, book.invoices)


@query
def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize open invoices at each month end by region and aging bucket."""
    book = Book(spark, source_dir)
    return billing.receivables_aging(book.accounts, book.invoices)


@query
def cash_collection_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cash collection over time for each month's invoices."""
    return billing.cash_collection_curve(Book(spark, source_dir).invoices)
