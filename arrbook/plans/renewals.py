"""Renewal queries for customer success."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.models import renewal_chain
from arrbook.operators import questions, renewals, watchlists
from arrbook.operators.totals import monthly_totals
from arrbook.plans.catalog import query
from arrbook.warehouse.marts import refresh_mart
from arrbook.warehouse.store import Warehouse


@query
def renewal_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every active account-month with its renewal window and intervention flag."""
    return renewals.renewal_accounts(Book(spark, source_dir).months)


@query
def renewal_windows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of accounts, ARR, health and interventions per month, region, segment and renewal window."""
    return refresh_mart(
        Warehouse(spark, output_dir), Book(spark, source_dir), "renewal_windows"
    )


@query
def renewal_interventions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the current renewal groups by need for intervention, highest first."""
    return questions.renewal_interventions(
        _renewal_windows(Book(spark, source_dir).last_active)
    )


@query
def renewal_focus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten renewal groups with the most ARR due in the latest month."""
    book = Book(spark, source_dir)
    return watchlists.renewal_focus(_renewal_windows(book.current), book.latest_month)


@query
def renewal_exposure_by_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the ARR due for renewal within 90 days by segment and customer success owner."""
    book = Book(spark, source_dir)
    account_changes = book.table("raw_account_changes")
    return renewals.renewal_exposure_by_owner(
        book.last_active, account_changes, book.last_active_month
    )


@query
def renewal_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how much of the ARR due for renewal was retained, for accounts with and without warning signals."""
    book = Book(spark, source_dir)
    return renewals.renewal_outcomes(book.months, book.latest_month)


@query
def renewal_state_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly account transitions between renewal windows, health states and churn, per segment."""
    return renewals.renewal_state_transitions(
        _state_transition_counts(Book(spark, source_dir))
    )


@query
def renewal_book_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project current accounts and ARR twelve months ahead using the observed state transitions."""
    return renewal_chain.project_book(_state_transition_counts(Book(spark, source_dir)))


@query
def account_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the expected discounted future revenue of each active account."""
    book = Book(spark, source_dir)
    return renewal_chain.estimate_lifetime_value(
        book.current, _state_transition_counts(book)
    )


def _renewal_windows(months: DataFrame) -> DataFrame:
    return renewals.renewal_windows(monthly_totals(months, *renewals.RENEWAL_GROUP_KEY))


def _state_transition_counts(book: Book) -> DataFrame:
    return renewals.count_state_transitions(book.months, book.latest_month)
