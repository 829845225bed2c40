"""The book of business: a directory of source tables and the derived fact tables that most analyses use."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.functions.months import month_number
from arrbook.functions.signals import is_active
from arrbook.operators import channels, facts
from arrbook.operators.totals import latest_totals, monthly_totals
from arrbook.sources.schemas import CORE_SOURCES, SCHEMAS
from arrbook.sources.scratch import materialize, materialize_in_buckets
from arrbook.sources.tables import read_source, source_location


class Book:
    """Lazy access to the tables in ``source_dir``. A table only needs to exist if it is accessed.

    DataFrames passed as keyword arguments, such as ``raw_accounts=...``, override the tables in the directory.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self.source_dir = str(source_dir)
        self._tables = tables
        self._busy: list[str] | None = None
        self._bucketed = False

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return (
            name in self._tables
            or source_location(self.spark, self.source_dir, name) is not None
        )

    def table(self, name: str) -> DataFrame:
        """Return a raw source table, including duplicates, validated against its declared schema."""
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, self.source_dir, name)
        return self._tables[name]

    @property
    def accounts(self) -> DataFrame:
        """One row per account, as recorded at signup."""
        return self.table("raw_accounts")

    @property
    def metrics(self) -> DataFrame:
        """ARR, seats, adoption, tickets and satisfaction per account and month."""
        return self.table("raw_monthly_metrics")

    @property
    def invoices(self) -> DataFrame:
        """Invoices and credit notes."""
        return self.table("raw_invoices")

    @property
    def spend(self) -> DataFrame:
        """Marketing spend records."""
        return self.table("raw_marketing_spend")

    @property
    def core_sources(self) -> dict[str, DataFrame]:
        """The four core source tables, keyed by name."""
        return {name: self.table(name) for name in CORE_SOURCES}

    def with_busy_accounts(self) -> "Book":
        """Return a book with skewed accounts identified, so the fact table shuffles the metrics once, not twice.

        Counting rows per account takes an extra scan, so this is worthwhile when most fact columns are read.
        """
        book = Book(self.spark, self.source_dir)
        book._tables, book._busy = self._tables, facts.find_skewed_accounts(
            self.metrics
        )
        return book

    def in_account_buckets(self) -> "Book":
        """This book with its accounts and metrics shuffled once and stored, for several jobs that work per account.

        Metrics without an account are left out. One task reads a whole bucket, so the book stays as it is unless its
        busy accounts are known, and are no longer busy without their exact copies.
        """
        metrics = (
            None
            if self._busy is None
            else facts.deduplicate_skewed_accounts(self.metrics, self._busy)
        )
        if metrics is None:
            return self
        sources = {"raw_accounts": self.accounts, "raw_monthly_metrics": metrics}
        bucketed_tables = {
            name: materialize_in_buckets(df, "account_id")
            for name, df in sources.items()
        }
        book = Book(self.spark, self.source_dir, **{**self._tables, **bucketed_tables})
        book._busy, book._bucketed = [], True
        return book

    @cached_property
    def signups(self) -> DataFrame:
        """Accounts with their signup cohort and activation status."""
        signups = channels.signups_with_activation(self.accounts, self.metrics)
        # Without a shuffle in between, one task would hold the buffers for both this join and the caller's aggregation.
        return materialize(signups) if self._bucketed else signups

    @cached_property
    def months(self) -> DataFrame:
        """The account-month fact table, without billing columns."""
        return facts.account_months(
            self.accounts, self.metrics, self._busy, self._bucketed
        )

    @cached_property
    def health(self) -> DataFrame:
        """The published account-month fact table, including billing columns."""
        billing = facts.invoice_monthly(self.invoices)
        return facts.account_monthly_health(
            self.accounts, facts.distinct_metrics(self.metrics), billing
        )

    def totals(self, *dimensions: str) -> DataFrame:
        """Aggregate the additive measures by month and the given dimensions."""
        return monthly_totals(self.months, *dimensions)

    def latest_totals(self, dimension: str) -> DataFrame:
        """Return the latest month's totals per group, plus at least the previous row for each of those groups."""
        return latest_totals(self.accounts, self.metrics, self.latest_month, dimension)

    @cached_property
    def latest_month(self) -> Column:
        """The latest month with metrics for a known account."""
        return facts.latest_month(self.accounts, self.metrics)

    @cached_property
    def current(self) -> DataFrame:
        """The fact rows for the latest month."""
        return facts.build_single_month(
            self.accounts, self.metrics, self.latest_month, self._bucketed
        )

    @cached_property
    def last_active_month(self) -> Column:
        """The latest month in which a known account was active."""
        return facts.latest_month(self.accounts, self.metrics.filter(is_active()))

    @cached_property
    def last_active(self) -> DataFrame:
        """The fact rows for the latest month with an active account."""
        return facts.build_single_month(
            self.accounts, self.metrics, self.last_active_month
        )


class FactBackedBook(Book):
    """A book that reads account-months from a materialized fact table instead of recomputing them."""

    def __init__(self, book: Book, fact_df: DataFrame) -> None:
        super().__init__(book.spark, book.source_dir, **book._tables)
        self._fact = fact_df
        self._tables["raw_monthly_metrics"] = fact_df.select(
            *SCHEMAS["raw_monthly_metrics"].names
        )

    def with_busy_accounts(self) -> Book:
        return self

    @cached_property
    def months(self) -> DataFrame:
        return self._fact.withColumn("month_no", month_number("metric_month"))

    @cached_property
    def current(self) -> DataFrame:
        return self.months.filter(F.col("metric_month") == self.latest_month)
