"""Inputs for building the fact table: either the raw sources or copies of them bucketed by account."""

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrbook.book import Book
from arrbook.concurrency import run_concurrently
from arrbook.functions.numbers import total
from arrbook.operators import facts
from arrbook.operators.facts import ACCOUNT_MONTH_KEY
from arrbook.operators.lookups import (
    MAX_BROADCAST_ROWS,
    SKEW_THRESHOLD_ROWS,
    split_by_hot_keys,
)
from arrbook.sources.scratch import BucketedScratchTable, materialize

# Each task sorts the account-month rows of one bucket and writes one file per month.
MIN_BUCKET_ROWS, MAX_BUCKET_ROWS = 50_000, 500_000


class SourceInputs:
    """Inputs read directly from the sources. Cheap for a few months as there is no setup, but every use reshuffles."""

    def __init__(self, book: Book) -> None:
        self._book = book
        self.accounts = book.accounts

    def metrics(self, latest_changes: DataFrame) -> DataFrame:
        """Return the metrics with the latest changes applied. Deduplicates only when the join requires a shuffle."""
        latest_changes = materialize(latest_changes)
        metrics = self._book.metrics
        if latest_changes.count() <= MAX_BROADCAST_ROWS:
            unchanged = metrics.join(
                F.broadcast(latest_changes.select(*ACCOUNT_MONTH_KEY)),
                ACCOUNT_MONTH_KEY,
                "left_anti",
            )
        else:
            unchanged = facts.distinct_metrics(metrics).join(
                latest_changes, ACCOUNT_MONTH_KEY, "left_anti"
            )
        return unchanged.unionByName(
            latest_changes.filter(~F.col("is_deleted")).select(*metrics.columns)
        )

    def health(self, metrics: DataFrame, months: Collection[str]) -> DataFrame:
        """Return the fact rows for the given months, rebalanced for a write partitioned by month."""
        health_df = facts.build_health_for_months(
            self.accounts, metrics, self._book.invoices, months
        )
        return health_df.hint("rebalance", "metric_month")


class BucketedInputs:
    """Accounts, metrics and monthly billing, shuffled once and co-bucketed by account.

    The fact table can then be rebuilt any number of times, shuffling only the changes.
    ``metric_counts`` and ``invoice_counts`` hold the row ``count`` per ``account_id`` in the respective source.
    """

    def __init__(
        self, book: Book, metric_counts: DataFrame, invoice_counts: DataFrame
    ) -> None:
        row_count = metric_counts.agg(total("count")).first()[0]
        cores = book.spark.sparkContext.defaultParallelism
        self._book = book
        self._buckets = max(
            math.ceil(row_count / MAX_BUCKET_ROWS),
            min(row_count // MIN_BUCKET_ROWS, cores),
            1,
        )
        self._revisions = self._new_step()
        self._revision = 0
        # Only duplicates can skew an account's metrics. If no account is skewed, the hot-key scan skips every file.
        hot_key_counts = metric_counts.filter(F.col("count") > SKEW_THRESHOLD_ROWS)
        self.accounts, self._billing, _ = run_concurrently(
            book.spark,
            lambda: self._new_step().append(self._dealt(book.accounts)),
            lambda: self._new_step().append(
                self._merged(book.invoices, invoice_counts, facts.invoice_monthly)
            ),
            lambda: self._revise(
                self._merged(book.metrics, hot_key_counts, facts.distinct_metrics),
                is_deleted=F.lit(False),
            ),
        )

    def metrics(self, latest_changes: DataFrame) -> DataFrame:
        """Return the deduplicated metrics with the latest changes applied."""
        revisions = self._revise(self._dealt(latest_changes), F.col("is_deleted"))
        value_columns = revisions.drop(*ACCOUNT_MONTH_KEY, "revision").columns
        latest = revisions.groupBy(*ACCOUNT_MONTH_KEY).agg(
            *(F.max_by(name, "revision").alias(name) for name in value_columns)
        )
        return latest.filter(~F.col("is_deleted")).select(*self._book.metrics.columns)

    def health(
        self, metrics: DataFrame, months: Collection[str] | None = None
    ) -> DataFrame:
        """Return the fact rows for the given months (all by default), preserving the bucketing."""
        if months is None:
            return facts.account_monthly_health(
                self.accounts, metrics, self._billing, bucketed=True
            )
        return facts.build_health_for_months(
            self.accounts, metrics, self._book.invoices, months, self._billing
        )

    def _revise(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        """Append metric rows as a new revision and return all revisions."""
        self._revision += 1
        metadata_columns = is_deleted.alias("is_deleted"), F.lit(self._revision).alias(
            "revision"
        )
        return self._revisions.append(
            df.select(*self._book.metrics.columns, *metadata_columns)
        )

    def _merged(
        self,
        df: DataFrame,
        key_counts: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Aggregate to one row per account-month. Hot keys are aggregated before repartitioning to avoid skew."""
        regular_df, hot_df = split_by_hot_keys(df, "account_id", key_counts)
        return aggregate(self._dealt(regular_df)).unionByName(
            self._dealt(aggregate(hot_df))
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, "account_id")

    def _new_step(self) -> BucketedScratchTable:
        return BucketedScratchTable(self._book.spark, "account_id", self._buckets)
