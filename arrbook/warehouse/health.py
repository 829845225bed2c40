"""Incrementally maintain the account-month fact table and its marts, with the same result as a full rebuild.

The fact table is partitioned by month, with its additive totals stored alongside. Only changed months are rewritten,
always from the sources and the latest change per key rather than from stored rows, so a failed step is safe to retry.
Only the marts read the totals, so a rewritten month is marked stale and aggregated once, on the next mart refresh.
"""

from collections.abc import Collection, Mapping
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrbook.book import Book, FactBackedBook
from arrbook.functions.frames import union_by_name
from arrbook.functions.months import date_to_month_label
from arrbook.operators import facts
from arrbook.operators.facts import ACCOUNT_MONTH_KEY
from arrbook.operators.renewals import RENEWAL_GROUP_KEY
from arrbook.operators.totals import monthly_totals
from arrbook.sources import files
from arrbook.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from arrbook.sources.schemas import CORE_SOURCES
from arrbook.sources.scratch import materialize
from arrbook.sources.tables import source_files
from arrbook.warehouse.health_inputs import BucketedInputs, SourceInputs
from arrbook.warehouse.incremental import metrics_target
from arrbook.warehouse.marts import FACT_TABLE, refresh_marts
from arrbook.warehouse.store import Warehouse

_TOTALS_TABLE = "monthly_totals"
# Every monthly partition repeats its account IDs and names, which the default codec compresses poorly.
_FACT_CODEC = "zstd"
_FILES = "files"
_HISTORIES = "histories"
_BILLED = "billed"
_ALL_MONTHS = "all"
_DIGESTS_SCHEMA = "source string, item string, digest decimal(38,0)"


class HealthTarget:
    """Maintains the fact table in ``warehouse``, with its state stored under ``location``.

    Initialization builds the fact table on the first run. On later runs it picks up source changes: late or
    updated accounts, metrics and invoices. A source is scanned for changes only if its files have changed.
    """

    def __init__(
        self, location: str, book: Book, warehouse: Warehouse | None = None
    ) -> None:
        self.location = location
        # List files before reading, so a file that arrives in between is never recorded without being read.
        self._listings = {
            name: source_files(book.spark, book.source_dir, name)
            for name in CORE_SOURCES
        }
        self._book = Book(book.spark, book.source_dir)
        self._inputs: SourceInputs | BucketedInputs = SourceInputs(self._book)
        self._own = Warehouse(book.spark, location)
        self._warehouse = warehouse or self._own
        self._winners = metrics_target(
            self._own.path("winners"), self._book.metrics.limit(0), bucket_by=()
        )
        self._seen = KeyedTable(
            book.spark, self._own.path("sources"), _DIGESTS_SCHEMA, ["source", "item"]
        )
        self._follow_sources()

    def apply(self, version: int, changes: DataFrame) -> None:
        """Apply a change batch, rewriting the months of changed rows and of rows whose lagged values depend on them."""
        self._winners.apply(version, changes)
        metrics = self._metrics()
        changed_rows = self._winners.table.changes(version)
        # Include stale months, since an interrupted write may have deleted their partition directories.
        stored_months = {
            *self._warehouse.month_folders(FACT_TABLE),
            *self._stale_months(),
        } - {_ALL_MONTHS}
        self._rewrite(
            metrics,
            _collect_months(
                facts.find_affected_months(metrics, changed_rows, stored_months)
            ),
        )

    def rows(self) -> DataFrame:
        """Return the fact table as of the last applied batch."""
        fact = self._warehouse.table(FACT_TABLE)
        return fact.select("metric_month", *fact.drop("metric_month").columns)

    def refresh_marts(self) -> None:
        """Refresh the marts, unless nothing has changed since the last refresh."""
        version_key = (
            f"{self._seen.latest_version()}-{self._winners.table.latest_version()}"
        )
        marker_path = self._own.path("published", version_key)
        if not files.exists(self._book.spark, marker_path):
            fact = self.rows()
            self._refresh_totals(fact)
            refresh_marts(
                self._warehouse,
                FactBackedBook(self._book, fact),
                totals=self._own.table(_TOTALS_TABLE),
            )
            files.write_text(self._book.spark, marker_path, "")

    def _follow_sources(self) -> None:
        """Sync the fact table with the sources by comparing per-account and per-month digests to the stored ones."""
        book = self._book
        is_listing = F.col("source") == _FILES
        if self._seen.latest_version() >= 0 and not self._warehouse.is_by_month(
            FACT_TABLE
        ):
            # A full refresh has overwritten the fact table, so invalidate the file digests to force a rebuild.
            self._record(
                self._seen.read()
                .filter(is_listing)
                .withColumn(TOMBSTONE_COLUMN, F.lit(True))
            )
        stored_digests = self._seen.read()
        listing_digests = union_by_name(
            _compute_digests(listing, {_FILES: F.lit(name)})
            for name, listing in self._listings.items()
        )
        current, previous = (
            {row.item: row.digest for row in df.collect()}
            for df in (listing_digests, stored_digests.filter(is_listing))
        )
        changed_sources = [
            name
            for name in CORE_SOURCES
            if not previous or current.get(name) != previous.get(name)
        ]
        if not changed_sources:
            return

        digest_keys = {
            "raw_accounts": {"raw_accounts": F.col("account_id")},
            "raw_monthly_metrics": {
                "raw_monthly_metrics": F.col("metric_month"),
                _HISTORIES: F.col("account_id"),
            },
            "raw_invoices": {"raw_invoices": date_to_month_label("invoice_date")},
        }
        digest_keys = {
            name: keys for name, keys in digest_keys.items() if name in changed_sources
        }
        old_digests = stored_digests.filter(
            F.col("source").isin(
                _FILES, *(kind for keys in digest_keys.values() for kind in keys)
            )
        )
        if not previous:
            # A rebuild needs per-account row counts to detect skew, so compute them in the same scan.
            digest_keys["raw_invoices"][_BILLED] = F.col("account_id")
        new_digests = union_by_name(
            [
                listing_digests,
                *(
                    _compute_digests(book.table(name), keys)
                    for name, keys in digest_keys.items()
                ),
            ]
        )
        if previous:
            digest_changes = materialize(_diff_digests(new_digests, old_digests))
            metrics = self._metrics()
            self._rewrite(metrics, _find_changed_months(digest_changes, metrics))
        else:
            new_digests = materialize(new_digests)
            digest_changes = _diff_digests(
                new_digests.filter(F.col("source") != _BILLED), old_digests
            )
            self._rebuild(new_digests)
        self._record(digest_changes)

    def _record(self, digests: DataFrame) -> None:
        self._seen.commit(self._seen.latest_version() + 1, digests)

    def _metrics(self) -> DataFrame:
        return self._inputs.metrics(self._winners.table.read())

    def _rebuild(self, digests: DataFrame) -> None:
        """Rebuild the whole fact table. A subsequent backlog may affect every month, so it reuses the bucketed inputs."""
        self._inputs = BucketedInputs(
            self._book, _row_counts(digests, _HISTORIES), _row_counts(digests, _BILLED)
        )
        self._mark_stale([_ALL_MONTHS])
        self._warehouse.replace_by_month(
            FACT_TABLE, self._inputs.health(self._metrics()), compression=_FACT_CODEC
        )

    def _rewrite(self, metrics: DataFrame, months: Collection[str]) -> None:
        """Recompute and overwrite the given month partitions of the fact table."""
        if not months:
            return
        self._mark_stale(months)
        _overwrite_months(
            self._warehouse,
            FACT_TABLE,
            self._inputs.health(metrics, months),
            months,
            compression=_FACT_CODEC,
        )

    def _refresh_totals(self, fact: DataFrame) -> None:
        stale_months = self._stale_months()
        if _ALL_MONTHS in stale_months:
            self._own.replace_by_month(
                _TOTALS_TABLE, monthly_totals(fact, *RENEWAL_GROUP_KEY)
            )
        elif stale_months:
            totals = monthly_totals(
                fact.filter(F.col("metric_month").isin(stale_months)),
                *RENEWAL_GROUP_KEY,
            )
            _overwrite_months(self._own, _TOTALS_TABLE, totals, stale_months)

    def _mark_stale(self, months: Collection[str]) -> None:
        """Mark months as stale. Call before rewriting them, so their totals are recomputed even if this run fails."""
        marker_dir = self._stale_folder()
        for month in set(months) - set(self._stale_months()):
            files.write_text(
                self._book.spark, files.join(marker_dir, quote(month, safe="")), ""
            )

    def _stale_months(self) -> list[str]:
        return [
            unquote(name)
            for name in files.list_entry_names(self._book.spark, self._stale_folder())
        ]

    def _stale_folder(self) -> str:
        """Return the marker directory: one empty file per month rewritten since the last mart refresh, or one for all."""
        return self._own.path(
            "stale",
            str(
                len(
                    files.list_entry_names(
                        self._book.spark, self._own.path("published")
                    )
                )
            ),
        )


def _overwrite_months(
    warehouse: Warehouse,
    table_name: str,
    rows: DataFrame,
    months: Collection[str],
    **options: str,
) -> None:
    """Overwrite month partitions with ``rows``. A partition whose files are unchanged got no rows and is cleared."""
    files_before = warehouse.month_files(table_name, months)
    written_df = warehouse.replace_months(table_name, rows, **options)
    files_after = warehouse.month_files(table_name, months)
    for month in months:
        if files_after.get(month) == files_before.get(month):
            warehouse.clear_month(table_name, month, like=written_df)


def _find_changed_months(digest_changes: DataFrame, metrics: DataFrame) -> list[str]:
    """Return the months with changed metrics or invoices, and those in which a changed account has a row.

    A change to an account's metrics also affects the lagged values of its next row, however many months later.
    """

    def get_changed_keys(*sources: str) -> DataFrame:
        return digest_changes.filter(F.col("source").isin(*sources)).select("item")

    months = get_changed_keys("raw_monthly_metrics", "raw_invoices")
    accounts = get_changed_keys("raw_accounts").toDF("account_id")
    if changed_metric_months := _collect_months(
        get_changed_keys("raw_monthly_metrics")
    ):
        candidate_keys = (
            get_changed_keys(_HISTORIES)
            .select("item", F.explode(F.lit(changed_metric_months)))
            .toDF(*ACCOUNT_MONTH_KEY)
        )
        months = months.union(facts.find_affected_months(metrics, candidate_keys))
    if not accounts.isEmpty():
        account_months = metrics.select(*ACCOUNT_MONTH_KEY).distinct()
        months = months.union(
            account_months.join(accounts, "account_id").select("metric_month")
        )
    return _collect_months(months)


def _compute_digests(rows: DataFrame, keys_by_kind: Mapping[str, Column]) -> DataFrame:
    """Compute an order-independent digest and a row count per key value, for all grouping keys in one pass.

    Spark's hash skips nulls, so a null indicator for each column is hashed as well.
    """
    row_hash = F.xxhash64(
        *rows.columns, *(F.isnull(name) for name in rows.columns)
    ).cast("decimal(28,0)")
    hashed = rows.select(
        row_hash.alias("row_hash"),
        *(key.alias(kind) for kind, key in keys_by_kind.items()),
    )
    grouped = hashed.unpivot("row_hash", list(keys_by_kind), "source", "item").groupBy(
        "source", "item"
    )
    return grouped.agg(F.sum("row_hash").alias("digest"), F.count("*").alias("count"))


def _row_counts(digests: DataFrame, kind: str) -> DataFrame:
    """Return the row count per account from the digests of ``kind``, which must be keyed by account ID."""
    return digests.filter(F.col("source") == kind).select(
        F.col("item").alias("account_id"), "count"
    )


def _diff_digests(new_digests: DataFrame, old_digests: DataFrame) -> DataFrame:
    """Return new and changed digests, plus tombstones for deleted ones."""
    grouped = union_by_name(
        [new_digests, old_digests.withColumnRenamed("digest", "old")]
    ).groupBy("source", "item")
    compared = grouped.agg(F.max("digest").alias("digest"), F.max("old").alias("old"))
    return compared.filter(~F.col("digest").eqNullSafe(F.col("old"))).withColumn(
        TOMBSTONE_COLUMN, F.isnull("digest")
    )


def _collect_months(months: DataFrame) -> list[str]:
    """Collect the distinct non-null months of a single-column DataFrame. Months are few enough to fit on the driver."""
    return [row[0] for row in months.dropna().distinct().collect()]
