"""Define the keys and sort order of the seven data marts, and build, store and export them."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrbook.book import Book
from arrbook.concurrency import run_concurrently_by_name, run_concurrently
from arrbook.functions.frames import union_by_name
from arrbook.operators import channels, cohorts, renewals, revenue, risk, scorecards
from arrbook.operators.selection import row_key
from arrbook.sources import csv_files
from arrbook.sources.scratch import materialize
from arrbook.warehouse.store import Warehouse

FACT_TABLE = "account_monthly_health"

Marts = Mapping[str, DataFrame]


@dataclass(frozen=True)
class MartLayout:
    """A mart's key, the control-total column used to verify a complete write, and its sort order (default: key)."""

    key: tuple[str, ...]
    control_column: str
    order: Callable[[], list[Column]] | None = None


MARTS = {
    "cohort_retention": MartLayout(
        ("cohort_month", "metric_month"), "retained_accounts"
    ),
    "revenue_bridge": MartLayout(("metric_month",), "ending_arr_usd"),
    "region_scorecard": MartLayout(("metric_month", "region"), "arr_usd"),
    "segment_performance": MartLayout(("metric_month", "segment"), "arr_usd"),
    "channel_efficiency": MartLayout(tuple(channels.CAMPAIGN_KEY), "spend_usd"),
    "renewal_windows": MartLayout(
        ("metric_month", *renewals.RENEWAL_GROUP_KEY), "arr_due_usd"
    ),
    "at_risk_accounts": MartLayout(
        ("account_id",), "arr_usd", order=risk.riskiest_first
    ),
}

# Marts derived from monthly totals, mapped to the dimensions those totals must be grouped by.
_DIMENSIONS = {
    "revenue_bridge": [],
    "region_scorecard": ["region"],
    "segment_performance": ["segment"],
    "renewal_windows": renewals.RENEWAL_GROUP_KEY,
}


def store_fact(warehouse: Warehouse, health: DataFrame) -> DataFrame:
    """Overwrite the account-month fact table and return the stored table.

    Each file is sorted by month, so a month filter skips most of its data. Partitioning by month would either
    multiply the file count by the number of months or require another shuffle.
    """
    return warehouse.replace(FACT_TABLE, health.sortWithinPartitions("metric_month"))


def build_mart(name: str, book: Book, totals: DataFrame | None = None) -> DataFrame:
    """Build the named mart. Pass ``totals`` to reuse precomputed monthly totals."""
    if name == "cohort_retention":
        return cohorts.cohort_retention(book.accounts, book.metrics)
    if name == "channel_efficiency":
        return channels.channel_efficiency(book.signups, book.spend)
    if name == "at_risk_accounts":
        return risk.at_risk_accounts(book.current)
    builders = {
        "revenue_bridge": revenue.revenue_bridge,
        "region_scorecard": scorecards.region_scorecard,
        "segment_performance": scorecards.segment_performance,
        "renewal_windows": renewals.renewal_windows,
    }
    return builders[name](book.totals(*_DIMENSIONS[name]) if totals is None else totals)


def refresh_mart(
    warehouse: Warehouse, book: Book, name: str, totals: DataFrame | None = None
) -> DataFrame:
    """Rebuild and overwrite one mart, and return the stored table."""
    return warehouse.replace(name, build_mart(name, book, totals))


def refresh_marts(
    warehouse: Warehouse,
    book: Book,
    names: Iterable[str] = MARTS,
    totals: DataFrame | None = None,
) -> Marts:
    """Rebuild and overwrite the named marts, and return the stored tables.

    The aggregate marts share one scan of the fact table, or skip it if monthly ``totals`` are provided. When all
    marts are built from the sources, the other three also reuse that scan's shuffle by account.
    """
    spark = warehouse.spark
    requested_names = list(names)
    aggregate_names = [name for name in requested_names if name in _DIMENSIONS]
    use_shared_scan = totals is None and len(aggregate_names) > 1
    if use_shared_scan:
        book = book.with_busy_accounts()
        if set(requested_names) == set(MARTS):
            book = book.in_account_buckets()

    def refresh_aggregate_marts() -> Marts:
        dimensions = sorted(
            {dimension for name in aggregate_names for dimension in _DIMENSIONS[name]}
        )
        shared_totals = (
            materialize(book.totals(*dimensions)) if use_shared_scan else totals
        )
        return run_concurrently_by_name(
            spark,
            aggregate_names,
            lambda name: refresh_mart(warehouse, book, name, shared_totals),
        )

    def refresh_other_marts() -> Marts:
        other_names = [name for name in requested_names if name not in aggregate_names]
        return run_concurrently_by_name(
            spark, other_names, lambda name: refresh_mart(warehouse, book, name)
        )

    aggregate_marts, other_marts = run_concurrently(
        spark, refresh_aggregate_marts, refresh_other_marts
    )
    return {**aggregate_marts, **other_marts}


def load_or_build_marts(
    warehouse: Warehouse, book: Book, names: Iterable[str] = MARTS
) -> Marts:
    """Load the stored marts, building only missing ones. Existing marts trigger no rewrite or source read."""
    requested_names = list(names)
    built_marts = refresh_marts(
        warehouse, book, [name for name in requested_names if not warehouse.has(name)]
    )
    return {
        name: built_marts[name] if name in built_marts else warehouse.table(name)
        for name in requested_names
    }


def reporting_month(marts: Marts) -> Column:
    """Return the reporting month, the latest month in the region scorecard, as a scalar subquery."""
    return marts["region_scorecard"].agg(F.max("metric_month")).scalar()


def export_marts(warehouse: Warehouse, marts: Marts) -> None:
    """Overwrite each mart's CSV export, with rows in the mart's sort order across all part files."""

    def export_mart(name: str) -> None:
        layout = MARTS[name]
        sorted_df = marts[name].orderBy(
            *(layout.order() if layout.order else layout.key)
        )
        csv_files.write_csv(sorted_df, warehouse.csv_folder(name))

    run_concurrently_by_name(warehouse.spark, marts, export_mart)


def exported_records(warehouse: Warehouse, marts: Marts) -> DataFrame:
    """Read back the marts' CSV exports and return the record number and key of every record."""

    def read_records(name: str) -> DataFrame:
        exported_df = csv_files.read_csv(
            warehouse.spark, warehouse.csv_folder(name), marts[name].schema
        )
        key = row_key(MARTS[name].key).alias("row_key")
        return exported_df.select(
            F.lit(name).alias("mart_name"), key, *csv_files.record_position_columns()
        )

    numbered_df = csv_files.with_record_numbers(
        union_by_name(map(read_records, marts)), folder="mart_name"
    )
    return numbered_df.select("mart_name", "record_no", "row_key")
