"""Annual recurring revenue (ARR) queries."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.concurrency import run_concurrently_by_name
from arrbook.operators import changes, concentration, facts, families, revenue
from arrbook.plans.catalog import query
from arrbook.warehouse.marts import build_mart, refresh_mart
from arrbook.warehouse.store import Warehouse


@query
def arr_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each account's monthly ARR change as new, expansion, contraction or churn."""
    return revenue.arr_movements(Book(spark, source_dir).months)


@query
def revenue_bridge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of monthly new, expansion, contraction, churn and ending ARR."""
    return refresh_mart(
        Warehouse(spark, output_dir), Book(spark, source_dir), "revenue_bridge"
    )


@query
def revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly gross and net revenue retention."""
    return revenue.revenue_retention(
        build_mart("revenue_bridge", Book(spark, source_dir))
    )


@query
def annual_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute year-over-year gross and net revenue retention per segment for the same set of accounts."""
    book = Book(spark, source_dir)
    return revenue.annual_revenue_retention(book.months, book.latest_month)


@query
def growth_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each region and segment grows by acquisition or expansion, or masks churn with new business."""
    return revenue.growth_mix(Book(spark, source_dir).totals("region", "segment"))


@query
def seat_price_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each segment's net expansion into seat count and price-per-seat effects."""
    return revenue.seat_price_split(Book(spark, source_dir).months)


@query
def arr_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how concentrated each month's ARR is in its largest accounts."""
    return concentration.arr_concentration(Book(spark, source_dir).months)


@query
def family_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the revenue bridge with accounts rolled up to the root of their corporate hierarchy."""
    book = Book(spark, source_dir)
    roots = families.resolve_account_roots(
        book.accounts, book.table("raw_account_links")
    )
    return families.family_revenue_bridge(roots, book.metrics)


@query
def bridge_restatement(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``revenue_bridge_published`` and ``revenue_bridge_restated``, and compare every measure."""
    book = Book(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    base_metrics = facts.distinct_metrics(book.metrics)
    metrics_by_version = {
        "published": base_metrics,
        "restated": changes.apply_metric_changes(
            base_metrics, book.table("raw_metric_changes")
        ),
    }

    def write_bridge(version: str) -> DataFrame:
        movements = revenue.arr_movements(
            facts.build_account_months(book.accounts, metrics_by_version[version])
        )
        return warehouse.replace(
            f"revenue_bridge_{version}", revenue.revenue_bridge(movements)
        )

    return revenue.compare_bridges(
        **run_concurrently_by_name(spark, metrics_by_version, write_bridge)
    )
