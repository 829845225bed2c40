"""Region and segment scorecard queries."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.operators import questions, scorecards, watchlists
from arrbook.operators.totals import monthly_totals
from arrbook.plans.catalog import query
from arrbook.warehouse.marts import refresh_mart
from arrbook.warehouse.store import Warehouse


@query
def region_scorecard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the mart of monthly accounts, ARR, engagement and renewal exposure per region."""
    return refresh_mart(
        Warehouse(spark, output_dir), Book(spark, source_dir), "region_scorecard"
    )


@query
def segment_performance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the mart of monthly accounts, ARR, engagement and renewal exposure per segment."""
    return refresh_mart(
        Warehouse(spark, output_dir), Book(spark, source_dir), "segment_performance"
    )


@query
def region_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all regions for the latest month, sorted by highest renewal exposure and lowest utilization."""
    totals = monthly_totals(Book(spark, source_dir).current, "region")
    return questions.region_exposure(scorecards.region_scorecard(totals))


@query
def segment_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all segments for the latest month, sorted by highest renewal exposure."""
    totals = Book(spark, source_dir).latest_totals("segment")
    return questions.segment_exposure(scorecards.segment_performance(totals))


@query
def region_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full scorecard for the six regions on the watchlist."""
    totals = Book(spark, source_dir).latest_totals("region")
    return watchlists.region_watchlist(scorecards.region_scorecard(totals))


@query
def segment_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full scorecard for the six segments on the watchlist."""
    totals = Book(spark, source_dir).latest_totals("segment")
    return watchlists.segment_watchlist(scorecards.segment_performance(totals))


@query
def scorecard_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate accounts, ARR and exposure by each account's point-in-time region and segment."""
    book = Book(spark, source_dir)
    return scorecards.scorecard_as_of(book.months, book.table("raw_account_changes"))


@query
def scorecard_cube(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly metrics for every combination of region, segment and channel, for BI tools."""
    cube = scorecards.scorecard_cube(
        Book(spark, source_dir).totals(*scorecards.CUBE_DIMENSIONS)
    )
    return Warehouse(spark, output_dir).replace("scorecard_cube", cube)
