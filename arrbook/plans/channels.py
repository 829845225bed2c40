"""Acquisition channel queries for marketing."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.operators import channels, questions, watchlists
from arrbook.plans.catalog import query
from arrbook.warehouse.marts import build_mart, refresh_mart
from arrbook.warehouse.store import Warehouse


@query
def channel_efficiency(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of spend, signups, activation and acquisition cost per month, region and channel."""
    return refresh_mart(
        Warehouse(spark, output_dir), Book(spark, source_dir), "channel_efficiency"
    )


@query
def channel_acquisitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute signups and mean initial ARR per month, region and channel, including those with no spend."""
    return channels.channel_acquisitions(Book(spark, source_dir).accounts)


@query
def channel_activations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count accounts reaching healthy seat utilization in their first three months, per month, region and channel."""
    return channels.channel_activations(Book(spark, source_dir).signups)


@query
def marketing_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate spend, leads and qualified leads per month, region and channel."""
    return channels.marketing_rollup(Book(spark, source_dir).spend)


@query
def efficient_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all campaigns with signups by highest activation rate, then lowest cost."""
    return questions.efficient_channels(
        build_mart("channel_efficiency", Book(spark, source_dir))
    )


@query
def channel_focus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top eight campaigns that meet the signup threshold, by recency, then activation rate."""
    return watchlists.channel_focus(
        build_mart("channel_efficiency", Book(spark, source_dir))
    )


@query
def rolling_channel_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and rank channel activation rates over a rolling three-cohort window."""
    return channels.rolling_channel_activation(Book(spark, source_dir).signups)


@query
def marketing_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the quarterly funnel from spend to activated accounts per channel."""
    book = Book(spark, source_dir)
    return channels.marketing_funnel(book.signups, book.spend)


@query
def channel_long_term_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare channels by the health of their accounts one year after signup."""
    book = Book(spark, source_dir)
    return channels.channel_long_term_health(book.accounts, book.metrics)


@query
def channel_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each campaign's payback period: the months until billing from its signups covers its spend."""
    book = Book(spark, source_dir)
    return channels.channel_payback(book.accounts, book.invoices, book.spend)


@query
def spend_response_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit monthly signups against spend for each region and channel."""
    book = Book(spark, source_dir)
    return channels.spend_response_fit(book.accounts, book.spend)
