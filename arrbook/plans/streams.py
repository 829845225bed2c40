"""Streaming job entry points. Each backfills from its stored source table until it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.plans.catalog import query
from arrbook.streaming.billing import InvoiceTotals
from arrbook.streaming.feeds import backfill
from arrbook.streaming.revenue import LiveBridge
from arrbook.streaming.risk import InterventionAlerts, LiveRiskScores
from arrbook.streaming.support import TicketVolumeAlerts
from arrbook.streaming.usage import DailyUsage, UsageSessions
from arrbook.warehouse.store import STREAMS, Warehouse


@query
def stream_invoice_monthly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain account-month billing totals, handling late and duplicate invoices."""
    location = Warehouse(spark, output_dir).path(STREAMS, "invoice_monthly")
    return backfill(InvoiceTotals(spark, location), Book(spark, source_dir))


@query
def stream_revenue_bridge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the revenue bridge from monthly metrics that may arrive out of order."""
    book = Book(spark, source_dir)
    location = Warehouse(spark, output_dir).path(STREAMS, "revenue_bridge")
    return backfill(LiveBridge(spark, location, book.accounts), book)


@query
def stream_account_risk(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each account's latest risk score from the metrics change feed."""
    book = Book(spark, source_dir)
    location = Warehouse(spark, output_dir).path(STREAMS, "account_risk")
    return backfill(LiveRiskScores(spark, location, book.accounts, book.metrics), book)


@query
def stream_intervention_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert once for each account-month with warning signals within 90 days of renewal."""
    book = Book(spark, source_dir)
    location = Warehouse(spark, output_dir).path(STREAMS, "interventions")
    return backfill(InterventionAlerts(spark, location, book.accounts), book)


@query
def stream_ticket_pressure(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert as soon as an account reaches the intervention threshold of eight tickets in a month."""
    location = Warehouse(spark, output_dir).path(STREAMS, "ticket_pressure")
    return backfill(TicketVolumeAlerts(spark, location), Book(spark, source_dir))


@query
def stream_daily_usage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily engagement per region and product area, with a count of late events."""
    book = Book(spark, source_dir)
    location = Warehouse(spark, output_dir).path(STREAMS, "daily_usage")
    return backfill(
        DailyUsage(spark, location, book.accounts, book.table("product_features")), book
    )


@query
def stream_usage_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's product events as they arrive."""
    location = Warehouse(spark, output_dir).path(STREAMS, "usage_sessions")
    return backfill(UsageSessions(spark, location), Book(spark, source_dir))
