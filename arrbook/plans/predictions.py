"""Queries that train and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.book import Book
from arrbook.models import (
    churn,
    forecast,
    payments,
    profiles,
    ticket_themes,
    ticket_topics,
)
from arrbook.operators.risk import at_risk_accounts
from arrbook.plans.catalog import query
from arrbook.sources.scratch import materialize
from arrbook.warehouse.store import MODELS, Warehouse


@query
def churn_prediction(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model of three-month churn probability, and score the last nine months with it."""
    book = Book(spark, source_dir)
    model_path = Warehouse(spark, output_dir).path(MODELS, "churn")
    examples = materialize(churn.churn_examples(book.months, book.latest_month))
    churn.train_churn_model(examples, model_path)
    return churn.predict_churn(examples, model_path)


@query
def churn_signal_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how strongly each rule-based risk and intervention signal is associated with later churn."""
    book = Book(spark, source_dir)
    return churn.churn_signal_weights(book.months, book.latest_month)


@query
def account_health_clusters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the active accounts into five health profiles, and write a summary of each cluster."""
    clustered = profiles.cluster_accounts(
        at_risk_accounts(Book(spark, source_dir).current)
    )
    summaries = Warehouse(spark, output_dir).replace(
        "health_profiles", profiles.summarize_clusters(clustered)
    )
    return profiles.compute_centroid_distances(clustered, summaries)


@query
def arr_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast six months of ARR per region and segment, with actuals for the first three."""
    return forecast.forecast_arr(Book(spark, source_dir).months)


@query
def payment_delay_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict days to pay for each recent invoice."""
    book = Book(spark, source_dir)
    return payments.predict_payment_delays(book.accounts, book.invoices)


@query
def ticket_theme_classification(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier on agent-assigned themes, and predict a theme for each new or unlabelled ticket."""
    labelled, tickets_to_score = ticket_themes.split_tickets(
        Book(spark, source_dir).table("raw_support_tickets")
    )
    training = materialize(labelled)
    if training.isEmpty():
        return tickets_to_score.select(
            "ticket_id", "theme", F.lit(None).cast("string").alias("predicted_theme")
        )
    model_path = Warehouse(spark, output_dir).path(MODELS, "ticket_themes")
    ticket_themes.train_theme_model(training, model_path)
    return ticket_themes.predict_themes(tickets_to_score, model_path)


@query
def ticket_topic_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find recurring topics in high-risk accounts' tickets and messages that agent-assigned themes do not cover."""
    book = Book(spark, source_dir)
    messages = (
        book.table("raw_ticket_messages") if book.has("raw_ticket_messages") else None
    )
    return ticket_topics.discover_topics(
        at_risk_accounts(book.current), book.table("raw_support_tickets"), messages
    )
