"""Account risk queries."""

from pyspark.sql import DataFrame, SparkSession

from arrbook.book import Book
from arrbook.operators import questions, risk, watchlists
from arrbook.plans.catalog import query
from arrbook.warehouse.marts import refresh_mart
from arrbook.warehouse.store import Warehouse


@query
def at_risk_accounts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of risk scores for all accounts that are active in the latest month."""
    return refresh_mart(
        Warehouse(spark, output_dir), Book(spark, source_dir), "at_risk_accounts"
    )


@query
def accounts_to_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 25 highest-priority accounts for the customer teams to review."""
    return questions.accounts_to_review(
        risk.at_risk_accounts(Book(spark, source_dir).current)
    )


@query
def risk_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten highest-risk accounts with all their risk signals."""
    return watchlists.risk_queue(risk.at_risk_accounts(Book(spark, source_dir).current))


@query
def risk_score_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each active account-month's risk score and its five components, to explain scores and track trends."""
    return risk.risk_score_history(Book(spark, source_dir).months)


@query
def risk_score_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest historical risk scores against churn in the following three months."""
    book = Book(spark, source_dir)
    return risk.risk_score_backtest(book.months, book.latest_month)


@query
def risk_ticket_themes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each scored account's recent tickets and their most frequent theme."""
    book = Book(spark, source_dir)
    tickets = book.table("raw_support_tickets")
    return risk.risk_ticket_themes(
        risk.at_risk_accounts(book.current), tickets, book.latest_month
    )


@query
def risk_feature_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the key features that each scored account has not used recently."""
    book = Book(spark, source_dir)
    events = book.table("raw_usage_events")
    features = book.table("product_features")
    return risk.risk_feature_gaps(
        risk.at_risk_accounts(book.current), events, features, book.latest_month
    )


@query
def usage_decline_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts whose active seats fell for three consecutive months, a gradual decline the risk score misses."""
    return risk.usage_decline_alerts(Book(spark, source_dir).months)
