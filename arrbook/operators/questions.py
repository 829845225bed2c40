"""Queries for the six standard business questions, each reading from a single mart.

Nulls sort as the smallest value, and ties are broken by the mart's key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.operators.channels import CAMPAIGN_KEY
from arrbook.operators.renewals import RENEWAL_GROUP_KEY
from arrbook.operators.risk import riskiest_first
from arrbook.operators.selection import filter_latest_month, with_list_position, top_n


def best_cohorts(retention: DataFrame, offset: int = 6) -> DataFrame:
    """Rank signup cohorts by retention ``offset`` months after signup."""
    cohorts = retention.filter(F.col("months_since_signup") == offset).select(
        "cohort_month", "retention_pct"
    )
    return with_list_position(cohorts, F.desc("retention_pct"), "cohort_month")


def region_exposure(regions: DataFrame) -> DataFrame:
    """Rank regions in the latest month by highest renewal exposure, then lowest utilization."""
    latest = filter_latest_month(regions).select(
        "metric_month",
        "region",
        "arr_usd",
        "avg_utilization_pct",
        "renewal_exposure_usd",
    )
    return with_list_position(
        latest, F.desc("renewal_exposure_usd"), "avg_utilization_pct", "region"
    )


def efficient_channels(efficiency: DataFrame) -> DataFrame:
    """Rank campaigns that acquired accounts by highest 90-day activation rate, then lowest CAC proxy."""
    campaigns = efficiency.filter(F.col("new_accounts") > 0).select(
        *CAMPAIGN_KEY,
        "spend_usd",
        "new_accounts",
        "activated_accounts",
        "cac_proxy_usd",
        "ninety_day_activation_pct",
    )
    return with_list_position(
        campaigns, F.desc("ninety_day_activation_pct"), "cac_proxy_usd", *CAMPAIGN_KEY
    )


def accounts_to_review(scored: DataFrame, count: int = 25) -> DataFrame:
    """Return the ``count`` highest-risk accounts for the customer teams to review."""
    accounts = scored.select(
        "account_id",
        "account_name",
        "region",
        "arr_usd",
        "risk_score",
        "renewal_due_in_days",
    )
    return top_n(accounts, count, *riskiest_first())


def segment_exposure(segments: DataFrame) -> DataFrame:
    """Rank segments in the latest month by highest renewal exposure, then lowest utilization."""
    latest = filter_latest_month(segments).select(
        "metric_month",
        "segment",
        "arr_usd",
        "renewal_exposure_usd",
        "avg_utilization_pct",
        "net_revenue_retention_proxy",
    )
    return with_list_position(
        latest, F.desc("renewal_exposure_usd"), "avg_utilization_pct", "segment"
    )


def renewal_interventions(windows: DataFrame) -> DataFrame:
    """Rank renewal groups by accounts needing intervention in the latest month with an active account."""
    latest = filter_latest_month(windows).select(
        "metric_month",
        *RENEWAL_GROUP_KEY,
        "accounts_due",
        "arr_due_usd",
        "intervention_accounts",
    )
    return with_list_position(
        latest,
        F.desc("intervention_accounts"),
        F.desc("arr_due_usd"),
        *RENEWAL_GROUP_KEY,
    )
