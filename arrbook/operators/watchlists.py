"""KPIs and top-N lists for the reports. Nulls sort last in both ascending and descending order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrbook.functions.numbers import total
from arrbook.operators.channels import CAMPAIGN_KEY
from arrbook.operators.renewals import RENEWAL_GROUP_KEY
from arrbook.operators.risk import riskiest_first
from arrbook.operators.selection import filter_latest_month, top_with_ties, top_n

# Maps each KPI to the source column that is summed over the latest month.
_KPI_COLUMNS = {
    "active_accounts": "active_accounts",
    "current_arr_usd": "arr_usd",
    "renewal_exposure_usd": "renewal_exposure_usd",
    "latest_new_arr_usd": "new_arr_usd",
    "latest_churn_arr_usd": "churn_arr_usd",
}


def kpi_summary(totals: DataFrame) -> DataFrame:
    """Return one row with the latest month's KPIs and the all-time distinct region and segment counts.

    ``totals`` must hold additive monthly measures covering all accounts, such as the output of
    :func:`arrbook.operators.totals.monthly_totals`. The result is empty if there are no monthly totals.
    """
    dimensions = ("metric_month", "region", "segment")
    subtotals = totals.groupingSets([[name] for name in dimensions], *dimensions).agg(
        *(total(column).alias(name) for name, column in _KPI_COLUMNS.items())
    )
    summary = subtotals.agg(
        F.max("metric_month").alias("latest_month"),
        F.count("region").alias("regions_tracked"),
        F.count("segment").alias("segments_tracked"),
        *(F.max_by(name, "metric_month").alias(name) for name in _KPI_COLUMNS),
    )
    return summary.filter(F.col("latest_month").isNotNull())


def region_watchlist(scorecard: DataFrame, count: int = 6) -> DataFrame:
    """Return the latest month's top regions by highest renewal exposure, then lowest utilization."""
    return _top_by_exposure(scorecard, "region", count)


def segment_watchlist(scorecard: DataFrame, count: int = 6) -> DataFrame:
    """Return the latest month's top segments by highest renewal exposure, then lowest utilization."""
    return _top_by_exposure(scorecard, "segment", count)


def cohort_focus(
    retention: DataFrame, count: int = 5, offsets: Sequence[int] = (12, 9, 6)
) -> DataFrame:
    """Return the lowest-retention cohorts at the first of ``offsets`` that any cohort has reached."""
    offset = F.col("months_since_signup")
    offset_priority = F.array_position(F.lit(list(offsets)), offset)
    candidates = top_with_ties(retention.filter(offset.isin(*offsets)), offset_priority)
    return top_n(candidates, count, *_asc_nulls_last(["retention_pct", "cohort_month"]))


def channel_focus(efficiency: DataFrame, count: int = 8) -> DataFrame:
    """Return the top campaigns that meet the signup threshold, by most recent month, then highest activation rate."""
    return top_n(
        _filter_eligible_campaigns(efficiency),
        count,
        F.desc("cohort_month"),
        *_activation_sort_order(),
    )


def top_channel(efficiency: DataFrame) -> DataFrame:
    """Return the campaign with the highest activation rate of any month, among those meeting the signup threshold."""
    return top_n(_filter_eligible_campaigns(efficiency), 1, *_activation_sort_order())


def renewal_focus(
    renewal_windows: DataFrame, month: Column, count: int = 10
) -> DataFrame:
    """Return the renewal groups with the most ARR due in ``month``."""
    sort_cols = [
        F.desc("arr_due_usd"),
        F.desc("intervention_accounts"),
        *_asc_nulls_last(RENEWAL_GROUP_KEY),
    ]
    return top_n(
        renewal_windows.filter(F.col("metric_month") == month), count, *sort_cols
    )


def top_renewal_group(renewal_windows: DataFrame, month: Column) -> DataFrame:
    """Return the renewal group with the most accounts needing intervention in ``month``."""
    sort_cols = [
        F.desc("intervention_accounts"),
        F.desc("arr_due_usd"),
        *_asc_nulls_last(RENEWAL_GROUP_KEY),
    ]
    return top_n(renewal_windows.filter(F.col("metric_month") == month), 1, *sort_cols)


def risk_queue(scored_accounts: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-risk accounts with all their risk signals."""
    return top_n(scored_accounts, count, *riskiest_first())


def latest_bridge(bridge: DataFrame) -> DataFrame:
    """Return the revenue bridge row for the latest month."""
    return top_n(bridge, 1, F.desc("metric_month"))


def _top_by_exposure(scorecard: DataFrame, dimension: str, count: int) -> DataFrame:
    sort_cols = [
        F.desc("renewal_exposure_usd"),
        *_asc_nulls_last(["avg_utilization_pct", dimension]),
    ]
    return top_n(filter_latest_month(scorecard), count, *sort_cols)


def _filter_eligible_campaigns(efficiency: DataFrame) -> DataFrame:
    """Keep campaigns with at least two signups, falling back to those with one signup if none qualify."""
    signups = F.col("new_accounts")
    return top_with_ties(efficiency.filter(signups > 0), (signups >= 2).desc())


def _activation_sort_order() -> list[Column]:
    tiebreakers = _asc_nulls_last(["cac_proxy_usd", *CAMPAIGN_KEY])
    return [F.desc("ninety_day_activation_pct"), F.desc("new_accounts"), *tiebreakers]


def _asc_nulls_last(columns: Iterable[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]
