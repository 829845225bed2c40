"""Tests for fallbacks, tie-breaking and latest-month selection in the ranked watchlists."""

import pytest

from arrbook.operators import watchlists
from arrbook.plans import renewals, risk
from tests.support import metric_rows, rows_of, write_source_tables

_COHORTS_SCHEMA = "cohort_month string, months_since_signup int, retention_pct double"
_CAMPAIGNS_SCHEMA = """
    cohort_month string, region string, acquisition_channel string, new_accounts int,
    ninety_day_activation_pct double, cac_proxy_usd double
"""


@pytest.mark.parametrize(
    ("oldest", "expected"), [(13, {12}), (11, {9}), (8, {6}), (5, set())]
)
def test_cohort_focus_applies_same_fallback_to_all_cohorts(spark, oldest, expected):
    rows = [
        (f"2024-0{lag + 1}", offset, 0.5)
        for lag in range(4)
        for offset in range(oldest - lag + 1)
    ]
    retention_df = spark.createDataFrame(rows, _COHORTS_SCHEMA)
    assert {
        row.months_since_signup
        for row in watchlists.cohort_focus(retention_df).collect()
    } == expected


@pytest.mark.parametrize(
    ("signups", "expected"), [((0, 1, 2, 3), [3, 2]), ((0, 1), [1]), ((0,), [])]
)
def test_channel_focus_includes_single_signups_only_as_fallback(
    spark, signups, expected
):
    rows = [
        ("2024-01", "North", f"channel {count}", count, 1.0, 10.0) for count in signups
    ]
    focus_df = watchlists.channel_focus(spark.createDataFrame(rows, _CAMPAIGNS_SCHEMA))
    assert rows_of(focus_df, "list_position", "new_accounts") == list(
        enumerate(expected, start=1)
    )


def test_risk_queue_breaks_ties_at_limit_by_smallest_account_id(spark):
    rows = [
        ("c", 5.0, 1.0),
        ("b", 5.0, 1.0),
        ("a", 5.0, None),
        ("d", 5.0, 2.0),
        ("e", None, 9.0),
    ]
    scored_df = spark.createDataFrame(
        rows, "account_id string, risk_score double, arr_usd double"
    )
    queue_df = watchlists.risk_queue(scored_df, count=2)
    assert rows_of(queue_df, "list_position", "account_id") == [(1, "d"), (2, "b")]


def test_only_renewal_interventions_falls_back_to_last_active_month(spark, tmp_path):
    january, february = metric_rows("A", 100, 0)
    metrics = [january, {**february, "active_flag": 0}]
    source_dir = write_source_tables(
        tmp_path, raw_accounts=[{"account_id": "A"}], raw_monthly_metrics=metrics
    )
    assert rows_of(
        renewals.renewal_interventions(spark, source_dir), "metric_month"
    ) == [("2024-01",)]
    assert renewals.renewal_focus(spark, source_dir).isEmpty()
    assert risk.at_risk_accounts(spark, source_dir).isEmpty()
