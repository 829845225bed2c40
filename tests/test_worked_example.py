"""Check the fact table and marts for four accounts against hand-calculated values.

A1 signs up mid-month and has values exactly on the thresholds. A2 churns and reactivates with null metrics. A3 has
zero seats, a missing month, an overdue renewal and no marketing spend. A4 has no metrics, and A9 has metrics but is
not in the accounts table.
"""

import pytest

from arrbook.plans import (
    accounts,
    channels,
    cohorts,
    quality,
    renewals,
    revenue,
    risk,
    scorecards,
)
from arrbook.sources.schemas import SCHEMAS
from tests.support import rows_of, write_source_tables

_TABLES = {
    "raw_accounts": [
        ("A1", "Alpha", "APAC", "enterprise", "content", "2024-01-15", 1000),
        ("A2", "Beta", "APAC", "commercial", "content", "2024-01-01", 500),
        ("A3", "Gamma", "Africa", "commercial", "partner", "2024-02-01", 300),
        ("A4", "Delta", "APAC", "enterprise", "content", "2024-01-31", 900),
    ],
    "raw_monthly_metrics": [
        ("2024-01", "A1", 1000, 1, 100, 50, 0.60, 2, 80, 181),
        ("2024-02", "A1", 1200, 1, 100, 54, 0.60, 7, 72, 180),
        ("2024-02", "A1", 1200, 1, 100, 54, 0.60, 7, 72, 180),
        ("2024-03", "A1", 1100, 1, 100, 55, 0.40, 0, 90, 90),
        ("2024-04", "A1", 1100, 1, 100, 35, 0.50, 8, 67, 30),
        ("2024-01", "A2", 500, 1, 20, 9, 0.39, 1, 85, 61),
        ("2024-02", "A2", 0, 0, 20, 0, 0, 0, 0, 31),
        ("2024-04", "A2", 400, 1, 20, 18, 0.70, None, 88, None),
        ("2024-02", "A3", 300, 1, 0, 0, 0.50, 3, 75, 60),
        ("2024-04", "A3", 250, 1, 20, 9, 0.50, 7, 72, -5),
        ("2024-05", "A9", 999, 1, 10, 10, 0.90, 0, 90, 200),
    ],
    "raw_invoices": [
        ("I1", "A1", "2024-01-20", 40, 0.10, 10),
        ("I2", "A1", "2024-01-28", 45.5, 0.05, 15),
        ("I2", "A1", "2024-01-28", 45.5, 0.05, 15),
        ("I3", "A2", "2024-03-05", 10, 0.02, 3),
    ],
    "raw_marketing_spend": [
        ("2024-01", "APAC", "content", 500, 40, 7),
        ("2024-01", "APAC", "content", 500, 40, 7),
        ("2024-02", "APAC", "events", 250, 20, 4),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    tables = {
        name: [dict(zip(SCHEMAS[name].names, row)) for row in rows]
        for name, rows in _TABLES.items()
    }
    return write_source_tables(tmp_path_factory.mktemp("example"), **tables)


def test_fact_table_is_queryable_in_sql_with_billing_and_prior_values(spark, example):
    assert accounts.account_monthly_health(spark, example).count() == 9
    billed_df = spark.sql(
        "SELECT * FROM account_monthly_health WHERE invoiced_amount_usd <> 0"
    )
    assert rows_of(
        billed_df,
        "account_id",
        "invoiced_amount_usd",
        "avg_discount_pct",
        "avg_days_to_pay",
    ) == [("A1", 85.5, 0.075, 12.5)]
    gap_account_df = spark.sql(
        "SELECT * FROM account_monthly_health WHERE account_id = 'A3'"
    )
    assert rows_of(
        gap_account_df, "metric_month", "utilization_pct", "prior_arr_usd"
    ) == [
        ("2024-02", None, None),
        ("2024-04", 0.45, 300),
    ]


def test_bridge_counts_reactivation_as_new_arr_and_ignores_missing_months(
    spark, example
):
    assert rows_of(revenue.revenue_bridge(spark, example)) == [
        ("2024-01", 1500, 0, 0, 0, 1500),
        ("2024-02", 300, 200, 0, 500, 1500),
        ("2024-03", 0, 0, 100, 0, 1100),
        ("2024-04", 400, 0, 50, 0, 1750),
    ]


def test_reconciliation_reports_missing_month_as_unexplained_arr(spark, example):
    reconciliation_df = quality.mart_reconciliation(spark, example)
    assert rows_of(
        reconciliation_df, "metric_month", "totals_agree", "unexplained_arr_usd"
    ) == [
        ("2024-01", True, 0),
        ("2024-02", True, 0),
        ("2024-03", True, -300),
        ("2024-04", True, 300),
    ]


def test_cohorts_count_only_accounts_with_metrics(spark, example):
    assert rows_of(cohorts.cohort_retention(spark, example)) == [
        ("2024-01", "2024-01", 0, 2, 2, 1.0),
        ("2024-01", "2024-02", 1, 2, 1, 0.5),
        ("2024-01", "2024-03", 2, 2, 1, 0.5),
        ("2024-01", "2024-04", 3, 2, 2, 1.0),
        ("2024-02", "2024-02", 0, 1, 1, 1.0),
        ("2024-02", "2024-04", 2, 1, 1, 1.0),
    ]


def test_scorecard_averages_include_churned_account(spark, example):
    scorecard_df = scorecards.region_scorecard(spark, example)
    february_df = scorecard_df.filter("metric_month = '2024-02' AND region = 'APAC'")
    assert rows_of(february_df) == [
        ("2024-02", "APAC", 1, 1200, 0.27, 0.3, 36, 3.5, 0, 0.8)
    ]


def test_channel_mart_left_joins_from_spend_and_sums_duplicate_spend_rows(
    spark, example
):
    assert rows_of(channels.channel_efficiency(spark, example)) == [
        ("2024-01", "APAC", "content", 1000, 80, 14, 3, 1, 800, 333.33, 0.3333),
        ("2024-02", "APAC", "events", 250, 20, 4, 0, 0, 0, None, None),
    ]


def test_renewal_windows_and_flags_at_boundary_values(spark, example):
    renewals_df = renewals.renewal_accounts(spark, example)
    assert rows_of(
        renewals_df, "account_id", "metric_month", "renewal_window", "intervention_flag"
    ) == [
        ("A1", "2024-01", "181+ days", 0),
        ("A1", "2024-02", "91-180 days", 0),
        ("A1", "2024-03", "61-90 days", 0),
        ("A1", "2024-04", "0-30 days", 1),
        ("A2", "2024-01", "61-90 days", 1),
        ("A2", "2024-04", "181+ days", 0),
        ("A3", "2024-02", "31-60 days", 0),
        ("A3", "2024-04", "0-30 days", 0),
    ]


def test_null_ticket_count_gives_null_risk_score_and_ranks_last(spark, example):
    queue_df = risk.risk_queue(spark, example)
    assert rows_of(queue_df, "list_position", "account_id", "risk_score") == [
        (1, "A1", 61.4),
        (2, "A3", 24.3),
        (3, "A2", None),
    ]
