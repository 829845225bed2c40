"""Key findings for the monthly business review, published as a table and a Markdown report."""

import re

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.operators import watchlists
from arrbook.operators.channels import CAMPAIGN_KEY
from arrbook.operators.renewals import RENEWAL_GROUP_KEY
from arrbook.operators.selection import row_key
from arrbook.sources import files
from arrbook.warehouse.marts import Marts, reporting_month
from arrbook.warehouse.store import REPORTS, Warehouse

FILE_NAME = "analysis_findings.md"

# Sentence templates in report order. Positional placeholders refer to the finding's subject columns.
_FINDING_TEMPLATES = {
    "latest_new_arr": "New business added ${figure:,.0f} of ARR in {0}.",
    "latest_expansion_arr": "Existing accounts grew by ${figure:,.0f} in {0}.",
    "latest_churn_arr": "Churn cost ${figure:,.0f} in {0}.",
    "top_region": "Region to watch: **{0}**, where ${figure:,.0f} is about to renew.",
    "top_segment": "Segment to watch: **{0}**, where ${figure:,.0f} is about to renew.",
    "top_renewal_group": "Most interventions: {figure:,.0f} accounts in **{0}, {1}** that renew in {2}.",
    "top_risk_account": "First account to call: **{1}** ({0}, {2}), which scores {figure:,.1f}.",
    "weakest_cohort": "Weakest cohort: **{0}**, with {figure:.1%} still active after {1} months.",
    "top_channel": "Best activation: **{2}** in {1}, with {figure:.1%} of its {0} signups.",
}


def findings(marts: Marts) -> DataFrame:
    """Return up to nine findings, each with its subject and figure. Findings with no qualifying row are omitted."""
    region = watchlists.region_watchlist(marts["region_scorecard"], count=1)
    segment = watchlists.segment_watchlist(marts["segment_performance"], count=1)
    cohort = watchlists.cohort_focus(marts["cohort_retention"], count=1)
    channel = watchlists.top_channel(marts["channel_efficiency"])
    account = watchlists.risk_queue(marts["at_risk_accounts"], count=1)
    renewal = watchlists.top_renewal_group(
        marts["renewal_windows"], reporting_month(marts)
    )
    bridge = watchlists.latest_bridge(marts["revenue_bridge"])
    return union_by_name(
        [
            _build_finding("top_region", region, ["region"], "renewal_exposure_usd"),
            _build_finding("top_segment", segment, ["segment"], "renewal_exposure_usd"),
            _build_finding(
                "weakest_cohort",
                cohort,
                ["cohort_month", "months_since_signup"],
                "retention_pct",
            ),
            _build_finding(
                "top_channel", channel, CAMPAIGN_KEY, "ninety_day_activation_pct"
            ),
            _build_finding(
                "top_risk_account",
                account,
                ["account_id", "account_name", "region"],
                "risk_score",
            ),
            _build_finding(
                "top_renewal_group", renewal, RENEWAL_GROUP_KEY, "intervention_accounts"
            ),
            _build_finding("latest_new_arr", bridge, ["metric_month"], "new_arr_usd"),
            _build_finding(
                "latest_expansion_arr", bridge, ["metric_month"], "expansion_arr_usd"
            ),
            _build_finding(
                "latest_churn_arr", bridge, ["metric_month"], "churn_arr_usd"
            ),
        ]
    )


def publish_findings(warehouse: Warehouse, marts: Marts) -> DataFrame:
    """Overwrite the findings table and Markdown report, and return the findings."""
    findings_df = warehouse.replace("analysis_findings", findings(marts), REPORTS)
    files.write_text(
        warehouse.spark,
        warehouse.path(REPORTS, FILE_NAME),
        _render_markdown(findings_df.collect()),
    )
    return findings_df.drop("subject_parts")


def _build_finding(
    name: str, df: DataFrame, subject_columns: list[str], value_column: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("finding"),
        row_key(subject_columns).alias("subject"),
        F.col(value_column).cast("double").alias("figure"),
        F.array(*(F.col(column).cast("string") for column in subject_columns)).alias(
            "subject_parts"
        ),
    )


def _render_markdown(rows: list[Row]) -> str:
    rows_by_finding = {row.finding: row for row in rows}
    bullets = [
        f"- {_format_finding(rows_by_finding[name])}"
        for name in _FINDING_TEMPLATES
        if name in rows_by_finding
    ]
    return "\n".join(
        [
            "# Monthly business review",
            "",
            *(bullets or ["There is nothing to report yet."]),
            "",
        ]
    )


def _format_finding(row: Row) -> str:
    parts = [
        _escape_markdown(part) if part else "unknown" for part in row.subject_parts
    ]
    if row.figure is None:
        return f"{row.finding.replace('_', ' ').capitalize()}: {', '.join(parts)}, with no figure available."
    return _FINDING_TEMPLATES[row.finding].format(*parts, figure=row.figure)


def _escape_markdown(text: str) -> str:
    """Collapse whitespace to single spaces and escape Markdown special characters."""
    return re.sub(r"([\\`*_\[\]<>])", r"\\\1", " ".join(text.split()))
