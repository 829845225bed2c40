"""Executive summary report: three KPIs, two watchlists and the highest-risk accounts."""

from html import escape

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.operators import watchlists
from arrbook.sources import files
from arrbook.warehouse.marts import Marts
from arrbook.warehouse.snapshot import build_kpi_summary
from arrbook.warehouse.store import REPORTS, Warehouse

FILE_NAME = "executive_summary.html"
SOURCE_MARTS = (
    "region_scorecard",
    "segment_performance",
    "revenue_bridge",
    "at_risk_accounts",
)

_MAX_RISK_LINES = 8

# Column name -> (heading, format string).
_COLUMN_FORMATS = {
    "label": ("Name", "{}"),
    "region": ("Region", "{}"),
    "active_accounts": ("Active accounts", "{:,}"),
    "arr_usd": ("ARR", "${:,.0f}"),
    "avg_utilization_pct": ("Seats in use", "{:.1%}"),
    "renewal_exposure_usd": ("About to renew", "${:,.0f}"),
    "net_revenue_retention_proxy": ("ARR against last month", "{:.1%}"),
    "risk_score": ("Risk score", "{:,.1f}"),
    "renewal_due_in_days": ("Days to renewal", "{}"),
}
_WATCHLIST_COLUMNS = ("label", "arr_usd", "avg_utilization_pct", "renewal_exposure_usd")

# Section name -> (title, columns).
_SECTIONS = {
    "kpi": ("The book today", ("active_accounts", "arr_usd", "renewal_exposure_usd")),
    "region": ("Regions to watch", _WATCHLIST_COLUMNS),
    "segment": (
        "Segments to watch",
        (*_WATCHLIST_COLUMNS, "net_revenue_retention_proxy"),
    ),
    "risk": (
        "Accounts to call first",
        ("label", "region", "arr_usd", "risk_score", "renewal_due_in_days"),
    ),
}

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>Executive summary</title>
<style>
body {{ font: 15px/1.5 system-ui, sans-serif; max-width: 60rem; margin: 2rem auto; }}
th, td {{ padding: 0.25rem 1.5rem 0.25rem 0; text-align: left; overflow-wrap: anywhere; }}
</style>
</head>
<body>
<h1>Executive summary</h1>
{sections}
</body>
</html>
"""


def executive_lines(marts: Marts) -> DataFrame:
    """Return one row per report line, at most 21. Columns that a section does not use are null."""
    kpis = build_kpi_summary(marts).withColumn("list_position", F.lit(1))
    regions = watchlists.region_watchlist(marts["region_scorecard"])
    segments = watchlists.segment_watchlist(marts["segment_performance"])
    accounts = watchlists.risk_queue(marts["at_risk_accounts"], _MAX_RISK_LINES)
    section_dfs = [
        _section_lines("kpi", kpis.withColumnRenamed("current_arr_usd", "arr_usd")),
        _section_lines("region", regions.withColumnRenamed("region", "label")),
        _section_lines("segment", segments.withColumnRenamed("segment", "label")),
        _section_lines("risk", accounts.withColumnRenamed("account_name", "label")),
    ]
    return union_by_name(section_dfs).select(
        "section", "list_position", *_COLUMN_FORMATS
    )


def publish_executive_summary(warehouse: Warehouse, marts: Marts) -> DataFrame:
    """Overwrite the executive summary table and HTML report, and return the table."""
    summary_df = warehouse.replace("executive_summary", executive_lines(marts), REPORTS)
    lines = sorted(summary_df.collect(), key=lambda line: line.list_position)
    sections = [
        _render_section(name, [line for line in lines if line.section == name])
        for name in _SECTIONS
    ]
    page = _PAGE_TEMPLATE.format(sections="\n".join(sections))
    files.write_text(warehouse.spark, warehouse.path(REPORTS, FILE_NAME), page)
    return summary_df


def _section_lines(section: str, df: DataFrame) -> DataFrame:
    _, columns = _SECTIONS[section]
    return df.select(F.lit(section).alias("section"), "list_position", *columns)


def _render_section(section: str, lines: list[Row]) -> str:
    title, columns = _SECTIONS[section]
    header = "".join(f"<th>{_COLUMN_FORMATS[name][0]}</th>" for name in columns)
    body = [
        "".join(f"<td>{_format_cell(line, name)}</td>" for name in columns)
        for line in lines
    ]
    rows = [f"<tr>{cells}</tr>" for cells in (header, *body)]
    return "\n".join([f"<h2>{title}</h2>", "<table>", *rows, "</table>"])


def _format_cell(line: Row, column: str) -> str:
    _, template = _COLUMN_FORMATS[column]
    return "&ndash;" if line[column] is None else escape(template.format(line[column]))
