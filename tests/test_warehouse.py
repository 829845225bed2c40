"""Tests for the full warehouse refresh, published reports, data quality checks and the CLI."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from arrbook import Warehouse, cli
from arrbook.plans import QUERIES, loads, quality, reports
from arrbook.sources.schemas import CORE_SOURCES
from arrbook.warehouse import executive, findings, review, snapshot
from arrbook.warehouse.marts import FACT_TABLE, MARTS
from arrbook.warehouse.store import ANSWERS, QUARANTINE, REPORTS, TABLES
from tests.support import (
    assert_matches_definition,
    get_file_mtimes,
    metric_rows,
    rows_of,
    settings,
    write_source_tables,
)

# Synthetic account name that would break the HTML and Markdown reports if left unescaped.
_MARKUP_INJECTION_NAME = "<script>*x*</script>"


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    location = tmp_path_factory.mktemp("built")
    loads.warehouse_refresh(spark, awkward_dir, location)
    return Warehouse(spark, location)


@pytest.fixture(scope="module")
def rebuilt(spark, awkward_dir, tmp_path_factory):
    """Build a warehouse, corrupt it to simulate an interrupted write, then refresh it from a one-account dataset."""
    location = tmp_path_factory.mktemp("rebuilt")
    loads.warehouse_refresh(spark, awkward_dir, location)
    (location / TABLES / "revenue_bridge.parquet" / "part-torn.parquet").write_bytes(
        b"PAR1"
    )
    source_dir = write_source_tables(
        tmp_path_factory.mktemp("tiny"),
        raw_accounts=[{"account_id": "only", "account_name": _MARKUP_INJECTION_NAME}],
        raw_monthly_metrics=metric_rows("only", 123_456_789, support_tickets=1),
    )
    assert_matches_definition(
        loads.warehouse_refresh(spark, source_dir, location),
        "warehouse_refresh",
        source_dir,
    )
    return Warehouse(spark, location)


def _read_report(warehouse, name):
    return Path(warehouse.path(REPORTS, name)).read_text(encoding="utf-8")


def test_stored_tables_are_queryable_by_name(spark, built, awkward_dir):
    assert set(built.register_views()) == {*CORE_SOURCES, FACT_TABLE, *MARTS}
    for name in (FACT_TABLE, *MARTS):
        assert_matches_definition(spark.sql(f"SELECT * FROM {name}"), name, awkward_dir)


def test_refresh_removes_stale_csv_rows(rebuilt):
    for name in (*CORE_SOURCES, *MARTS):
        parts = [
            part.read_text().splitlines()
            for part in Path(rebuilt.csv_folder(name)).glob("*.csv")
        ]
        assert parts and sum(len(lines) - 1 for lines in parts) <= 1


def test_snapshot_preserves_nulls_and_empty_lists(rebuilt):
    document = json.loads(
        _read_report(rebuilt, snapshot.FILE_NAME), parse_constant=pytest.fail
    )
    assert document["latest_month"] == "2024-01"
    assert document["summary"]["current_arr_usd"] == 123_456_789
    assert document["cohort_retention_focus"] == document["channel_efficiency"] == []
    (region,) = document["region_watchlist"]
    assert region["region"] is None and "list_position" not in region


def test_html_and_markdown_reports_show_metrics_and_escape_names(rebuilt):
    html = _read_report(rebuilt, executive.FILE_NAME)
    markdown = _read_report(rebuilt, findings.FILE_NAME)
    assert "$123,456,789" in html and "$123,456,789" in markdown
    assert "&lt;script&gt;" in html and r"\<script\>\*x\*" in markdown
    assert _MARKUP_INJECTION_NAME not in html + markdown


def test_refresh_refuses_to_overwrite_its_own_sources(spark, built):
    with pytest.raises(ValueError, match="own sources"):
        loads.warehouse_refresh(spark, built.path(TABLES) + "/", built.location)
    assert not built.table("raw_accounts").isEmpty()


def test_refresh_handles_values_at_data_type_limits(spark, tmp_path):
    extremes = {
        "seats_purchased": 1,
        "active_seats": 2**63 - 1,
        "support_tickets": 2**63 - 1,
    }
    metrics = [
        row
        for account_id in "AB"
        for row in metric_rows(account_id, "0.01", "9999999999999999.99", **extremes)
    ]
    accounts = [
        {"account_id": account_id, "signup_date": "2024-01-01"} for account_id in "AB"
    ]
    source_dir = write_source_tables(
        tmp_path, raw_accounts=accounts, raw_monthly_metrics=metrics
    )
    row_counts = dict(
        rows_of(loads.warehouse_refresh(spark, source_dir), "table_name", "row_count")
    )
    assert row_counts["region_scorecard"] == row_counts["at_risk_accounts"] == 2


def test_question_pack_writes_full_results_without_modifying_marts(built, awkward_dir):
    mtimes_before = get_file_mtimes(built.path(TABLES))
    reports.business_question_pack(built.spark, "no sources", built.location)
    assert get_file_mtimes(built.path(TABLES)) == mtimes_before
    for name in review.QUESTIONS:
        assert_matches_definition(built.table(name, ANSWERS), name, awkward_dir)


def test_each_quality_check_detects_injected_violation(spark, built):
    violations = {
        "cohort_retention": ("retention_pct", 1.0001),
        "revenue_bridge": ("contraction_arr_usd", -0.01),
        "segment_performance": ("active_accounts", 0),
        "renewal_windows": ("intervention_accounts", 1000),
    }
    corrupted = Warehouse(spark)
    for name, (column, value) in violations.items():
        valid_df = (
            built.table(name).orderBy(F.desc("metric_month"), F.desc(column)).limit(1)
        )
        null_df = valid_df.withColumn(column, F.lit(None))
        invalid_df = valid_df.withColumn(column, F.lit(value))
        corrupted.replace(name, valid_df.union(null_df).union(invalid_df))
    assert rows_of(review.run_checks(corrupted)) == [
        (name, 3, 1, False) for name in sorted(review.CHECKS)
    ]
    for name, check in review.CHECKS.items():
        quarantined_df = corrupted.table(name, QUARANTINE)
        column, value = violations[check.mart]
        assert quarantined_df.columns == built.table(check.mart).columns
        assert rows_of(quarantined_df, column) == [(value,)]


def test_quality_checks_report_corrupted_marts_without_modifying_them(
    spark, built, tmp_path
):
    shutil.copytree(built.path(TABLES), tmp_path / TABLES)
    corrupted = Warehouse(spark, tmp_path)
    month_count = built.table("revenue_bridge").count()
    corrupted.replace(
        "revenue_bridge",
        built.table("revenue_bridge").withColumn("churn_arr_usd", F.lit(-1)),
    )
    corrupted.replace(
        "region_scorecard",
        built.table("region_scorecard").withColumn("arr_usd", F.lit(-7)),
    )
    mtimes_before = get_file_mtimes(corrupted.path(TABLES))
    checks_df = quality.mart_quality_checks(spark, "no sources", tmp_path)
    assert ("negative_movements", month_count, month_count, False) in rows_of(checks_df)
    assert set(
        rows_of(
            quality.mart_reconciliation(spark, "no sources", tmp_path), "totals_agree"
        )
    ) == {(False,)}
    review_df = reports.stored_warehouse_review(spark, "no sources", tmp_path)
    assert ("negative_movements", month_count) in rows_of(
        review_df, "item_name", "result_rows"
    )
    assert get_file_mtimes(corrupted.path(TABLES)) == mtimes_before


def test_review_error_includes_missing_mart_name(spark, built, awkward_dir, tmp_path):
    shutil.copytree(
        built.path(TABLES),
        tmp_path / TABLES,
        ignore=shutil.ignore_patterns("renewal_windows.*"),
    )
    with pytest.raises(FileNotFoundError, match="renewal_windows"):
        reports.stored_warehouse_review(spark, awkward_dir, tmp_path)


def test_cli_review_answers_questions_without_source_data(
    spark, built, awkward_dir, tmp_path
):
    mtimes_before = get_file_mtimes(built.location)
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        cli.main(["review", built.location, str(tmp_path)])
    assert get_file_mtimes(built.location) == mtimes_before
    for name in review.QUESTIONS:
        assert_matches_definition(
            Warehouse(spark, tmp_path).table(name, ANSWERS), name, awkward_dir
        )


def test_source_quarantine_stores_invalid_rows_with_violated_rules(spark, tmp_path):
    source_dir = write_source_tables(
        tmp_path / "in", raw_monthly_metrics=metric_rows("stranger", -1) * 3
    )
    quality.source_quality_report(spark, source_dir, tmp_path / "out")
    violations_df = Warehouse(spark, tmp_path / "out").table(
        "source_violations", QUARANTINE
    )
    assert dict(rows_of(violations_df, "rule_name", "offending_copies")) == {
        "repeated": 2,
        "unknown_account": 3,
        "negative_arr": 3,
        "flag_mismatch": 3,
    }
    assert {
        json.loads(row.record)["account_id"] for row in violations_df.collect()
    } == {"stranger"}


def test_cli_runs_job_and_saves_result(spark, sample_dir, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        cli.main(
            [
                "revenue_bridge",
                sample_dir,
                str(tmp_path / "out"),
                "--save",
                str(tmp_path / "result"),
            ]
        )
    assert Warehouse(spark, tmp_path / "out").table_names() == ["revenue_bridge"]
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "result")), "revenue_bridge", sample_dir
    )


def test_cli_help_lists_every_query():
    assert set(QUERIES) <= set(cli.build_parser().format_help().split())
