"""Check that incremental fact refreshes match a full rebuild and rewrite only the affected partitions."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from arrbook import Book, Warehouse
from arrbook.operators.facts import build_health_for_months, find_affected_months
from arrbook.plans import loads
from arrbook.warehouse import health
from arrbook.warehouse.marts import FACT_TABLE
from tests.cases import (
    APR,
    FEB,
    JAN,
    JUN,
    MAR,
    MAY,
    accounts,
    metric_change_rows,
    make_metric_history,
    invoices,
)
from tests.support import (
    create_arrow_table,
    assert_matches_definition,
    get_file_mtimes,
    get_physical_plan,
    plans_run,
    rows_of,
    count_table_scans,
    settings,
    create_source_df,
    write_source_tables,
)


@pytest.fixture
def refresh(spark, tmp_path):
    """Return a function that overwrites source tables, refreshes and validates the fact, and lists rewritten months."""
    metrics = (
        make_metric_history("A", 100, 110, ..., 130, 140)
        + make_metric_history("B", ..., ..., 30)
        + make_metric_history("C", ..., ..., 5)
    )
    source_dir = write_source_tables(
        tmp_path / "in", raw_accounts=accounts("AC"), raw_monthly_metrics=metrics
    )
    fact_path = tmp_path / "out" / "tables" / f"{FACT_TABLE}.parquet"

    def run_refresh(**tables):
        for name, records in tables.items():
            pq.write_table(
                create_arrow_table(name, records), Path(source_dir, f"{name}.parquet")
            )
        mtimes_before = get_file_mtimes(fact_path)
        result = loads.health_incremental_refresh(spark, source_dir, tmp_path / "out")
        assert_matches_definition(result, "health_incremental_refresh", source_dir)
        changed_partitions = {
            path.parent.name
            for path, _ in mtimes_before.items() ^ get_file_mtimes(fact_path).items()
            if path.parent != fact_path
        }
        return sorted(
            partition.removeprefix("metric_month=") for partition in changed_partitions
        )

    assert run_refresh() == [JAN, FEB, MAR, APR, MAY]
    return run_refresh


def test_refresh_rewrites_only_affected_partitions(spark, refresh, tmp_path):
    feed = metric_change_rows(
        make_metric_history("A", ..., 115) + make_metric_history("B", *[...] * 5, 60)
    )
    assert refresh(raw_metric_changes=feed) == [FEB, APR, JUN]

    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert refresh() == [] and get_file_mtimes(tmp_path / "out") == mtimes_before

    assert refresh(
        raw_accounts=accounts("ABC"), raw_invoices=invoices(("2024-02-29", 10))
    ) == [FEB, MAR, JUN]

    feed += metric_change_rows(
        make_metric_history("A", *[...] * 4, 1),
        "2026-01-02",
        first_id=9,
        is_deleted=True,
    )
    assert refresh(raw_metric_changes=feed) == [MAY]
    bridge_rows = rows_of(
        Warehouse(spark, tmp_path / "out").table("revenue_bridge"),
        "metric_month",
        "expansion_arr_usd",
    )
    assert bridge_rows == [(JAN, 0), (FEB, 15), (MAR, 0), (APR, 15), (JUN, 30)]


def test_modified_extract_updates_prior_values_of_next_row(spark, refresh, tmp_path):
    other_metrics = make_metric_history("B", ..., ..., 30) + make_metric_history(
        "C", ..., ..., 5
    )
    assert refresh(
        raw_monthly_metrics=make_metric_history("A", 100, 110, 125, 130, 140)
        + other_metrics
    ) == [MAR, APR]
    assert refresh(
        raw_monthly_metrics=make_metric_history("A", ..., 110, 125, 130, 140)
        + other_metrics
    ) == [JAN, FEB]
    bridge_df = Warehouse(spark, tmp_path / "out").table("revenue_bridge")
    assert rows_of(bridge_df, "metric_month", "expansion_arr_usd") == [
        (FEB, 0),
        (MAR, 15),
        (APR, 5),
        (MAY, 10),
    ]


def test_fact_is_rebuilt_after_another_job_overwrites_it(spark, refresh, tmp_path):
    Warehouse(spark, tmp_path / "out").replace(FACT_TABLE, spark.range(1))
    assert refresh() == [JAN, FEB, MAR, APR, MAY]


def test_initial_load_writes_fact_and_each_batch_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("arrbook.warehouse.health_inputs.MAX_BUCKET_ROWS", 60)
    account_ids = [f"A{number}" for number in range(30)]
    invoice_specs = [
        (day, 10, 5, None, account_id)
        for account_id in [*account_ids, None]
        for day in ("2024-01-05", "2024-03-05", None)
    ]
    feed = metric_change_rows(
        [
            row
            for account_id in account_ids[:10]
            for row in make_metric_history(account_id, ..., None, 120)
        ]
    )
    deleted_rows = [
        row
        for account_id in account_ids[5:20]
        for row in make_metric_history(account_id, ..., 1)
    ]
    feed += metric_change_rows(
        deleted_rows, "2026-01-02", first_id=100, is_deleted=True
    )
    source_dir = write_source_tables(
        tmp_path / "in",
        raw_accounts=accounts(account_ids[1:]),
        raw_monthly_metrics=[
            row
            for account_id in account_ids
            for row in make_metric_history(account_id, 100, 110, ..., 130)
        ]
        * 2,
        raw_invoices=invoices(*invoice_specs, *invoice_specs) * 2,
        raw_metric_changes=feed,
    )
    tables_before = spark.catalog.listTables()
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        patch.object(
            Warehouse,
            "_write_months",
            autospec=True,
            side_effect=Warehouse._write_months,
        ) as write_spy,
    ):
        result = loads.health_incremental_refresh(spark, source_dir, tmp_path / "out")
        plans = [
            get_physical_plan(call.args[2])
            for call in write_spy.call_args_list
            if call.args[1] == FACT_TABLE
        ]
    assert_matches_definition(result, "health_incremental_refresh", source_dir)
    assert [plan.count(") Exchange") for plan in plans] == [0, 0, 0]
    assert spark.catalog.listTables() == tables_before


def test_initial_load_limits_source_scans_and_aggregates_fact_once(spark, tmp_path):
    account_ids = [f"A{number}" for number in range(5)]
    metrics = [
        row
        for account_id in account_ids
        for row in make_metric_history(account_id, 100, None, 120, 130, 140)
    ]
    feed = metric_change_rows(make_metric_history("A1", 1, 2, 3, 4, 5))
    feed += metric_change_rows(
        make_metric_history("A2", 1, 2, 3, 4, 5),
        "2026-01-02",
        first_id=100,
        is_deleted=True,
    )
    # Skew one account with duplicate metrics and many invoices, and add invoices with a null account and date.
    metrics += make_metric_history("A0", 100) * 2000
    invoice_rows = invoices(
        *[("2024-01-05", 10, 5, None, "A0")] * 3000, *[(None, 10, 5, None, None)] * 1000
    )
    tables = {
        "raw_monthly_metrics": metrics,
        "raw_invoices": invoice_rows,
        "raw_metric_changes": feed,
    }
    source_dir = write_source_tables(
        tmp_path / "in", raw_accounts=accounts(account_ids[:-1]), **tables
    )
    with (
        patch.object(
            health, "monthly_totals", wraps=health.monthly_totals
        ) as totals_spy,
        plans_run(spark) as plans,
    ):
        result = loads.health_incremental_refresh(spark, source_dir, tmp_path / "out")
    assert_matches_definition(result, "health_incremental_refresh", source_dir)
    assert [
        count_table_scans(name, plans)
        for name in ("raw_monthly_metrics", "raw_invoices")
    ] == [3, 3]
    assert totals_spy.call_count == 1


def test_marts_pick_up_months_rewritten_or_emptied_before_interruption(
    spark, refresh, tmp_path
):
    feed = metric_change_rows(make_metric_history("A", ..., 115))
    feed += metric_change_rows(
        make_metric_history("A", *[...] * 4, 1),
        "2026-01-02",
        first_id=9,
        is_deleted=True,
    )
    interrupt_patch = patch.object(
        health.HealthTarget, "refresh_marts", side_effect=InterruptedError
    )
    with interrupt_patch, pytest.raises(InterruptedError):
        refresh(raw_metric_changes=feed)
    assert refresh() == []
    bridge_rows = rows_of(
        Warehouse(spark, tmp_path / "out").table("revenue_bridge"),
        "metric_month",
        "expansion_arr_usd",
    )
    assert bridge_rows == [(JAN, 0), (FEB, 15), (MAR, 0), (APR, 15)]


def test_month_files_change_only_for_written_partitions_including_escaped_names(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    months = [JAN, "2024/02", MAR]
    df = spark.createDataFrame(
        [(JAN, 1), ("2024/02", 2), (None, 3)], "metric_month string, value int"
    )
    warehouse.replace_by_month("table", df)
    before = warehouse.month_files("table", months)
    warehouse.replace_months("table", df.filter("value = 2"))
    after = warehouse.month_files("table", months)
    assert {month: after[month] != before[month] for month in after} == {
        JAN: False,
        "2024/02": True,
    }


def test_find_affected_months_uses_window_only_if_a_later_month_is_unchanged(spark):
    metrics_df = create_source_df(
        spark,
        "raw_monthly_metrics",
        make_metric_history("A", 1, 2, ..., 4) * 2 + make_metric_history("B", 1, 2, 3),
    )

    def get_months_and_window_usage(*keys):
        changed_keys_df = spark.createDataFrame(
            list(keys), "account_id string, metric_month string"
        )
        months_df = find_affected_months(
            metrics_df, changed_keys_df, stored=[JAN, FEB, MAR, APR]
        )
        return {row[0] for row in months_df.collect()}, "Window" in get_physical_plan(
            months_df
        )

    assert get_months_and_window_usage(
        ("A", FEB), ("B", MAR), ("B", APR), (None, None)
    ) == ({FEB, MAR, APR, None}, False)
    assert get_months_and_window_usage(("A", FEB), ("A", FEB)) == ({FEB, APR}, True)
    assert get_months_and_window_usage()[0] == set()


def test_month_filter_is_pushed_down_to_metric_and_invoice_scans(spark, sample_dir):
    book = Book(spark, sample_dir)
    health_df = build_health_for_months(
        book.accounts, book.metrics, book.invoices, [FEB, APR]
    )
    plan = get_physical_plan(health_df)
    assert (
        "GreaterThanOrEqual(invoice_date,2024-02-01), LessThanOrEqual(invoice_date,2024-04-30)"
        in plan
    )
    assert (
        "GreaterThanOrEqual(metric_month,2024-02), LessThanOrEqual(metric_month,2024-04)"
        in plan
    )
    assert rows_of(health_df) == rows_of(
        book.health.filter(f"metric_month IN ('{FEB}', '{APR}')")
    )
