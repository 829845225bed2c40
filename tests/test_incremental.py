"""Check that incremental loads match a full rebuild regardless of batching, interruptions or replays."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from arrbook import Book, Warehouse
from arrbook.plans import engagement, loads, revenue
from arrbook.plans.definitions import build_query_sql
from arrbook.sources.schemas import SCHEMAS
from arrbook.warehouse import incremental
from arrbook.warehouse.health import HealthTarget
from arrbook.warehouse.marts import MARTS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    metric_rows,
    rows_of,
    run_sql,
    create_source_df,
    stop_after_commit,
    write_source_tables,
)

_INCREMENTAL_LOADS = {
    "metrics_merge": (
        "raw_metric_changes",
        lambda target_dir, book: incremental.metrics_target(target_dir, book.metrics),
    ),
    "accounts_upsert": (
        "raw_account_changes",
        lambda target_dir, book: incremental.accounts_target(target_dir, book.accounts),
    ),
    "health_incremental_refresh": ("raw_metric_changes", HealthTarget),
}


@pytest.fixture(scope="module")
def merged_dir(awkward_dir, tmp_path_factory):
    """Write the edge-case dataset with all metric changes applied and return its directory."""
    columns = SCHEMAS["raw_monthly_metrics"].names
    metrics = [
        dict(zip(columns, row))
        for row in run_sql(awkward_dir, build_query_sql("merged_metrics"))
    ]
    tables = {**generate_edge_case_tables(), "raw_monthly_metrics": metrics}
    return write_source_tables(tmp_path_factory.mktemp("merged"), **tables)


@pytest.mark.parametrize("name", _INCREMENTAL_LOADS)
def test_load_interrupted_mid_batch_resumes_with_new_changes(
    spark, awkward_dir, tmp_path, name
):
    book, (feed_table, open_target) = Book(spark, awkward_dir), _INCREMENTAL_LOADS[name]
    feed_df = book.table(feed_table)
    target_dir = str(tmp_path)
    early_feed_df = feed_df.filter(
        F.col("received_at") < datetime(2025, 7, 1, tzinfo=timezone.utc)
    )
    with stop_after_commit(version=2), pytest.raises(InterruptedError):
        incremental.apply_feed(
            open_target(target_dir, book), early_feed_df, deliveries=3
        )
    assert incremental.read_feed_progress(spark, target_dir)[0] == 1

    resumed_target = open_target(target_dir, book)
    incremental.apply_feed(resumed_target, feed_df)
    assert_matches_definition(resumed_target.rows(), name, awkward_dir)
    applied_through = incremental.read_feed_progress(spark, target_dir).applied_through
    assert [(applied_through.replace(tzinfo=None),)] == rows_of(
        feed_df.agg(F.max("received_at"))
    )


def test_replayed_or_older_change_does_not_undo_delete(spark, tmp_path):
    (row,) = metric_rows("A", 100)
    target = incremental.metrics_target(
        str(tmp_path), create_source_df(spark, "raw_monthly_metrics", [row])
    )
    delete_change = {
        **row,
        "change_id": 1,
        "changed_at": "2024-03-02",
        "is_deleted": True,
    }
    older_change = {
        **row,
        "change_id": 2,
        "changed_at": "2024-03-01",
        "is_deleted": False,
    }
    same_time_greater_id = {
        **delete_change,
        "change_id": 3,
        "is_deleted": False,
        "arr_usd": None,
    }

    target.apply(1, create_source_df(spark, "raw_metric_changes", [delete_change]))
    target.apply(
        2, create_source_df(spark, "raw_metric_changes", [older_change, delete_change])
    )
    assert target.rows().isEmpty() and target.changed_accounts(2).isEmpty()
    target.apply(
        3, create_source_df(spark, "raw_metric_changes", [same_time_greater_id])
    )
    assert rows_of(target.rows(), "arr_usd", "last_change_id") == [(None, 3)]


def test_change_received_exactly_at_watermark_is_applied(spark, tmp_path):
    timestamps = {
        "changed_at": "2024-03-01",
        "received_at": "2024-03-01T00:00:00.000001",
    }
    changes = [
        {"change_id": change_id, "account_id": f"A{change_id}", **timestamps}
        for change_id in (1, 2)
    ]
    target = incremental.accounts_target(
        str(tmp_path), create_source_df(spark, "raw_accounts", [])
    )
    incremental.apply_feed(
        target, create_source_df(spark, "raw_account_changes", changes[:1])
    )
    (tmp_path / "progress" / "00000002.json").write_text('{"delivery": 2, "applied_thr')
    incremental.apply_feed(
        target, create_source_df(spark, "raw_account_changes", changes)
    )
    assert rows_of(target.rows(), "account_id", "last_change_id") == [
        ("A1", 1),
        ("A2", 2),
    ]


def test_late_arriving_file_is_applied_once(spark, tmp_path):
    changes = [
        {
            "change_id": change_id,
            "account_id": account_id,
            "changed_at": day,
            "received_at": day,
        }
        for change_id, (account_id, day) in enumerate(
            [("A", "2024-03-05"), ("A", "2024-03-01"), ("B", "2024-03-01")]
        )
    ]
    target = incremental.accounts_target(
        str(tmp_path), create_source_df(spark, "raw_accounts", [])
    )
    for available_changes in (changes[:1], changes, changes):
        incremental.apply_feed(
            target, create_source_df(spark, "raw_account_changes", available_changes)
        )
    assert rows_of(target.rows(), "account_id", "last_change_id") == [
        ("A", 0),
        ("B", 2),
    ]
    assert target.table.latest_version() == 2 and rows_of(
        target.changed_accounts(2)
    ) == [("B",)]


def test_marts_match_definitions_after_incremental_refresh(
    spark, awkward_dir, merged_dir, tmp_path
):
    loads.health_incremental_refresh(spark, awkward_dir, tmp_path)
    for name in MARTS:
        assert_matches_definition(
            Warehouse(spark, tmp_path).table(name), name, merged_dir
        )


def test_new_month_includes_invoices_added_since_previous_run(spark, tmp_path):
    january, february = metric_rows("A", 100, 120)
    initial_tables = {
        "raw_accounts": [{"account_id": "A"}],
        "raw_monthly_metrics": [january],
    }
    HealthTarget(
        str(tmp_path / "fact"),
        Book(spark, write_source_tables(tmp_path / "then", **initial_tables)),
    )

    invoice = {
        "invoice_id": "I",
        "account_id": "A",
        "invoice_date": "2024-02-29",
        "amount_usd": 10,
    }
    book = Book(
        spark,
        write_source_tables(tmp_path / "now", **initial_tables, raw_invoices=[invoice]),
    )
    target = HealthTarget(str(tmp_path / "fact"), book)
    change = {
        **february,
        "change_id": 1,
        "changed_at": "2024-03-01",
        "is_deleted": False,
    }
    target.apply(1, create_source_df(spark, "raw_metric_changes", [change]))
    assert rows_of(
        target.rows(), "arr_usd", "prior_arr_usd", "invoiced_amount_usd"
    ) == [
        (100, None, 0),
        (120, 100, 10),
    ]


def test_published_and_restated_bridges_are_readable_by_label(
    spark, awkward_dir, merged_dir, tmp_path
):
    revenue.bridge_restatement(spark, awkward_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    assert_matches_definition(
        warehouse.table("revenue_bridge_published"), "revenue_bridge", awkward_dir
    )
    assert_matches_definition(
        warehouse.table("revenue_bridge_restated"), "revenue_bridge", merged_dir
    )


def test_extract_overwrites_one_partition_and_preserves_others(spark, tmp_path):
    def make_tickets(*days):
        return [
            {"ticket_id": ticket_id, "account_id": "A", "opened_at": day}
            for ticket_id, day in enumerate(days)
        ]

    both_months_dir = write_source_tables(
        tmp_path / "both", raw_support_tickets=make_tickets("2025-10-01", "2025-11-01")
    )
    november_dir = write_source_tables(
        tmp_path / "november",
        raw_support_tickets=make_tickets("2025-11-01", "2025-11-30"),
    )
    engagement.monthly_support_extract(spark, both_months_dir, tmp_path / "out")
    october_files = set(tmp_path.glob("out/**/metric_month=2025-10/*"))
    extract_df = engagement.monthly_support_extract(
        spark, november_dir, tmp_path / "out"
    )
    assert rows_of(extract_df, "metric_month", "support_tickets") == [
        ("2025-10", 1),
        ("2025-11", 2),
    ]
    assert october_files and october_files == set(
        tmp_path.glob("out/**/metric_month=2025-10/*")
    )
