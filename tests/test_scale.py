"""Cluster-scale behavior: data skew, joins without broadcasts, shuffle counts, column pruning and filter pushdown."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from arrbook import Book, Warehouse
from arrbook.operators import facts, totals
from arrbook.operators.lookups import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    find_hot_keys,
    salted_join,
)
from arrbook.operators.slices import with_running_totals
from arrbook.plans import QUERIES
from arrbook.warehouse.marts import MARTS, build_mart, refresh_marts
from tests.support import (
    assert_matches_definition,
    metric_rows,
    get_physical_plan,
    plans_run,
    rows_of,
    settings,
    create_source_df,
    write_source_tables,
)

_ROW_COUNT = 30_000


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate a cluster: many shuffle partitions, no AQE coalescing and no automatic broadcast joins."""
    conf = {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, "busy").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    return spark.range(_ROW_COUNT).withColumn("key", key)


def _max_partition_fraction(df):
    sizes = (
        df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .value_counts()
    )
    return max(size["counts"] for size in sizes.to_pylist()) / _ROW_COUNT


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "account_billing_ledger",
        "account_history",
        "monthly_support_extract",
        "account_family_roots",
    ],
)
def test_results_are_correct_when_skewed_account_spans_partitions(
    spark, awkward_dir, name
):
    assert_matches_definition(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_totals_distribute_skewed_group_across_partitions(skewed):
    totals_df = with_running_totals(skewed, ["key"], ["id"], rows=F.lit(1))
    hot_df = totals_df.filter("id % 3 <> 1")
    assert (
        hot_df.filter(
            f"running_rows = id div 3 + 1 AND total_rows = {_ROW_COUNT // 3}"
        ).count()
        == _ROW_COUNT * 2 // 3
    )
    assert _max_partition_fraction(totals_df) < 0.1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("1", 2), (None, 3)], "key string, found int"
    )
    joined = salted_join(
        skewed, lookup_df, "key", find_hot_keys(skewed, "key"), spread_by="id"
    )
    assert dict(joined.groupBy("found").count().collect()) == {
        1: _ROW_COUNT // 3,
        2: 1,
        None: _ROW_COUNT * 2 // 3 - 1,
    }
    assert _max_partition_fraction(joined) < 0.1


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("size", [MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1])
def test_table_is_broadcast_only_within_row_limit(spark, skewed, size):
    joined = skewed.join(broadcast_if_small(spark.range(size)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == (
        size == MAX_BROADCAST_ROWS
    )
    assert joined.count() == _ROW_COUNT


def test_concentration_is_exact_for_tightly_clustered_arr(spark, tmp_path):
    amounts = {f"A{i}": f"1000.{i % 7:02}" for i in range(203)}
    source_dir = write_source_tables(
        tmp_path,
        raw_accounts=[{"account_id": account} for account in amounts],
        raw_monthly_metrics=[
            row
            for account, arr in amounts.items()
            for row in metric_rows(account, arr, 5)
        ],
    )
    assert_matches_definition(
        QUERIES["arr_concentration"](spark, source_dir), "arr_concentration", source_dir
    )


def test_revenue_bridge_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(build_mart("revenue_bridge", Book(spark, sample_dir)))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "account_id:string",
        "metric_month:string,account_id:string,arr_usd:decimal(18,2)",
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fact_table_shuffles_metrics_and_invoices_twice_each_and_accounts_once(
    spark, sample_dir
):
    assert (
        len(
            re.findall(
                r"\) Exchange", get_physical_plan(Book(spark, sample_dir).health)
            )
        )
        == 5
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_partial_refresh_totals_shuffle_and_sort_metrics_once(
    spark, awkward_dir, tmp_path
):
    with plans_run(spark) as plans:
        refresh_marts(
            Warehouse(spark, tmp_path),
            Book(spark, awkward_dir),
            ["revenue_bridge", "renewal_windows"],
        )
    (plan,) = [
        plan
        for plan in plans
        if "lag(arr_usd" in plan and "raw_monthly_metrics" in plan
    ]
    assert (
        len(re.findall(r"hashpartitioning\(account_id#\d+, 24\), ENSURE", plan)) == 1
    ), "only the accounts"
    assert (
        plan.count("REPARTITION_BY_COL") == 1
        and len(re.findall(r"\) Sort\b", plan)) == 2
    )
    for name in ("revenue_bridge", "renewal_windows"):
        assert_matches_definition(
            Warehouse(spark, tmp_path).table(name), name, awkward_dir
        )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("report", ["dashboard_snapshot", "stored_warehouse_review"])
def test_all_marts_share_one_shuffle_per_source(spark, awkward_dir, tmp_path, report):
    with plans_run(spark) as plans:
        QUERIES[report](spark, awkward_dir, tmp_path)
    shuffles = re.findall(
        r"hashpartitioning\(account_id#.*\), ([A-Z_]+)", "\n".join(plans)
    )
    assert shuffles == [
        "ENSURE_REQUIREMENTS",
        *["REPARTITION_BY_NUM"] * 2,
    ], "row counts, accounts and metrics"
    (plan,) = [plan for plan in plans if "lag(arr_usd" in plan and "account_id" in plan]
    assert len(re.findall(r"\) Sort\b", plan)) == 2
    for name in MARTS:
        assert_matches_definition(
            Warehouse(spark, tmp_path).table(name), name, awkward_dir
        )


def test_bucketing_deduplicates_skewed_account_and_preserves_results(spark, tmp_path):
    conflicting = metric_rows("B", 1, None, active_flag=2) + metric_rows(
        "B", 1, 4, csat_score=4
    )
    edge_cases = (
        metric_rows(None, 7) * 2000
        + metric_rows("unknown", 1, 2, 3)
        + [{"account_id": "C", "arr_usd": 8}] * 2
    )
    accounts = [
        {"account_id": key, "signup_date": "2024-01-05"}
        for key in ("A", "B", "B", "C", "silent", None)
    ]
    metrics = metric_rows("A", 5, 6) * 1000 + conflicting + edge_cases
    book = Book(
        spark,
        write_source_tables(
            tmp_path, raw_accounts=accounts, raw_monthly_metrics=metrics
        ),
    )
    bucketed = book.with_busy_accounts().in_account_buckets()
    assert (
        bucketed.metrics.filter("account_id = 'A' OR account_id IS NULL").count() == 2
    )
    for view in ("months", "current", "signups"):
        assert rows_of(getattr(bucketed, view)) == rows_of(getattr(book, view))
    assert rows_of(build_mart("cohort_retention", bucketed)) == rows_of(
        build_mart("cohort_retention", book)
    )


def test_bucketing_is_skipped_when_account_has_many_distinct_rows(spark, tmp_path):
    metrics = [row for arr in range(2000) for row in metric_rows("A", arr)]
    book = Book(
        spark, write_source_tables(tmp_path, raw_monthly_metrics=metrics)
    ).with_busy_accounts()
    assert book.in_account_buckets() is book


def test_bucketing_handles_empty_sources(spark, empty_dir):
    book = Book(spark, empty_dir).with_busy_accounts().in_account_buckets()
    assert book.months.isEmpty() and book.current.isEmpty() and book.signups.isEmpty()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deduplication_matches_with_and_without_known_skewed_accounts(
    spark, monkeypatch
):
    conflicting = metric_rows("B", 1, None, csat_score=None) + metric_rows(
        "B", None, None, 3, csat_score=4
    )
    null_key_rows = (
        metric_rows(None, 7) * 2000
        + [{"account_id": "C", "metric_month": None, "arr_usd": 8}] * 2
    )
    metrics = create_source_df(
        spark,
        "raw_monthly_metrics",
        metric_rows("A", 5, 6) * 1000 + conflicting + null_key_rows,
    )
    assert (
        facts.find_skewed_accounts(metrics) == ["A"]
        and facts.find_skewed_accounts(metrics.limit(0)) == []
    )
    for skewed_accounts in (["A"], []):
        assert rows_of(facts.distinct_metrics(metrics, skewed_accounts)) == rows_of(
            facts.distinct_metrics(metrics)
        )
    assert facts.distinct_metrics(metrics.limit(0), []).isEmpty()
    monkeypatch.setattr(facts, "BUSY_KEYS", 1)
    assert facts.find_skewed_accounts(metrics) is None


def test_at_risk_accounts_pushes_down_month_filter_and_uses_no_window(
    spark, sample_dir
):
    plan = get_physical_plan(build_mart("at_risk_accounts", Book(spark, sample_dir)))
    assert "EqualTo(metric_month," in plan and "Window" not in plan


def test_latest_scorecards_scan_only_two_months(spark, large_dir):
    with patch.object(
        totals, "materialize", wraps=totals.materialize
    ) as materialize_spy:
        months = rows_of(
            Book(spark, large_dir)
            .latest_totals("segment")
            .select("metric_month")
            .distinct()
        )
    assert len(months) == 2
    assert f"GreaterThanOrEqual(metric_month,{months[0][0]})" in get_physical_plan(
        materialize_spy.call_args.args[0]
    )


def test_kpi_summary_pushes_down_month_filter_and_uses_no_window(spark, sample_dir):
    plan = get_physical_plan(QUERIES["kpi_summary"](spark, sample_dir))
    assert "EqualTo(metric_month," in plan and "Window" not in plan


def test_cohort_mart_scans_each_source_once(spark, sample_dir):
    assert (
        get_physical_plan(
            build_mart("cohort_retention", Book(spark, sample_dir))
        ).count("ReadSchema")
        == 2
    )
