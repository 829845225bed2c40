"""Test that streaming jobs are up to date after each micro-batch and neither lose nor duplicate data on restart."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arrbook import Book
from arrbook.plans import QUERIES
from arrbook.sources.keyed_table import KeyedTable
from arrbook.sources.schemas import SCHEMAS
from arrbook.streaming.billing import InvoiceTotals
from arrbook.streaming.feeds import backfill, read_feed, ingest_new_files
from arrbook.streaming.job import STATE_PARTITIONS_SETTING
from arrbook.streaming.revenue import LiveBridge
from arrbook.streaming.risk import InterventionAlerts, LiveRiskScores
from arrbook.streaming.support import TicketVolumeAlerts
from arrbook.streaming.usage import DailyUsage, UsageSessions
from tests.awkward import generate_edge_case_tables
from tests.cases import accounts, make_metric_history
from tests.support import (
    create_arrow_table,
    assert_matches_definition,
    get_file_mtimes,
    rows_of,
    settings,
    run_jobs_concurrently,
    create_source_df,
    stop_after_commit,
    write_source_tables,
)

# Maps each SQL definition name to its job class and the static tables passed to the constructor.
_JOBS = {
    "stream_invoice_monthly": (InvoiceTotals, []),
    "stream_revenue_bridge": (LiveBridge, ["raw_accounts"]),
    "stream_account_risk": (LiveRiskScores, ["raw_accounts", "raw_monthly_metrics"]),
    "stream_ticket_pressure": (TicketVolumeAlerts, []),
    "stream_daily_usage": (DailyUsage, ["raw_accounts", "product_features"]),
    "stream_usage_sessions": (UsageSessions, []),
}
_SOURCE_TABLES = {
    **{name: job_class.source_table for name, (job_class, _) in _JOBS.items()},
    "stream_intervention_alerts": InterventionAlerts.source_table,
}


def _land_and_process(job, landing_dir, records):
    """Write the records to a new file in the landing directory and run the job on all available input."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        create_arrow_table(job.source_table, records),
        landing_dir / f"{file_index}.parquet",
    )
    job.catch_up(
        read_feed(job.spark, str(landing_dir), job.source_table, files_per_batch=1)
    )


@pytest.mark.parametrize("name", _JOBS)
def test_job_recovers_from_failure_between_write_and_checkpoint(
    spark, awkward_dir, tmp_path, name
):
    job_class, static_tables = _JOBS[name]
    tables = generate_edge_case_tables()
    landing_dir = tmp_path / "landing"
    first, second, third = (
        tables[job_class.source_table][start::3] for start in range(3)
    )

    def create_job():
        return job_class(
            spark, tmp_path / "job", *map(Book(spark, awkward_dir).table, static_tables)
        )

    _land_and_process(create_job(), landing_dir, first)
    first_batch_dir = write_source_tables(
        tmp_path / "so_far", **{**tables, job_class.source_table: first}
    )
    assert_matches_definition(create_job().result(), name, first_batch_dir)

    with stop_after_commit(), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        _land_and_process(create_job(), landing_dir, second)
    _land_and_process(create_job(), landing_dir, third + first)
    assert_matches_definition(create_job().result(), name, awkward_dir)


def test_alert_is_appended_exactly_once_across_restarts(spark, awkward_dir, tmp_path):
    accounts_df = Book(spark, awkward_dir).accounts
    metrics = generate_edge_case_tables()["raw_monthly_metrics"]
    for records in (metrics[::2], metrics):
        job = InterventionAlerts(spark, tmp_path / "job", accounts_df)
        _land_and_process(job, tmp_path / "landing", records)
    assert_matches_definition(job.result(), "stream_intervention_alerts", awkward_dir)


def test_invalid_invoices_are_quarantined_once(spark, tmp_path):
    job = InvoiceTotals(spark, tmp_path / "job")
    invoices = [
        {"invoice_id": "undated", "account_id": "A"},
        {"invoice_id": "ownerless", "invoice_date": "2024-01-01"},
    ]
    _land_and_process(job, tmp_path / "landing", invoices)
    _land_and_process(job, tmp_path / "landing", invoices)
    assert rows_of(job.quarantined(), "invoice_id") == [("ownerless",), ("undated",)]
    assert job.result().isEmpty()


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path):
    def make_event(event_id, day_time):
        return {
            "event_id": event_id,
            "account_id": "A",
            "user_id": 1,
            "event_at": f"2025-01-{day_time}",
        }

    job = UsageSessions(spark, tmp_path / "job")
    landing_dir = tmp_path / "landing"
    _land_and_process(
        job,
        landing_dir,
        [
            make_event(1, "01T23:40"),
            make_event(2, "02T00:40"),
            make_event(3, "02T01:10:00.000001"),
        ],
    )
    assert job.result().count() == 3
    _land_and_process(job, landing_dir, [make_event(4, "02T00:10")])
    assert rows_of(job.result(), "session_start", "event_count") == [
        (datetime(2025, 1, 1, 23, 40), 3),
        (datetime(2025, 1, 2, 1, 10, 0, 1), 1),
    ]


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    """Run each query three times on one directory: with one file, after a second arrives, and with no new input."""
    root = tmp_path_factory.mktemp("reruns")

    def check_reruns(name):
        table = _SOURCE_TABLES[name]
        tables = generate_edge_case_tables()
        source_dir = write_source_tables(root / name, **tables)
        output = root / name / "out"
        table_dir = Path(source_dir, f"{table}.parquet")
        parts = [tables[table][0::2], tables[table][1::2]]
        table_dir.unlink()
        table_dir.mkdir()
        for file_number, records in enumerate(parts, 1):
            pq.write_table(
                create_arrow_table(table, records), table_dir / f"{file_number}.parquet"
            )
            assert_matches_definition(
                QUERIES[name](spark, source_dir, output), name, source_dir
            )
            batch_ids = {
                path.name
                for path in output.glob("streams/*/checkpoints/*/commits/[0-9]*")
            }
            assert len(batch_ids) == 2 * file_number
        mtimes = get_file_mtimes(output)
        assert_matches_definition(
            QUERIES[name](spark, source_dir, output), name, source_dir
        )
        assert not [
            path
            for path, _ in get_file_mtimes(output).items() - mtimes.items()
            if path.suffix == ".parquet"
        ]
        landed_count = sum(
            pq.read_metadata(path).num_rows
            for path in output.glob("streams/*/landing/*/*.parquet")
        )
        assert landed_count == sum(
            len({repr(row) for row in create_arrow_table(table, part).to_pylist()})
            for part in parts
        )

    yield from run_jobs_concurrently(request, check_reruns)


@pytest.mark.parametrize("name", _SOURCE_TABLES)
def test_query_ingests_each_new_file_exactly_once(reruns, name):
    reruns[name].result()


def test_overwritten_csv_file_is_reingested_and_deduplicated(spark, tmp_path):
    job = InvoiceTotals(spark, tmp_path / "job")
    header = ",".join(SCHEMAS["raw_invoices"].names)
    for lines in (
        ["I1,A,2024-01-01,10,,"] * 500,
        ["I1,A,2024-01-01,10,,", "I2,A,2024-01-02,5,,"],
    ):
        (tmp_path / "raw_invoices.csv").write_text("\n".join([header, *lines]))
        ingest_new_files(job, Book(spark, tmp_path))
    assert pq.read_table(tmp_path / "job" / "landing").num_rows == 3
    with settings(spark, {STATE_PARTITIONS_SETTING: 3}):
        assert rows_of(backfill(job, Book(spark, tmp_path)), "invoiced_amount_usd") == [
            (15,)
        ]
    assert sorted(
        path.name for path in tmp_path.glob("job/checkpoints/totals/state/0/[0-9]*")
    ) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_single_account_batch_reads_only_its_bucket(spark, tmp_path):
    account_ids = [f"A{i}" for i in range(60)]
    job = LiveBridge(
        spark,
        tmp_path / "job",
        create_source_df(spark, "raw_accounts", accounts(account_ids)),
    )
    _land_and_process(
        job,
        tmp_path / "landing",
        [row for key in account_ids for row in make_metric_history(key, 100)],
    )
    original_lookup = KeyedTable.lookup
    files_read = []

    def spy_lookup(table, *args):
        df = original_lookup(table, *args)
        files_read.extend(df.inputFiles())
        return df

    with patch.object(KeyedTable, "lookup", spy_lookup):
        _land_and_process(
            job, tmp_path / "landing", make_metric_history("A7", ..., 130)
        )
    assert len(list(tmp_path.glob("job/balances/changes/version=0/bucket=*"))) > 10
    assert len({Path(path).parent.name for path in files_read}) == 1
    assert rows_of(job.result(), "new_arr_usd", "expansion_arr_usd") == [
        (0, 30),
        (6000, 0),
    ]
