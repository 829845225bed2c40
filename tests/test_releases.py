"""Check that readers see a complete, validated version of the marts, even during or after an interrupted release."""

from unittest.mock import patch

import pytest

from arrbook import Warehouse
from arrbook.plans import loads
from arrbook.warehouse import releases
from arrbook.warehouse.store import QUARANTINE
from tests.cases import FEB, JAN, accounts, metric_change_rows, make_metric_history
from tests.support import rows_of, write_source_tables


def test_candidate_is_published_only_when_complete_and_valid(spark, tmp_path):
    release_store = releases.ReleaseStore(Warehouse(spark, tmp_path / "out"))

    def run_release(february_arr):
        tables = {
            "raw_accounts": accounts("A"),
            "raw_monthly_metrics": make_metric_history("A", 100),
        }
        changes = metric_change_rows(make_metric_history("A", ..., february_arr))
        source_dir = write_source_tables(
            tmp_path / str(february_arr), **tables, raw_metric_changes=changes
        )
        return set(
            rows_of(
                loads.warehouse_release(spark, source_dir, tmp_path / "out"),
                "violations",
                "published_version",
            )
        )

    def read_ending_arr(version):
        return rows_of(
            version.table("revenue_bridge"), "metric_month", "ending_arr_usd"
        )

    assert run_release(120) == {(0, "candidate")}
    reader_snapshot = release_store.open()

    with patch.object(
        releases, "run_checks", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_release(130)
    assert read_ending_arr(release_store.open()) == [(JAN, 100), (FEB, 120)]

    assert run_release(0) == {(0, "base"), (1, "base")}
    assert (
        read_ending_arr(release_store.open())
        == read_ending_arr(release_store.open("base"))
        == [(JAN, 100)]
    )
    assert rows_of(
        release_store.open("candidate").table("segment_coverage", QUARANTINE),
        "metric_month",
    ) == [(FEB,)]
    assert read_ending_arr(reader_snapshot) == [(JAN, 100), (FEB, 120)]
