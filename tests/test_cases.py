"""Check queries against hand-computed results, with keyed input rows duplicated and in reverse order."""

import pytest

from arrbook.plans import QUERIES
from tests.cases import CASES
from tests.support import (
    assert_same_rows,
    rows_of,
    run_jobs_concurrently,
    write_source_tables,
)

_TABLES_WITHOUT_DUPLICATES = (
    "raw_accounts",
    "raw_account_links",
    "raw_marketing_spend",
    "product_features",
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(name):
        tables = {
            table: rows[::-1] * (1 if table in _TABLES_WITHOUT_DUPLICATES else 2)
            for table, rows in CASES[name][0].items()
        }
        return rows_of(
            QUERIES[name](spark, write_source_tables(base_dir / name, **tables))
        )

    yield from run_jobs_concurrently(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
