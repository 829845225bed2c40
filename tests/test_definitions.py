"""Check that every query with an exact SQL definition matches its rows and column types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from arrbook.plans import QUERIES
from arrbook.plans.definitions import list_defined_queries, result_columns
from tests.support import assert_matches_definition, get_physical_plan

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since on small tables each mostly waits for Spark."""
    source_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, book):
        result = QUERIES[name](spark, source_dirs[book])
        assert result.dtypes == result_columns(name)
        plan = get_physical_plan(result)
        assert not [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_definition(result, name, source_dirs[book])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {(case["name"], case["book"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("book", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(comparisons, name, book):
    comparisons[name, book].result()
