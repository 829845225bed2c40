"""Test helpers for building small source tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from arrbook.plans.definitions import build_query_sql, result_columns
from arrbook.sources.keyed_table import KeyedTable
from arrbook.sources.schemas import SCHEMAS

Record = Mapping[str, object]


def create_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Create an Arrow table from records using the source table's schema.

    Missing columns are null. Dates, timestamps and decimals may be passed as strings.
    """
    schema = to_arrow_schema(SCHEMAS[table_name])
    rows = [
        {
            column: _cast_value(value, schema.field(column).type)
            for column, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(rows, schema)


def create_source_df(
    spark: SparkSession, table_name: str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from records using the source table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, records))


def write_source_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def run_sql(source_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the tables in ``source_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(source_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(statement).fetchall()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals to floats and timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order.

    Floats must be within a relative or absolute tolerance of 1e-9 and differ by less than 0.004 (well under a cent).
    """
    expected = _sort_rows(tuple(map(_normalize_value, row)) for row in expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sort_rows(actual), expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_definition(
    result_df: DataFrame, query_name: str, source_dir: str
) -> None:
    """Assert that ``result_df`` matches the output of the named SQL definition run against ``source_dir``."""
    columns = [column for column, _ in result_columns(query_name)]
    assert_same_rows(
        rows_of(result_df, *columns), run_sql(source_dir, build_query_sql(query_name))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_jobs_concurrently(
    request: pytest.FixtureRequest, job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``job`` for the ``name`` parameter of each selected test that uses the calling fixture.

    Yields the futures keyed by name. Threads help because, on tables this small, each job mostly waits for Spark.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(job, name) for name in names}
    pool.shutdown(cancel_futures=True)


def metric_rows(
    account_id: str, *arr_by_month: object, **measures: object
) -> list[Record]:
    """Build one active metric row per ARR value, for consecutive months starting at 2024-01."""
    return [
        {
            "account_id": account_id,
            "metric_month": f"{2024 + index // 12}-{index % 12 + 1:02}",
            "arr_usd": arr,
            "active_flag": 1,
            **measures,
        }
        for index, arr in enumerate(arr_by_month)
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected, counted or written within the context."""
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    patched_write = property(capture_plan(df_class.write.fget))
    with patch.multiple(
        df_class,
        collect=capture_plan(df_class.collect),
        count=capture_plan(df_class.count),
        write=patched_write,
    ):
        yield plans


def count_table_scans(table_name: str, plans: Iterable[str]) -> int:
    """Count the Parquet scans of a table across the physical plans. File listings are not counted."""
    nodes = [node for plan in plans for node in plan.split("\n\n")]
    return sum(
        ") Scan parquet" in node and f"/{table_name}.parquet]" in node for node in nodes
    )


@contextmanager
def stop_after_commit(version: int | None = None) -> Iterator[None]:
    """Simulate a job failure immediately after a ``KeyedTable`` commit, only at ``version`` if specified."""
    original_commit = KeyedTable.commit

    def commit_and_fail(table: KeyedTable, commit_version: int, df: DataFrame) -> None:
        original_commit(table, commit_version, df)
        if version in (None, commit_version):
            raise InterruptedError

    with patch.object(KeyedTable, "commit", commit_and_fail):
        yield


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    return value


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [0 if isinstance(value, float) else value for value in row]
        float_values = [value for value in row if isinstance(value, float)]
        return [(value is not None, value) for value in exact_values], float_values

    return sorted(rows, key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
            and abs(found - wanted) < 0.004
        )
    return found == wanted
