"""Tests for schema validation, CSV reading and writing, line validation and the shared scratch directory."""

import csv
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from arrbook import Book, Warehouse
from arrbook.plans import loads, revenue
from arrbook.sources import csv_files, extract_lines, scratch
from arrbook.sources.schemas import SCHEMAS
from arrbook.sources.tables import SchemaError
from arrbook.warehouse.extracts import REJECTED_LINES, export_sources
from arrbook.warehouse.store import CSV, QUARANTINE
from tests.support import (
    create_arrow_table,
    assert_matches_definition,
    metric_rows,
    rows_of,
    settings,
    create_source_df,
    write_source_tables,
)

# Synthetic invoice lines mapped to their expected validation status. Most are deliberately invalid.
_CSV_LINE_CASES = {
    "I1,A,2024-02-29,-0012.5,0.1234,-3": "loaded",
    '"I ""1"", x","","2024-01-01","9999999999999999.99","","2147483647"': "loaded",
    " ,,,,,": "loaded",
    "": "malformed",
    None: "malformed",
    "I1,A,2024-01-01,1,0": "malformed",
    "I1,A,2024-01-01,1,0,1,": "malformed",
    'I1,A,2024-01-01,1,0,"1': "malformed",
    'I1,A"B,2024-01-01,1,0,1': "malformed",
    'I1,"A"B,2024-01-01,1,0,1': "malformed",
    'I1,A,2024-01-01,1,0,1,"': "malformed",
    ",A,never,1,0,1": "missing_key",
    '"",A,2024-01-01,1,0,1': "missing_key",
    "I1,A,2023-02-29,1,0,1": "bad_value",
    "I1,A,2024-1-1,1,0,1": "bad_value",
    "I1,A,2024-01-01,1.005,0,1": "bad_value",
    "I1,A,2024-01-01,1e2,0,1": "bad_value",
    "I1,A,2024-01-01, 1,0,1": "bad_value",
    "I1,A,2024-01-01,.5,0,1": "bad_value",
    "I1,A,2024-01-01,10000000000000000,0,1": "bad_value",
    "I1,A,2024-01-01,1,0,2147483648": "bad_value",
    "I1,A,2024-01-01,1,0,1.0": "bad_value",
    "I1,A,2024-01-01,1,0,٣": "bad_value",
    'I1,A,2024-01-01,1,0,"1\n"': "bad_value",
}


def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path):
    Book(spark, write_source_tables(tmp_path)).table("raw_accounts")
    accounts = create_arrow_table("raw_accounts", []).drop_columns(
        ["region", "signup_date"]
    )
    mistyped = accounts.append_column("signup_date", pa.array([], pa.string()))
    pq.write_table(mistyped, tmp_path / "raw_accounts.parquet")
    with pytest.raises(
        SchemaError,
        match="region .* is missing; signup_date should be date but is string",
    ):
        Book(spark, tmp_path).table("raw_accounts")


@pytest.mark.parametrize(
    ("column", "kind", "message"),
    [
        ("arr_usd", None, "arr_usd is missing in .*1.parquet"),
        ("arr_usd", pa.float64(), "disagree on the type"),
        ("active_seats", pa.int32(), "disagree on the type"),
    ],
)
def test_schema_mismatch_in_one_file_fails_refresh_before_any_write(
    spark, tmp_path, column, kind, message
):
    source_dir = write_source_tables(tmp_path / "in")
    table_dir = tmp_path / "in" / "raw_monthly_metrics.parquet"
    valid = create_arrow_table("raw_monthly_metrics", metric_rows("A", 100))
    invalid = valid.drop_columns(column)
    table_dir.unlink()
    table_dir.mkdir()
    for i, part in enumerate(
        [
            valid,
            invalid.append_column(column, pa.array([1], kind)) if kind else invalid,
            valid,
        ]
    ):
        pq.write_table(part, table_dir / f"{i}.parquet")
    with pytest.raises(SchemaError, match=message):
        loads.warehouse_refresh(spark, source_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "raw_metric_changes",
            ["account_id", "change_id", "changed_at", "csat_score", "is_deleted"],
        ),
        ("raw_invoices", ["days_to_pay", "invoice_date"]),
    ],
)
def test_missing_column_of_any_type_is_distinguished_from_nulls_and_extreme_values(
    spark, tmp_path, name, columns
):
    table_dir = tmp_path / f"{name}.parquet"
    table_dir.mkdir()
    extremes = {"csat_score": -999, "is_deleted": True, "invoice_date": "9998-01-01"}
    pq.write_table(create_arrow_table(name, [{}]), table_dir / "nulls.parquet")
    pq.write_table(
        create_arrow_table(
            name, [{column: extremes.get(column) for column in columns}]
        ),
        table_dir / "edge.parquet",
    )
    assert Book(spark, tmp_path).table(name).count() == 2
    pq.write_table(
        create_arrow_table(name, [{}]).drop_columns(columns),
        table_dir / "short.parquet",
    )
    with pytest.raises(
        SchemaError, match=".*".join(f"{column} is missing in" for column in columns)
    ):
        Book(spark, tmp_path).table(name)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_invoices"):
        Book(spark, tmp_path).table("raw_invoices")


def test_special_characters_round_trip_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    names = [
        "a,b",
        '"',
        '""',
        'a\\"b',
        "\\",
        " x ",
        "\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
    ]
    names += ["#x", "null", "😀", "\ufeffx", "a\u2028b", "a\x00b", "\x00"]
    amount = "1234567890123456.70"
    records = [
        {"account_id": name, "account_name": name * 3000, "initial_arr_usd": amount}
        for name in names
    ]
    accounts = create_source_df(spark, "raw_accounts", records)
    csv_files.write_csv(accounts.coalesce(1), str(tmp_path / "out"))
    assert rows_of(
        csv_files.read_csv(spark, str(tmp_path / "out"), accounts.schema)
    ) == rows_of(accounts)
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == accounts.columns
    assert sorted(rows) == sorted(
        [name, name * 3000, "", "", "", "", amount] for name in names
    )


def test_record_numbers_are_consecutive_across_files(spark, tmp_path):
    ids_df = spark.range(1, 301).selectExpr("id", "'all' AS folder")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        csv_files.write_csv(
            ids_df.repartition(5).orderBy("id"),
            str(tmp_path / "out"),
            records_per_file=11,
        )
    records = csv_files.read_csv(spark, str(tmp_path / "out"), ids_df.schema)
    numbered = csv_files.with_record_numbers(
        records.select("*", *csv_files.record_position_columns()), "folder"
    )
    assert rows_of(numbered, "id", "record_no") == [(i, i) for i in range(1, 301)]


def test_exported_csv_is_readable_as_source_directory(spark, awkward_dir):
    warehouse = Warehouse(spark)
    export_sources(warehouse, Book(spark, awkward_dir).core_sources)
    assert_matches_definition(
        revenue.growth_mix(spark, warehouse.path(CSV)), "growth_mix", awkward_dir
    )


def test_line_validation_assigns_first_matching_status(spark):
    records = [
        {"source_table": "raw_invoices", "line_no": 2, "line_text": text}
        for text in _CSV_LINE_CASES
    ]
    validated = extract_lines.validate_lines(
        create_source_df(spark, "raw_extract_lines", records)
    )
    assert dict(rows_of(validated, "line_text", "status")) == _CSV_LINE_CASES
    loaded = extract_lines.parse_loaded_rows(validated, "raw_invoices")
    assert loaded.schema == SCHEMAS["raw_invoices"]
    assert rows_of(loaded, "invoice_id", "account_id", "days_to_pay") == [
        (" ", None, None),
        ('I "1", x', None, 2147483647),
        ("I1", "A", -3),
    ]


def test_csv_build_keeps_last_valid_line_and_quarantines_invalid_lines(spark, tmp_path):
    line_template = "2024-01,A,{},1,,,,,,"
    input_files = {
        "raw_accounts/1.csv": ["header", "A,Alpha,,,,,"],
        "raw_monthly_metrics/1.csv": [
            "header",
            *(line_template.format(arr) for arr in range(50)),
            "cut off",
        ],
        "raw_monthly_metrics/2.csv": [
            "header",
            line_template.format(70),
            line_template.format("oops"),
        ],
    }
    for name, lines in input_files.items():
        path = tmp_path / "in" / "deliveries" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        bridge = loads.csv_warehouse_build(spark, tmp_path / "in", tmp_path / "out")
    assert rows_of(bridge, "metric_month", "ending_arr_usd") == [("2024-01", 70)]
    rejected = Warehouse(spark, tmp_path / "out").table(REJECTED_LINES, QUARANTINE)
    assert rows_of(rejected, "file_name", "line_no", "line_text", "status") == [
        ("1.csv", 52, "cut off", "malformed"),
        ("2.csv", 3, line_template.format("oops"), "bad_value"),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
