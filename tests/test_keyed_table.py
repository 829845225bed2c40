"""Tests for KeyedTable upserts, deletes, commit retries and snapshots."""

import random

import pytest
from pyspark.sql import functions as F

from arrbook.sources.keyed_table import BUCKETS_SETTING, KeyedTable
from tests.support import rows_of, settings


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "name string, amount bigint", ["name"], snapshot_every=3
    )


def _commit(table, version, *rows):
    table.commit(
        version,
        table.spark.createDataFrame(
            rows, "name string, amount bigint, is_removed boolean"
        ),
    )


def test_every_version_matches_reference_dict(table):
    rng, expected, history = random.Random(5), {}, []
    for version in range(8):
        rows = [
            (name, version, rng.random() < 0.3)
            for name in rng.sample(["a", "b", "c", "d", None], 3)
        ]
        _commit(table, version, *rows)
        expected.update(
            {name: None if is_removed else amount for name, amount, is_removed in rows}
        )
        history.append(
            {name: amount for name, amount in expected.items() if amount is not None}
        )
    assert [dict(rows_of(table.read(version))) for version in range(8)] == history
    input_dirs = {tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()}
    assert input_dirs == {
        ("snapshots", "version=5"),
        ("changes", "version=6"),
        ("changes", "version=7"),
    }


def test_interrupted_commit_is_invisible_and_can_be_retried(table, tmp_path):
    assert table.read().isEmpty()
    _commit(table, 0, ("a", 1, False))
    partial_commit_dir = tmp_path / "changes" / "version=1"
    partial_commit_dir.mkdir()
    (partial_commit_dir / "part-00000.parquet").write_bytes(b"PAR1")
    assert rows_of(table.read()) == [("a", 1)]
    _commit(table, 1, ("b", 2, False))
    _commit(table, 1, ("c", 3, False))
    assert rows_of(table.read()) == [("a", 1), ("c", 3)]


def test_add_is_idempotent_per_version(spark, table):
    _commit(table, 0, ("a", 1, False), (None, 1, False), ("b", 1, False))
    increments_df = spark.createDataFrame(
        [("a", 2), ("a", 3), (None, None), ("c", 4)], table.schema
    )
    table.add(1, increments_df)
    table.add(1, increments_df)
    assert rows_of(table.read()) == [(None, 1), ("a", 6), ("b", 1), ("c", 4)]


def test_lookup_returns_latest_rows_matching_keys_and_filter(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "name string, month string",
        ["name"],
        "month",
        snapshot_every=2,
    )
    versions = [
        [
            ("old", "2024-01"),
            ("renewed", "2024-01"),
            ("recent", "2024-03"),
            ("unwanted", "2024-03"),
        ],
        [("renewed", "2024-03")],
        [("renewed", "2024-04")],
    ]
    for version, rows in enumerate(versions):
        table.commit(version, spark.createDataFrame(rows, table.schema))
    keys_df = spark.createDataFrame(
        [("old",), ("renewed",), ("recent",)], "name string"
    )
    matched_df = table.lookup(2, keys_df, where=F.col("month") >= "2024-03")
    assert rows_of(matched_df) == [("recent", "2024-03"), ("renewed", "2024-04")]


def test_snapshots_rewrite_only_changed_buckets_and_keep_emptied_buckets_empty(
    spark, tmp_path
):
    def open_table():
        schema = "name string, amount bigint"
        return KeyedTable(
            spark, str(tmp_path), schema, ["name"], snapshot_every=2, bucket_by=["name"]
        )

    with settings(spark, {BUCKETS_SETTING: 31}):
        _commit(open_table(), 0, ("a", 0, False), ("b", 0, False), ("c", 0, False))
    assert len(list(tmp_path.glob("changes/version=0/bucket=*"))) == 3
    for version, row in enumerate(
        [("a", 1, True), ("b", 2, False), ("b", 3, False), ("b", 4, False)], 1
    ):
        _commit(open_table(), version, row)
    assert sorted(
        path.parent.name for path in tmp_path.glob("snapshots/*/bucket=*")
    ) == ["version=1", "version=3"]
    assert rows_of(open_table().read()) == [("b", 4), ("c", 0)]
    assert rows_of(
        open_table().lookup(3, spark.createDataFrame([("a",), ("b",)], "name string"))
    ) == [("b", 3)]


def test_versions_cannot_be_skipped(table):
    with pytest.raises(ValueError, match="cannot take version 1"):
        _commit(table, 1, ("a", 1, False))
