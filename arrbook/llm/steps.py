"""Materialize intermediate tables for iterative operators, and checkpoint results so interrupted jobs can resume."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.sources import files
from arrbook.sources.scratch import materialize
from arrbook.sources.tables import source_files

_ROWS_PER_FILE = 100_000


def materialize_narrow(rows: DataFrame, about_rows: int) -> DataFrame:
    """Write a narrow table to shared scratch storage, limiting the file count based on its estimated row count."""
    spark = rows.sparkSession
    num_files = max(spark.sparkContext.defaultParallelism, about_rows // _ROWS_PER_FILE)
    should_repartition = num_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartition(num_files) if should_repartition else rows)


def materialize_once(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the output path of ``compute`` under ``checkpoint_dir``, running it only if no attempt has succeeded.

    Each attempt writes to a new subdirectory, so partial output from an interrupted one is neither read nor deleted.
    """
    for name in files.list_entry_names(spark, checkpoint_dir):
        if files.exists(spark, files.join(checkpoint_dir, name, "_SUCCESS")):
            return files.join(checkpoint_dir, name)
    attempt_path = files.join(checkpoint_dir, f"attempt-{uuid.uuid4().hex}")
    compute().write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(attempt_path)
    return attempt_path


def compute_input_version(
    spark: SparkSession, input_dir: str, tables: Iterable[str]
) -> str:
    """Return a version string that changes when any file of the tables is added, rewritten or removed.

    Only file metadata is hashed; file contents are not read.
    """
    listing = union_by_name(source_files(spark, input_dir, name) for name in tables)
    return listing.agg(
        F.format_string("inputs-%016x", F.bit_xor(F.xxhash64(*listing.columns)))
    ).first()[0]
