"""Streaming sources. Each job reads its own landing directory, into which source files are ingested once."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.book import Book
from arrbook.sources import files
from arrbook.sources.keyed_table import KeyedTable
from arrbook.sources.schemas import SCHEMAS
from arrbook.sources.tables import read_source, source_files
from arrbook.streaming.job import StreamJob

LANDING_DIR = "landing"
MAX_FILES_PER_BATCH = 1000
FILES_PER_INGEST = 10_000
BACKFILL_BATCHES = 2


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``path`` recursively, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.load(
        path, "parquet", maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )


def backfill(
    job: StreamJob, book: Book, min_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Run a job over new source data in at least ``min_batches`` micro-batches and return its result."""
    file_count = ingest_new_files(job, book, min_batches)
    files_per_batch = min(
        math.ceil(file_count / min_batches) or MAX_FILES_PER_BATCH, MAX_FILES_PER_BATCH
    )
    job.catch_up(
        read_feed(book.spark, job.path(LANDING_DIR), job.source_table, files_per_batch)
    )
    return job.result()


def ingest_new_files(job: StreamJob, book: Book, min_files: int = 1) -> int:
    """Ingest new or modified source files into the landing directory and return the number of files written.

    Exact duplicates are dropped here, with partial aggregation before the shuffle. Streaming deduplication would
    send every duplicate of a key to the same task, so a producer stuck in a retry loop would cause severe skew.
    """
    spark = book.spark
    # List files before reading, so a file that arrives in between is never marked as ingested without being read.
    files_df = source_files(spark, book.source_dir, job.source_table)
    source_df = read_source(spark, book.source_dir, job.source_table)
    ingest_log = KeyedTable(
        spark, job.path("intake"), files_df.schema, files_df.columns
    )
    file_count = 0
    while True:
        pending_df = files_df.join(
            ingest_log.read(), files_df.columns, "left_anti"
        ).orderBy("file_path")
        paths = [row.file_path for row in pending_df.take(FILES_PER_INGEST)]
        version = ingest_log.latest_version() + 1
        if paths or version == 0:
            output_dir = job.path(LANDING_DIR, f"{version:08}")
            file_count += _write_to_landing(
                source_df.filter(F.col("_metadata.file_path").isin(paths)),
                output_dir,
                min_files,
            )
            ingest_log.commit(version, files_df.filter(F.col("file_path").isin(paths)))
        if len(paths) < FILES_PER_INGEST:
            return file_count


def _write_to_landing(df: DataFrame, output_dir: str, min_files: int) -> int:
    """Append the distinct rows to ``output_dir`` and return its Parquet file count.

    An ingest that fails before its commit is written again on retry, which is safe because jobs deduplicate rows.
    """
    (distinct_count,) = df.agg(F.approx_count_distinct(F.xxhash64(*df.columns))).first()
    writer = df.distinct().write.mode("append")
    writer.option("maxRecordsPerFile", math.ceil(distinct_count / min_files)).parquet(
        output_dir
    )
    return sum(
        name.endswith(".parquet")
        for name in files.list_entry_names(df.sparkSession, output_dir)
    )
