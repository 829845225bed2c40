"""Run vectorized Python over a text column, in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrbook.llm.columns import pack_columns, text_or_empty
from arrbook.sources import files
from arrbook.sources.scratch import new_scratch_path

# Peak memory scales with this size or the longest single text, not with the partition size.
SLICE_BYTES = 2 << 20

# Spark's default 64 MB batch limit costs several times that in off-heap memory per task, in the JVM and in Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was already distributed as an archive."""
    package_root = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if sc in _shipped_contexts or not package_root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_root.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_root.parent).as_posix(), module.read_bytes()
            )
    archive_uri = files.qualify_path(spark, new_scratch_path(spark, "library") + ".zip")
    fs, path = files.resolve(spark, archive_uri)
    with closing(fs.create(path, False)) as stream:
        stream.write(buffer.getvalue())
    fs.deleteOnExit(path)
    sc.addPyFile(archive_uri)
    _shipped_contexts.add(sc)


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence[pa.Array | np.ndarray]],
    schema: str,
    passthrough_columns: Sequence[str],
    column: str = "text",
) -> DataFrame:
    """Apply :func:`map_slices` to one text column, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(text_or_empty(column)).alias("text")
    return map_slices(df.select(pack_columns(*passthrough_columns), text), func, schema)


def map_slices(
    df: DataFrame, func: Callable[..., Sequence[pa.Array | np.ndarray]], schema: str
) -> DataFrame:
    """Return the first column of ``df``, then the ``schema`` columns that ``func`` computes from the rest.

    The first column is a ``row`` struct of passthrough columns, which avoids name collisions with the output.
    Slices are sized by the byte length of the second column. Each task gets its own copy of ``func``.
    """
    output_schema = StructType([df.schema.fields[0], *StructType.fromDDL(schema)])
    column_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).to_numpy()
            for start, stop in chunk_by_size(sizes, SLICE_BYTES):
                passthrough, *inputs = batch.slice(start, stop - start).columns
                yield pa.record_batch([passthrough, *func(*inputs)], names=column_names)

    return map_batches(df, process_batches, output_schema)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with low memory use, lowering the session's Arrow batch size limit unless already set."""
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # The Python worker outlives the task, and its Arrow pool would otherwise hold memory that later stages need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into ``(start, stop)`` chunks whose total size is at most ``limit`` plus one item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when all are concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
