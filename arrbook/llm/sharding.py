"""Partition documents into shards of nearly equal byte size using a k-d tree over their metadata.

A cell that spans several shards is split along its widest dimension at the weighted median (or the corresponding
weighted quantile for an odd shard count), so similar documents land in the same shard. Medians are found with a
few passes of partially aggregated histograms: the input rows are not sorted or shuffled, and only one row per
cell is collected. Ties within a dimension are broken by hashes, so a source or a group of duplicates that is
larger than one shard is split as well.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from arrbook.llm.columns import typed_literal, named, pack_columns, text_or_empty
from arrbook.sources.scratch import materialize

DEFAULT_DIMENSIONS = ("lang", "source", "n_chars")
ROW_OVERHEAD_BYTES = 16
MAX_SHARDS = 1 << 20

# A split may deviate from the exact median by this fraction of one shard, or by half a document.
_TOLERANCE = 1e-4
_COORDINATE_BITS = 24
_TEXT_BITS = 15
_ID_BITS = 24
_HISTOGRAM_BINS = 2048
_ROWS_PER_SLICE, _LEAST_SLICES = 100_000, 64


@dataclass
class _MedianSearch:
    """Search state for one cell's median, which lies ``needed`` bytes into the key range ``[low, high]``."""

    dimension: int
    left_shards: int
    needed: float
    low: int = 0
    high: int = (1 << 63) - 1
    last_left: int | None = None


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32`` and the zero-based ``shard`` and ``slot`` of each row.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. ``size`` is the text's UTF-8 length
    plus 16, with null text treated as empty. Nulls sort first in each dimension. Slots are contiguous within a
    shard and follow a deterministic pseudo-random order. Duplicate rows share a shard, and some shards stay
    empty if there are too few documents.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "Give either shards or target_bytes, and at least one dimension"
        )
    points = materialize(
        docs.select(
            *_fingerprint_columns(),
            *_scale_dimensions(docs, dimensions),
            F.lit(0).alias("shard"),
        )
    )
    row_count, total_bytes = points.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    if shards is None:
        shards = max(1, math.ceil(total_bytes / target_bytes))
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards")

    # Maps each cell, identified by its first shard, to the number of shards it must be split into.
    cells = {0: shards} if shards > 1 else {}
    while cells:
        splits = _choose_split_dimensions(points, cells, len(dimensions))
        while any(split.last_left is None for split in splits.values()):
            _refine_median_searches(
                _with_split_keys(points, splits, len(dimensions)),
                splits,
                _TOLERANCE * total_bytes / shards,
            )
        shard_offset = F.when(
            F.col("key") > F.col("cut.last_left"), F.col("cut.left_shards")
        ).otherwise(0)
        reassigned = _with_split_keys(points, splits, len(dimensions)).withColumn(
            "shard", F.col("shard") + shard_offset
        )
        points = materialize(reassigned.select(points.columns))
        child_cells = {cell: split.left_shards for cell, split in splits.items()}
        child_cells |= {
            cell + left_shards: cells[cell] - left_shards
            for cell, left_shards in child_cells.items()
        }
        cells = {cell: count for cell, count in child_cells.items() if count > 1}
    num_slices = max(_LEAST_SLICES, row_count // shards // _ROWS_PER_SLICE)
    return _assign_slots(
        points.select("doc_id", "size", "text_crc32", "shard"), num_slices
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write each row of ``docs`` as a ``row`` struct with its ``slot`` to a new path, partitioned by ``shard``.

    ``assignments`` is the output of :func:`assign_shards`. Each file holds a sorted range of slots.
    """
    join_keys = ["identity", "copy"]
    fingerprint = F.struct("doc_id", "size", "text_crc32").alias("identity")
    duplicate_rank = F.row_number().over(
        Window.partitionBy("identity").orderBy("order")
    )
    sort_key = F.xxhash64(F.to_json("row")).alias("order")
    rows = docs.select(*_fingerprint_columns(), pack_columns(*docs.columns)).select(
        fingerprint, "row", sort_key
    )
    slots = assignments.select(
        fingerprint, "shard", "slot", F.struct("shard", "slot").alias("order")
    )
    sharded = (
        rows.withColumn("copy", duplicate_rank)
        .join(slots.withColumn("copy", duplicate_rank), join_keys)
        .select("shard", "slot", "row")
    )
    sharded.orderBy("shard", "slot").write.mode("errorifexists").partitionBy(
        "shard"
    ).parquet(path)


def _fingerprint_columns() -> list[Column]:
    text_bytes = text_or_empty().cast("binary")
    size = (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    return [F.col("doc_id"), size, F.crc32(text_bytes).alias("text_crc32")]


def _scale_dimensions(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Min-max scale each dimension to the same integer range so that their widths are comparable."""
    values = [_to_sortable(docs.schema[name]) for name in dimensions]
    bounds = docs.agg(
        *(F.array(F.min(value), F.max(value)) for value in values)
    ).first()
    coordinates = []
    for index, (value, (low, high)) in enumerate(zip(values, bounds)):
        if isinstance(low, bytes | bytearray):
            value, low, high = _encode_leading_bytes(value, bytes(low), bytes(high))
        normalized = (
            (value - low) / (high - low)
            if low != high
            else F.when(value.isNotNull(), 0)
        )
        scaled = (normalized * ((1 << _COORDINATE_BITS) - 2)).cast("long") + 1
        coordinates.append(F.coalesce(scaled, F.lit(0)).alias(f"x{index}"))
    return coordinates


def _to_sortable(field: StructField) -> Column:
    """Cast a numeric field to double (null if not finite), and any other field to the bytes of its string form."""
    if isinstance(field.dataType, NumericType):
        number = named(field.name).cast("double")
        return F.when(F.abs(number) < math.inf, number)
    return named(field.name).cast("string").cast("binary")


def _encode_leading_bytes(
    value: Column, low: bytes, high: bytes, num_bytes: int = 6
) -> tuple[Column, int, int]:
    """Encode the value and its bounds as numbers, using the first ``num_bytes`` after their common prefix."""
    prefix_len = len(commonprefix([low, high]))
    encoded = F.conv(
        F.rpad(
            F.hex(F.substring(value, prefix_len + 1, num_bytes)), 2 * num_bytes, "0"
        ),
        16,
        10,
    )
    low, high = (
        int.from_bytes(
            bound[prefix_len : prefix_len + num_bytes].ljust(num_bytes, b"\0"), "big"
        )
        for bound in (low, high)
    )
    return encoded.cast("double"), low, high


def _choose_split_dimensions(
    points: DataFrame, cells: dict[int, int], num_dimensions: int
) -> dict[int, _MedianSearch]:
    """Initialize a median search along the widest dimension of each non-empty cell."""
    widths = F.array(
        *(F.max(f"x{index}") - F.min(f"x{index}") for index in range(num_dimensions))
    )
    splits = {}
    for cell, cell_bytes, cell_widths in (
        points.groupBy("shard").agg(F.sum("size"), widths).collect()
    ):
        if cell in cells:
            left_shards = cells[cell] // 2
            splits[cell] = _MedianSearch(
                cell_widths.index(max(cell_widths)),
                left_shards,
                cell_bytes * left_shards / cells[cell],
            )
    return splits


def _with_split_keys(
    points: DataFrame, splits: dict[int, _MedianSearch], num_dimensions: int
) -> DataFrame:
    """Add ``cut`` (the cell's search state, if any) and ``key`` (the coordinate, then the text and ID hashes)."""
    lookup = [
        asdict(splits[cell]) if cell in splits else {}
        for cell in range(max(splits, default=0) + 1)
    ]
    lookup_type = "array<struct<dimension int, left_shards int, needed double, low long, high long, last_left long>>"
    coordinate = F.get(
        F.array(*(f"x{index}" for index in range(num_dimensions))),
        F.col("cut.dimension"),
    )
    key = F.shiftleft(coordinate, _TEXT_BITS) + F.col("text_crc32") % (1 << _TEXT_BITS)
    key = F.shiftleft(key, _ID_BITS) + F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << _ID_BITS)
    )
    return points.withColumn(
        "cut", F.get(typed_literal(lookup, lookup_type), F.col("shard"))
    ).withColumn("key", key)


def _refine_median_searches(
    keyed_points: DataFrame, splits: dict[int, _MedianSearch], tolerance: float
) -> None:
    """Narrow each unfinished search, in place, to the histogram bin that contains its median.

    A search finishes once that bin holds a single key or at most ``tolerance`` bytes.
    """
    key = F.col("key")
    low = F.col("cut.low")
    high = F.col("cut.high")
    candidates = keyed_points.filter(
        F.col("cut.last_left").isNull() & key.between(low, high)
    )
    bin_index = F.expr(
        f"(key - cut.low) div ((cut.high - cut.low) div {_HISTOGRAM_BINS} + 1)"
    ).alias("bin")
    bins = candidates.groupBy("shard", "cut.needed", bin_index).agg(
        F.sum("size").alias("weight"), F.min(key).alias("low"), F.max(key).alias("high")
    )
    preceding_bytes = F.sum("weight").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - F.col("weight")
    bins = bins.withColumn("needed", F.col("needed") - preceding_bytes)
    for median_bin in bins.filter(
        (F.col("needed") > 0) & (F.col("needed") <= F.col("weight"))
    ).collect():
        split = splits[median_bin.shard]
        split.low, split.high, split.needed = (
            median_bin.low,
            median_bin.high,
            median_bin.needed,
        )
        if median_bin.low == median_bin.high or median_bin.weight <= tolerance:
            split.last_left = (
                median_bin.high
                if 2 * median_bin.needed >= median_bin.weight
                else median_bin.low - 1
            )


def _assign_slots(points: DataFrame, num_slices: int) -> DataFrame:
    """Number each shard's rows in hash-partitioned slices, so that no task has to hold a whole shard."""
    sliced = points.withColumn(
        "slice", F.pmod(F.hash("doc_id", "text_crc32"), F.lit(num_slices))
    )
    counts = sliced.groupBy("shard", "slice").count()
    slice_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - F.col("count")
    slice_window = Window.partitionBy("shard", "slice").orderBy(
        F.xxhash64("doc_id"), "doc_id", "text_crc32", "size"
    )
    with_offsets = sliced.join(
        counts.select("shard", "slice", slice_offset.alias("first")), ["shard", "slice"]
    )
    return with_offsets.select(
        *points.columns,
        (F.col("first") + F.row_number().over(slice_window) - 1).alias("slot"),
    )
