"""Skew-tolerant ordered window operations for groups that may be too large for one task.

A window processes each group in a single task, and one account or month can hold a third of a table. To avoid
this, rows are first range-partitioned by the group and sort columns into slices of similar size. Windows then
run per group and slice, and the few groups that span a slice boundary are corrected with offsets from their
other slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.frames import join_null_safe
from arrbook.sources.scratch import materialize

SLICE_COLUMN = "slice_no"


def assign_range_slices(
    rows: DataFrame, group_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``group_columns`` and ``order_by``, and add the partition ID as ``slice_no``.

    Range boundaries are sampled, so the result is materialized to ensure every later read sees the same slices.
    """
    return materialize(
        rows.repartitionByRange(*group_columns, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Distribute slices evenly before a window per group and slice; hash partitioning would cause collisions."""
    num_partitions = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced.repartitionById(num_partitions, SLICE_COLUMN)


def filter_boundary_groups(
    sliced: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return all rows of groups that come first in a slice. This covers every group spanning multiple slices."""
    first_groups = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(F.min(F.struct(*group_columns)).alias("first"))
        .select("first.*")
    )
    # Safe to broadcast: one row per slice.
    return join_null_safe(sliced, F.broadcast(first_groups), group_columns, "left_semi")


def with_running_totals(
    rows: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **amounts: Column,
) -> DataFrame:
    """Add ``running_<name>`` (inclusive cumulative sum) and ``total_<name>`` (group total) for each amount.

    ``order_by`` must be unique within each group, and the amounts must not be null.
    """
    sliced = assign_range_slices(rows, group_columns, order_by)
    slice_key = [*group_columns, SLICE_COLUMN]
    group_window = Window.partitionBy(*group_columns)
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    subtotals, offsets, output_columns = [], [], []
    for name, amount in amounts.items():
        subtotal = f"own_{name}"
        running_offset = f"earlier_{name}"
        total_offset = f"elsewhere_{name}"
        subtotals.append(F.sum(amount).alias(subtotal))
        offsets += [
            (
                F.sum(subtotal).over(group_window.orderBy(SLICE_COLUMN))
                - F.col(subtotal)
            ).alias(running_offset),
            (F.sum(subtotal).over(group_window) - F.col(subtotal)).alias(total_offset),
        ]
        output_columns += [
            (
                F.sum(amount).over(running_frame) + F.coalesce(running_offset, F.lit(0))
            ).alias(f"running_{name}"),
            (F.sum(amount).over(full_frame) + F.coalesce(total_offset, F.lit(0))).alias(
                f"total_{name}"
            ),
        ]

    slice_offsets = (
        filter_boundary_groups(sliced, group_columns)
        .groupBy(*slice_key)
        .agg(*subtotals)
        .select(*slice_key, *offsets)
    )
    # Safe to broadcast: at most two rows per slice, for its first and last groups.
    with_offsets = join_null_safe(sliced, F.broadcast(slice_offsets), slice_key, "left")
    return repartition_by_slice(with_offsets).select(*rows.columns, *output_columns)
