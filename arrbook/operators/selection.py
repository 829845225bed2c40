"""Ranking, top-N and row key helpers for reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_list_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Prepend a 1-based row number column, ``list_position``.

    The window runs in a single partition, which suits small aggregates such as months and regions. For data
    that scales with the number of accounts, use :func:`top_n` or :mod:`arrbook.operators.slices`.
    """
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("list_position"), "*"
    )


def top_n(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``count`` rows with ``list_position``. Each partition emits at most ``count`` rows."""
    return with_list_position(df.orderBy(*order_by).limit(count), *order_by)


def top_with_ties(df: DataFrame, order_by: Column) -> DataFrame:
    """Return all rows of a small aggregate that rank first by ``order_by``, in a single pass over ``df``."""
    ranked = df.withColumn("standing", F.rank().over(Window.orderBy(order_by)))
    return ranked.filter(F.col("standing") == 1).drop("standing")


def filter_latest_month(mart: DataFrame) -> DataFrame:
    """Return the rows for the latest ``metric_month`` present in the mart."""
    return top_with_ties(mart, F.desc("metric_month"))


def row_key(columns: Iterable[str]) -> Column:
    """Concatenate the columns into a ``|``-delimited key, treating nulls as empty strings."""
    return F.concat_ws(
        "|", *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    )
