"""Salted aggregations and joins that avoid partition skew when one key holds a large share of the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 256


def with_group_totals(
    rows: DataFrame,
    key: str,
    spread_by: str,
    **totals: tuple[Callable[[Column | str], Column], Column | str]
) -> DataFrame:
    """Add per-``key`` aggregates to each row with a non-null key, each given as ``name=(sum, min or max, value)``.

    Unlike a window over the key, this never shuffles a whole group to one partition: rows are pre-aggregated
    and joined back by key and salt.
    """
    salted_df = with_salt(rows, spread_by)
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(agg(value).alias(name) for name, (agg, value) in totals.items())
    )
    total_cols = {
        name: agg(name).over(Window.partitionBy(key))
        for name, (agg, _) in totals.items()
    }
    return salted_df.join(partial_df.withColumns(total_cols), [key, "salt"]).drop(
        "salt"
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join ``lookup_df``, which must be unique on ``key``, replicating its rows only for the salts in use."""
    salted_df = with_salt(rows, spread_by)
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a deterministic ``salt`` column by hashing ``spread_by``, so that task retries produce the same salt."""
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)).cast("int")
    )
