"""Skew-aware lookup joins for rows that cannot be pre-aggregated and may be dominated by a single key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.sources.scratch import materialize

# Any key outside the top 20 holds under 5% of the rows. Adaptive query execution (AQE) handles the remaining skew.
BUSY_KEYS = 20
# A key with at most this many rows is a small part of any task and does not justify a separate scan.
SKEW_THRESHOLD_ROWS = 1_000
NUM_SALTS = 256
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table that is usually, but not always, small and broadcast it if it fits the row limit.

    A larger table falls back to a shuffle join, where AQE splits the skewed partitions.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def find_hot_keys(
    df: DataFrame, key: str, counts: DataFrame | None = None
) -> list[str | None]:
    """Return up to ``BUSY_KEYS`` most frequent values of ``key``; the list is empty only if there are no candidates.

    ``counts`` optionally provides the candidate keys, each with its ``count``. In that case ``df`` is not read.
    """
    counts = df.groupBy(key).count() if counts is None else counts
    return [row[key] for row in counts.orderBy(F.desc("count")).take(BUSY_KEYS)]


def split_by_hot_keys(
    df: DataFrame, key: str, counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are safe to shuffle by ``key`` alone and rows with a hot or null key."""
    hot_keys = [value for value in find_hot_keys(df, key, counts) if value is not None]
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    return df.filter(~is_hot), df.filter(is_hot)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: list[str | None],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup``, which must be unique on ``key``, salting ``hot_keys`` to spread their rows across tasks.

    Only lookup rows with a hot or null key are replicated. The choice of ``hot_keys`` does not affect the result.
    """
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_keys)
    salt = F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(NUM_SALTS))).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0))
    )
    salted_lookup = lookup.withColumn("salt", all_salts)
    return (
        df.withColumn("salt", salt).join(salted_lookup, [key, "salt"], how).drop("salt")
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a narrow ``lookup`` that is unique on ``key``: broadcast if small, otherwise salted."""
    materialized = materialize(lookup)
    if materialized.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(materialized), key, how)
    return salted_join(df, materialized, key, find_hot_keys(df, key), spread_by, how)
