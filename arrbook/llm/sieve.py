"""Keep most texts out of a join with a few keys, by a Bloom filter made of built-in functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has one 64-bit word for every four keys, so at most two million rows are broadcast.
MAX_KEYS = 8_000_000
_KEYS_PER_WORD = 4


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], max_keys: int = MAX_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those that may match one of the stored ``keys`` and those that cannot.

    The columns ``on`` must have the same types on both sides. With more than ``max_keys``, all rows may match.
    """
    count = keys.count()
    if count > max_keys:
        return rows, rows.limit(0)
    code, one = F.xxhash64(*on), F.lit(1).cast("long")
    word = F.pmod(F.shiftright(code, 18), F.lit(count // _KEYS_PER_WORD + 1))
    places = (
        F.shiftright(code, skipped).bitwiseAND(63).cast("int") for skipped in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", one, place) for place in places
    )
    bits = first.bitwiseOR(second).bitwiseOR(third)
    words = keys.groupBy(word.alias("sieve_word")).agg(
        F.bit_or(bits).alias("sieve_bits")
    )
    marked = rows.join(F.broadcast(words), word == F.col("sieve_word"), "left")
    passes = F.col("sieve_bits").bitwiseAND(bits).eqNullSafe(bits)
    return marked.filter(passes).drop(*words.columns), marked.filter(~passes).drop(
        *words.columns
    )
