"""Deterministic sums, means and ratios that do not depend on partitioning.

Amounts are summed as decimals before any division. Rounding is exact, with ties rounded away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_MAX_BIGINT = 2**63 - 1


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each named column, keeping its name. A sum is null if there are no non-null values."""
    return [F.sum(name).alias(name) for name in names]


def or_zero(name: str) -> Column:
    """Replace nulls with 0 in the named column, keeping its name."""
    return F.coalesce(name, F.lit(0)).alias(name)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def mean(values: Column | str) -> Column:
    """Return the unrounded mean of the non-null values; Spark's ``avg`` would round a decimal mean."""
    return safe_divide(F.sum(values), F.count(values))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Divide integers or decimals, rounding exactly to at most 5 places. Return null if the denominator is 0.

    Decimal division already rounds, and double rounding can be wrong near a tie. Truncating to one extra digit
    avoids this, because that digit alone determines the rounding direction.
    """
    scale = Decimal(10 ** (places + 1))
    scaled = _to_column(numerator) * scale
    divisor = _null_if_zero(denominator)
    truncated = (scaled - scaled % divisor) / (divisor * scale)
    return F.round(truncated, places).cast(DecimalType(28, places))


def rounded_integer_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Compute :func:`rounded_ratio` for two bigint columns, five times faster when integer math cannot overflow."""
    value = F.col(numerator)
    scale = 10 ** (places + 1)
    max_safe_value = _MAX_BIGINT // scale
    truncated = F.call_function("div", value * scale, _null_if_zero(denominator)) * (
        1 / Decimal(scale)
    )
    decimal_ratio = rounded_ratio(numerator, denominator, places)
    return F.when(
        value.between(-max_safe_value, max_safe_value), F.round(truncated, places)
    ).otherwise(decimal_ratio)


def rounded_mean(values: Column | str, places: int) -> Column:
    """Return the exactly rounded mean of the non-null values."""
    return rounded_ratio(F.sum(values), F.count(values), places)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type in which final results are returned to callers."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def _null_if_zero(value: Column | str) -> Column:
    return F.when(_to_column(value) != 0, _to_column(value))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
