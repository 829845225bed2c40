"""Date and month arithmetic.

Months are published as ``yyyy-MM`` strings and represented internally as consecutive integers ("month numbers"),
so an offset is a simple subtraction. None of these functions depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def month_number(month: Column | str) -> Column:
    """Convert a ``yyyy-MM`` string to a month number."""
    return (
        F.substring(month, 1, 4).cast("int") * 12
        + F.substring(month, 6, 2).cast("int")
        - 1
    )


def date_to_month_number(date: Column | str) -> Column:
    """Convert a date to a month number."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_no: Column) -> Column:
    """Return the first day of the month for a month number."""
    return F.make_date((month_no / 12).cast("int"), month_no % 12 + 1, F.lit(1))


def date_to_month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_label(month_no: Column) -> Column:
    """Format a month number as ``yyyy-MM``."""
    return date_to_month_label(month_start(month_no))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
