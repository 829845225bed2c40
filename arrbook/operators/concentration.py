"""Exact monthly ARR concentration in the largest accounts, computed without sorting all accounts.

Accounts are aggregated into narrow ARR bands. Only the few bands that contain a threshold are expanded
into their distinct amounts, so the size of each month's window partition depends on the range of amounts
rather than the number of accounts.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.functions.numbers import safe_divide
from arrbook.functions.signals import is_paying
from arrbook.sources.scratch import materialize

_TOP_ACCOUNTS = 10
_PARETO_SHARE = Decimal("0.8")
# Maximum relative difference between amounts in the same band.
_BAND_WIDTH = 0.002


def arr_concentration(months: DataFrame) -> DataFrame:
    """Compute the monthly ARR shares of the top ten and top decile, and how many accounts make up 80% of ARR."""
    paying_accounts = F.col("paying_accounts")
    top_ten = F.least(paying_accounts, F.lit(_TOP_ACCOUNTS))
    top_decile = F.ceil(paying_accounts / 10)
    pareto_arr = F.col("month_arr") * _PARETO_SHARE
    bands = _build_arr_bands(
        months.filter(is_paying()).select("metric_month", "arr_usd"),
        opens=_crosses_threshold("accounts", top_ten)
        | _crosses_threshold("accounts", top_decile)
        | _crosses_threshold("arr", pareto_arr),
    )
    excess_accounts = F.call_function(
        "div", F.col("running_arr") - pareto_arr, F.col("arr_usd")
    )
    pareto_accounts = F.when(
        _crosses_threshold("arr", pareto_arr),
        F.col("running_accounts") - excess_accounts,
    )
    return bands.groupBy("metric_month", paying_accounts).agg(
        F.sum("arr").alias("arr_usd"),
        _top_n_arr_share(top_ten).alias("top_ten_share"),
        _top_n_arr_share(top_decile).alias("top_decile_share"),
        F.min(pareto_accounts).alias("accounts_for_80_pct"),
    )


def _build_arr_bands(amounts: DataFrame, opens: Column) -> DataFrame:
    """Build monthly ARR bands with running totals, expanding bands that match ``opens`` into distinct amounts."""
    banded = materialize(amounts).withColumn(
        "band", F.floor(F.log("arr_usd") / _BAND_WIDTH)
    )
    band_key = ["metric_month", "band"]
    aggregates = [F.count("*").alias("accounts"), F.sum("arr_usd").alias("arr")]
    bands = materialize(
        _with_cumulative_totals(banded.groupBy(*band_key).agg(*aggregates), "band")
    )
    # Safe to broadcast: at most three bands per month.
    rows_to_expand = banded.join(
        F.broadcast(bands.filter(opens)), band_key, "left_semi"
    )
    expanded = rows_to_expand.groupBy(*band_key, "arr_usd").agg(*aggregates)
    return _with_cumulative_totals(
        union_by_name([bands.filter(~opens), expanded]), "band", "arr_usd"
    )


def _with_cumulative_totals(bands: DataFrame, *order_cols: str) -> DataFrame:
    """Add monthly totals, and running totals within each month in descending order of ``order_cols``."""
    month_window = Window.partitionBy("metric_month")
    running_window = month_window.orderBy(*map(F.desc, order_cols))
    return bands.withColumns(
        {
            "running_accounts": F.sum("accounts").over(running_window),
            "running_arr": F.sum("arr").over(running_window).cast("decimal(28,2)"),
            "paying_accounts": F.sum("accounts").over(month_window),
            "month_arr": F.sum("arr").over(month_window).cast("decimal(28,2)"),
        }
    )


def _crosses_threshold(measure: str, threshold: Column) -> Column:
    """Return true for the row at which the running total of ``measure`` first reaches ``threshold``."""
    running_total = F.col(f"running_{measure}")
    return (running_total >= threshold) & (running_total - F.col(measure) < threshold)


def _top_n_arr_share(n: Column) -> Column:
    excess_arr = (F.col("running_accounts") - n) * F.col("arr_usd")
    return safe_divide(
        F.min(
            F.when(_crosses_threshold("accounts", n), F.col("running_arr") - excess_arr)
        ),
        F.sum("arr"),
    )
