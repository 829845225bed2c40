"""Approximate distinct counts and percentiles using fixed-size, mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from arrbook.functions.months import month_number, utc_date
from arrbook.functions.signals import is_active

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is about six standard deviations.
HLL_PRECISION = 14
# Limits the relative rank error of approximate percentiles to 0.1%.
PERCENTILE_ACCURACY = 1000

_HEALTH_MEASURES = ("arr_usd", "utilization_pct", "feature_adoption_pct", "csat_score")
_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_USER_PERIOD_DAYS = {"daily_users": 1, "weekly_users": 7, "four_week_users": 28}


def active_account_sketches(account_months: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of active accounts per month and region."""
    sketch = F.hll_sketch_agg("account_id", HLL_PRECISION).alias("sketch")
    return (
        account_months.filter(is_active()).groupBy("metric_month", "region").agg(sketch)
    )


def rolling_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active accounts per region for each month and the trailing twelve months, inclusive."""
    region_window = Window.partitionBy("region").orderBy(month_number("metric_month"))
    return sketches.select(
        "metric_month",
        "region",
        _rolling_distinct_estimate(1, region_window).alias("month_accounts"),
        _rolling_distinct_estimate(12, region_window).alias("trailing_year_accounts"),
    )


def active_users(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate daily, weekly and four-week active users per segment.

    Events are pre-aggregated into one sketch per account and day, so high-volume accounts do not skew the join.
    """
    daily_sketches = (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("account_id", utc_date("event_at").alias("usage_date"))
        .agg(F.hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"))
        .join(accounts, "account_id")
        .groupBy("usage_date", "segment")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    window = Window.partitionBy("segment").orderBy(F.unix_date("usage_date"))
    estimates = [
        _rolling_distinct_estimate(days, window).alias(name)
        for name, days in _USER_PERIOD_DAYS.items()
    ]
    return daily_sketches.select("usage_date", "segment", *estimates)


def health_percentiles(account_months: DataFrame) -> DataFrame:
    """Estimate ARR, utilization, adoption and CSAT percentiles of active accounts per month and segment."""
    probabilities = list(_PERCENTILES.values())
    summaries = [
        F.struct(
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, PERCENTILE_ACCURACY
            ).alias("points"),
        ).alias(name)
        for name in _HEALTH_MEASURES
    ]
    percentile_columns = [
        F.col("summary.points")[index].alias(name)
        for index, name in enumerate(_PERCENTILES)
    ]
    group_columns = ["metric_month", "segment"]
    return (
        account_months.filter(is_active())
        .groupBy(*group_columns)
        .agg(*summaries)
        .unpivot(group_columns, list(_HEALTH_MEASURES), "measure_name", "summary")
        .select(
            *group_columns, "measure_name", "summary.value_count", *percentile_columns
        )
        .filter(F.col("value_count") > 0)
    )


def _rolling_distinct_estimate(periods: int, window: WindowSpec) -> Column:
    frame = window.rangeBetween(1 - periods, Window.currentRow)
    return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(frame))
