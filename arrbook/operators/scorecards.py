"""Monthly scorecards of accounts, ARR, engagement and renewal exposure by region, segment and channel.

``totals`` is always the output of :func:`arrbook.operators.totals.monthly_totals`, grouped by at least the
reported dimensions.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.months import date_to_month_number, utc_date
from arrbook.functions.numbers import rounded_ratio, sum_columns, total
from arrbook.functions.signals import ARR_MOVEMENT_COLUMNS, exposed_arr, is_active
from arrbook.operators.changes import latest_value
from arrbook.operators.totals import health_means

CUBE_DIMENSIONS = ("region", "segment", "acquisition_channel")


def scorecard(totals: DataFrame, dimension: str, ratio_name: str) -> DataFrame:
    """Aggregate totals by month and ``dimension``. Only the account count excludes inactive rows.

    The ratio compares ARR with the group's previous row. It includes new business, so it measures growth;
    see :func:`arrbook.operators.revenue.revenue_retention` for true retention.
    """
    previous_arr = F.lag("arr_usd").over(
        Window.partitionBy(dimension).orderBy("metric_month")
    )
    monthly = totals.groupBy("metric_month", dimension).agg(
        *sum_columns("active_accounts", "arr_usd"),
        *health_means(),
        *sum_columns("renewal_exposure_usd")
    )
    return monthly.withColumn(ratio_name, rounded_ratio("arr_usd", previous_arr, 4))


def region_scorecard(totals: DataFrame) -> DataFrame:
    """Build the monthly scorecard per region."""
    return scorecard(totals, "region", "arr_retention_ratio")


def segment_performance(totals: DataFrame) -> DataFrame:
    """Build the monthly scorecard per segment."""
    return scorecard(totals, "segment", "net_revenue_retention_proxy")


def scorecard_cube(totals: DataFrame) -> DataFrame:
    """Aggregate monthly totals over every subset of region, segment and channel.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (region 4, segment 2, channel 1) that distinguishes
    subtotals from null dimension values. Only the pre-aggregated totals are expanded into the eight grouping
    sets, not the account-months.
    """
    grouping_sets = [
        ["metric_month", *dimensions]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(CUBE_DIMENSIONS, size)
    ]
    measures = (
        "active_accounts",
        "arr_usd",
        *ARR_MOVEMENT_COLUMNS,
        "renewal_exposure_usd",
    )
    rollup_level = F.grouping_id().cast("int").alias("rollup_level")
    return (
        totals.groupingSets(grouping_sets, "metric_month", *CUBE_DIMENSIONS)
        .agg(rollup_level, *(total(name).alias(name) for name in measures))
        .select("metric_month", "rollup_level", *CUBE_DIMENSIONS, *measures)
    )


def scorecard_as_of(account_months: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Aggregate accounts, ARR and exposure by each account's region and segment as of each month end.

    Only an account's last change in each month is kept, so the collected array has at most one entry per month.
    """
    dimensions = F.struct("region", "segment")
    change_history = (
        account_changes.groupBy(
            "account_id", date_to_month_number(utc_date("changed_at")).alias("made_in")
        )
        .agg(latest_value(dimensions).alias("placement"))
        .groupBy("account_id")
        .agg(F.collect_list(F.struct("made_in", "placement")).alias("edits"))
    )
    effective_change = F.array_max(
        F.filter("edits", lambda change: change["made_in"] <= F.col("month_no"))
    )
    return (
        account_months.join(change_history, "account_id", "left")
        .withColumn("placement", F.coalesce(effective_change["placement"], dimensions))
        .groupBy("metric_month", "placement.region", "placement.segment")
        .agg(
            F.count_if(is_active()).alias("active_accounts"),
            total("arr_usd").alias("arr_usd"),
            total(exposed_arr()).alias("renewal_exposure_usd"),
        )
    )
