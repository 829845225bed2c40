"""Monthly totals: the additive measures from which the aggregated marts are derived.

Fine-grained totals roll up to any coarser grain, so a single scan of the account-months can feed every
aggregated mart. When only one mart is built, Spark prunes the unused aggregates.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.functions import signals
from arrbook.functions.frames import join_null_safe
from arrbook.functions.months import month_label, month_number
from arrbook.functions.numbers import rounded_ratio
from arrbook.operators.facts import account_months
from arrbook.operators.lookups import broadcast_if_small
from arrbook.sources.scratch import materialize

# Maps each health measure to the number of decimal places its mean is rounded to.
_HEALTH_DECIMAL_PLACES = {
    "utilization_pct": 4,
    "feature_adoption_pct": 4,
    "csat_score": 2,
    "support_tickets": 2,
}


def cohort_start() -> Column:
    """Return the signup month as a date, which is cheaper to group by than a formatted string."""
    return F.trunc("signup_date", "month").alias("cohort_start")


def monthly_totals(months: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate the additive measures by month and ``dimensions``. A sum with no non-null inputs is null.

    Each dimension is a fact table column, or ``renewal_window`` (null for inactive rows).
    """
    group_cols = [
        _renewal_window_if_active() if name == "renewal_window" else name
        for name in dimensions
    ]
    return months.groupBy("metric_month", *group_cols).agg(
        *_aggregate_expressions(months.sparkSession)
    )


def latest_totals(
    accounts: DataFrame, metrics: DataFrame, latest_month: Column, dimension: str
) -> DataFrame:
    """Return the monthly totals needed to report ``latest_month``, including each group's previous row.

    Normally only the last two months are read. Older rows are read only for groups with no row in the previous
    month, because a group's previous row is used regardless of the size of the gap.
    """
    month = F.col("metric_month")
    previous_month = month_label(month_number(latest_month) - 1)
    recent = materialize(
        monthly_totals(
            account_months(accounts, metrics.filter(month >= previous_month)), dimension
        )
    )
    gap_groups = (
        recent.groupBy(dimension)
        .agg(F.min(month).alias("since"))
        .filter(F.col("since") == latest_month)
    )
    if gap_groups.isEmpty():
        return recent
    gap_accounts = join_null_safe(accounts, gap_groups, [dimension], "left_semi")
    older = metrics.filter(month < previous_month).join(
        broadcast_if_small(gap_accounts.select("account_id")), "account_id"
    )
    return recent.unionByName(
        monthly_totals(account_months(gap_accounts, older), dimension)
    )


def health_means() -> list[Column]:
    """Return aggregate expressions that compute each health measure's rounded, unweighted mean from monthly totals."""
    return [
        rounded_ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_count"), scale).alias(
            f"avg_{name}"
        )
        for name, scale in _HEALTH_DECIMAL_PLACES.items()
    ]


def _renewal_window_if_active() -> Column:
    return F.when(signals.is_active(), signals.renewal_window()).alias("renewal_window")


@lru_cache(maxsize=1)
def _aggregate_expressions(spark: SparkSession) -> tuple[Column, ...]:
    """Build the aggregate expressions, cached per session because this takes over a thousand JVM calls."""
    health_cols = {name: F.col(name) for name in _HEALTH_DECIMAL_PLACES}
    # Sum as decimal: one extreme ticket count could overflow a bigint sum and fail every mart build.
    health_cols["support_tickets"] = health_cols["support_tickets"].cast(
        "decimal(19,0)"
    )
    return (
        F.count_if(signals.is_active()).alias("active_accounts"),
        F.sum(signals.intervention_flag()).alias("flagged_accounts"),
        F.sum("arr_usd").alias("arr_usd"),
        F.sum(signals.exposed_arr()).alias("renewal_exposure_usd"),
        *(F.sum(amount).alias(name) for name, amount in signals.movements().items()),
        *(F.sum(column).alias(f"{name}_sum") for name, column in health_cols.items()),
        *(F.count(name).alias(f"{name}_count") for name in health_cols),
    )
