"""Retention analysis for monthly signup cohorts.

``signups`` always means the result of :func:`arrbook.operators.channels.signups_with_activation`.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.frames import join_null_safe
from arrbook.functions.months import (
    month_label,
    month_number,
    date_to_month_number,
    date_to_month_label,
)
from arrbook.functions.numbers import mean, safe_divide, rounded_ratio, total
from arrbook.functions.signals import is_active
from arrbook.operators.facts import distinct_invoices
from arrbook.operators.totals import cohort_start

WEAK_RETENTION_THRESHOLD = Decimal("0.9")


def cohort_sizes(signups: DataFrame) -> DataFrame:
    """Count the accounts with at least one metrics row, per signup month."""
    return (
        _filter_cohort_members(signups)
        .groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
    )


def cohort_retention(accounts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute each cohort's share of active accounts for every month with data, in one pass over both tables.

    The metrics are shuffled once, collected into a set of months per account. This deduplicates them, and the set
    size is bounded by the number of calendar months. Counting the first element of each set gives the cohort size.
    """
    encoded_state = (
        month_number("metric_month") * 2 + F.when(is_active(), 1).otherwise(0)
    ).alias("state")
    histories = metrics.groupBy("account_id").agg(
        F.collect_set(encoded_state).alias("states")
    )
    members = histories.join(
        accounts.filter(F.col("signup_date").isNotNull()), "account_id"
    )
    months = members.select(
        cohort_start(), F.posexplode("states").alias("place", "state")
    )
    counts = months.groupBy(
        "cohort_start", F.shiftright("state", 1).alias("month_no")
    ).agg(
        F.sum(F.col("state") % 2).alias("retained_accounts"),
        F.count_if(F.col("place") == 0).alias("members"),
    )
    return counts.withColumns(
        {
            "cohort_month": date_to_month_label("cohort_start"),
            "metric_month": month_label(F.col("month_no")),
            "cohort_size": F.sum("members").over(Window.partitionBy("cohort_start")),
        }
    ).select(
        "cohort_month",
        "metric_month",
        (month_number("metric_month") - month_number("cohort_month")).alias(
            "months_since_signup"
        ),
        "cohort_size",
        "retained_accounts",
        rounded_ratio("retained_accounts", "cohort_size", 4).alias("retention_pct"),
    )


def cohort_revenue_retention(months: DataFrame, signups: DataFrame) -> DataFrame:
    """Compute ARR as a share of initial ARR, per cohort, segment and month since signup."""
    has_initial_arr = F.col("initial_arr_usd") > 0
    initial_arr = (
        _filter_cohort_members(signups)
        .filter(has_initial_arr)
        .groupBy(cohort_start(), "segment")
        .agg(F.sum("initial_arr_usd").alias("cohort_arr_usd"))
    )
    monthly_arr = (
        months.filter(has_initial_arr)
        .groupBy(
            cohort_start(),
            "segment",
            _months_since_signup().alias("months_since_signup"),
        )
        .agg(total("arr_usd").alias("arr_usd"))
    )
    return join_null_safe(
        monthly_arr, initial_arr, ["cohort_start", "segment"], "inner"
    ).select(
        date_to_month_label("cohort_start").alias("cohort_month"),
        "segment",
        "months_since_signup",
        "cohort_arr_usd",
        "arr_usd",
        safe_divide("arr_usd", "cohort_arr_usd").alias("revenue_retention_pct"),
    )


def cohort_retention_drop(
    retention: DataFrame, threshold: Decimal = WEAK_RETENTION_THRESHOLD
) -> DataFrame:
    """Find the month offsets where each cohort first falls below ``threshold`` and loses the most accounts."""
    offset = F.col("months_since_signup")
    retained = F.col("retained_accounts")
    drop = F.col("drop")
    decrease = (
        F.lag(retained).over(Window.partitionBy("cohort_month").orderBy(offset))
        - retained
    )
    largest_then_earliest = F.when(drop.isNotNull(), F.struct(drop, -offset))
    return (
        retention.filter(offset >= 0)
        .withColumn("drop", F.when(decrease > 0, decrease))
        .groupBy("cohort_month", "cohort_size")
        .agg(
            F.min(F.when(F.col("retention_pct") < threshold, offset)).alias(
                "first_weak_offset"
            ),
            F.max_by(offset, largest_then_earliest).alias("steepest_drop_offset"),
            F.max(drop).alias("steepest_drop_accounts"),
        )
    )


def weak_cohort_drivers(
    months: DataFrame, signups: DataFrame, invoices: DataFrame, num_weakest: int = 5
) -> DataFrame:
    """Return each cohort's twelve-month retention with its onboarding, pricing and first-year adoption metrics."""
    members = _filter_cohort_members(signups)
    onboarding = members.groupBy(cohort_start()).agg(
        F.count("*").alias("cohort_size"),
        safe_divide(F.count_if("is_activated"), F.count("*")).alias("activation_pct"),
        mean("initial_arr_usd").alias("avg_initial_arr_usd"),
    )
    # The unpartitioned window is safe: its input has one row per signup month.
    retention_rank = F.row_number().over(
        Window.orderBy("retention_pct", "cohort_start")
    )
    return (
        onboarding.join(_first_year_usage(months), "cohort_start")
        .join(_first_year_discounts(members, invoices), "cohort_start", "left")
        .withColumn(
            "retention_pct", rounded_ratio("retained_accounts", "cohort_size", 4)
        )
        .select(
            date_to_month_label("cohort_start").alias("cohort_month"),
            "cohort_size",
            "retention_pct",
            (retention_rank <= num_weakest).alias("is_weakest"),
            "activation_pct",
            "avg_initial_arr_usd",
            "avg_discount_pct",
            "avg_feature_adoption_pct",
        )
    )


def _first_year_usage(months: DataFrame) -> DataFrame:
    """Compute first-year adoption and active accounts at month twelve, for cohorts with a row in that month."""
    offset = _months_since_signup()
    adoption = F.when(
        is_active() & offset.between(0, 11), F.col("feature_adoption_pct")
    )
    usage = months.groupBy(cohort_start()).agg(
        mean(adoption).alias("avg_feature_adoption_pct"),
        F.count_if(is_active() & (offset == 12)).alias("retained_accounts"),
        F.bool_or(offset == 12).alias("is_a_year_old"),
    )
    return usage.filter("is_a_year_old")


def _first_year_discounts(members: DataFrame, invoices: DataFrame) -> DataFrame:
    monthly_discounts = (
        distinct_invoices(
            invoices.dropna(subset=["account_id", "invoice_date", "discount_pct"])
        )
        .groupBy("account_id", date_to_month_number("invoice_date").alias("month_no"))
        .agg(F.sum("discount_pct").alias("discounts"), F.count("*").alias("invoices"))
    )
    return (
        monthly_discounts.join(members, "account_id")
        .filter(_months_since_signup().between(0, 11))
        .groupBy(cohort_start())
        .agg(
            safe_divide(F.sum("discounts"), F.sum("invoices")).alias("avg_discount_pct")
        )
    )


def _filter_cohort_members(signups: DataFrame) -> DataFrame:
    return signups.filter(F.col("has_metrics") & F.col("signup_date").isNotNull())


def _months_since_signup() -> Column:
    return F.col("month_no") - date_to_month_number("signup_date")
