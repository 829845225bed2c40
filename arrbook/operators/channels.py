"""Marketing channel performance: signups, activation, retention and payback.

Every ``signups`` parameter expects the output of :func:`signups_with_activation`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook import policy
from arrbook.functions.frames import union_by_name
from arrbook.functions.months import (
    month_number,
    date_to_month_number,
    date_to_month_label,
    month_start,
)
from arrbook.functions.numbers import (
    or_zero,
    safe_divide,
    rounded_mean,
    rounded_ratio,
    sum_columns,
    total,
)
from arrbook.functions.signals import intervention_flag, is_active, utilization
from arrbook.operators import facts

CAMPAIGN_KEY = ["cohort_month", "region", "acquisition_channel"]

_SPEND_MEASURES = ("spend_usd", "leads_generated", "sql_generated")


def signups_with_activation(accounts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return every account with its ``cohort_month`` and three flags, which are null if they cannot be evaluated.

    ``has_metrics``: it has any metrics row. ``has_early_row``: it has one by the activation deadline, including
    trial months before signup. ``is_activated``: it was active with healthy seat utilization by that deadline.
    Only each account's earliest months are used, so the metrics do not need to be deduplicated first.
    """
    month = month_number("metric_month")
    is_healthy = is_active() & (utilization() >= policy.ACTIVATION_UTILIZATION)
    first_months = metrics.groupBy("account_id").agg(
        F.min(month).alias("first_seen"),
        F.min(F.when(is_healthy, month)).alias("first_healthy"),
    )
    deadline = date_to_month_number("signup_date") + policy.ACTIVATION_MONTHS
    return accounts.join(first_months, "account_id", "left").select(
        *accounts.columns,
        date_to_month_label("signup_date").alias("cohort_month"),
        F.col("first_seen").isNotNull().alias("has_metrics"),
        (F.col("first_seen") <= deadline).alias("has_early_row"),
        (F.col("first_healthy") <= deadline).alias("is_activated"),
    )


def channel_acquisitions(accounts: DataFrame) -> DataFrame:
    """Return the signup count and mean initial ARR per month, region and channel."""
    return (
        _with_cohort_month(accounts)
        .groupBy(*CAMPAIGN_KEY)
        .agg(_new_accounts(), _mean_initial_arr())
    )


def channel_activations(signups: DataFrame) -> DataFrame:
    """Count activated accounts per month, region and channel, omitting groups with no metrics by the deadline."""
    return (
        signups.filter("has_early_row")
        .groupBy(*CAMPAIGN_KEY)
        .agg(_activated_accounts())
    )


def marketing_rollup(spend: DataFrame) -> DataFrame:
    """Sum spend, leads and qualified leads per month, region and channel. Identical rows are not deduplicated."""
    return (
        spend.withColumnsRenamed(
            {"spend_month": "cohort_month", "channel": "acquisition_channel"}
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(*sum_columns(*_SPEND_MEASURES))
    )


def channel_efficiency(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Join each month's spend to that month's signups. Signups with no matching spend are excluded."""
    signup_stats = signups.groupBy(*CAMPAIGN_KEY).agg(
        _new_accounts(), _activated_accounts(), _mean_initial_arr()
    )
    campaigns = marketing_rollup(spend).join(signup_stats, CAMPAIGN_KEY, "left")
    return campaigns.select(
        *CAMPAIGN_KEY,
        *_SPEND_MEASURES,
        *map(or_zero, ("new_accounts", "activated_accounts", "avg_first_year_arr_usd")),
        rounded_ratio("spend_usd", "new_accounts", 2).alias("cac_proxy_usd"),
        rounded_ratio("activated_accounts", "new_accounts", 4).alias(
            "ninety_day_activation_pct"
        ),
    )


def rolling_channel_activation(signups: DataFrame, window_months: int = 3) -> DataFrame:
    """Compute each channel's rolling activation rate and rank the channels within each signup month."""
    rolling_window = (
        Window.partitionBy("acquisition_channel")
        .orderBy(month_number("cohort_month"))
        .rangeBetween(1 - window_months, Window.currentRow)
    )
    rank_window = Window.partitionBy("cohort_month").orderBy(F.desc("activation_pct"))
    return (
        signups.filter(F.col("signup_date").isNotNull())
        .groupBy("cohort_month", "acquisition_channel")
        .agg(_new_accounts(), _activated_accounts())
        .withColumns(
            {
                name: F.sum(name).over(rolling_window)
                for name in ("new_accounts", "activated_accounts")
            }
        )
        .withColumn(
            "activation_pct", rounded_ratio("activated_accounts", "new_accounts", 4)
        )
        .withColumn("channel_rank", F.rank().over(rank_window))
    )


def marketing_funnel(signups: DataFrame, spend: DataFrame) -> DataFrame:
    """Summarize the funnel from spend through leads and signups to activated accounts, per quarter and channel."""
    signup_stats = (
        signups.filter(F.col("signup_date").isNotNull())
        .groupBy("cohort_month", "acquisition_channel")
        .agg(_new_accounts(), _activated_accounts())
    )
    quarter = F.date_format(
        month_start(month_number("cohort_month")), "yyyy-'Q'Q"
    ).alias("calendar_quarter")
    stages = (*_SPEND_MEASURES, "new_accounts", "activated_accounts")
    return (
        union_by_name([marketing_rollup(spend), signup_stats])
        .groupBy(quarter, "acquisition_channel")
        .agg(*(total(name).alias(name) for name in stages))
        .withColumns(
            {
                "qualified_pct": safe_divide("sql_generated", "leads_generated"),
                "win_pct": safe_divide("new_accounts", "sql_generated"),
                "cost_per_activated_usd": safe_divide(
                    "spend_usd", "activated_accounts"
                ),
            }
        )
    )


def channel_long_term_health(accounts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Summarize health per channel and segment for accounts whose first anniversary is in the reporting period."""
    anniversary = date_to_month_number("signup_date") + 12
    start_month = facts.first_month(accounts, metrics)
    end_month = facts.latest_month(accounts, metrics)
    anniversary_metrics = (
        facts.account_months(accounts, metrics)
        .filter(F.col("month_no") == anniversary)
        .select(
            "account_id",
            "arr_usd",
            "active_flag",
            intervention_flag().alias("intervention_flag"),
        )
    )
    return (
        accounts.filter(
            anniversary.between(month_number(start_month), month_number(end_month))
        )
        .join(anniversary_metrics, "account_id", "left")
        .groupBy("acquisition_channel", "segment")
        .agg(
            F.count("*").alias("mature_accounts"),
            F.count_if(is_active()).alias("retained_accounts"),
            F.count_if(is_active() & (F.col("intervention_flag") == 0)).alias(
                "healthy_accounts"
            ),
            total("initial_arr_usd").alias("initial_arr_usd"),
            total("arr_usd").alias("anniversary_arr_usd"),
        )
        .withColumn("healthy_pct", safe_divide("healthy_accounts", "mature_accounts"))
    )


def channel_payback(
    accounts: DataFrame, invoices: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute the months until each signup cohort's cumulative invoiced amount first covers its acquisition spend."""
    paid_campaigns = marketing_rollup(
        spend.dropna(subset=["region", "channel"])
    ).filter(F.col("spend_usd") > 0)
    account_billings = (
        facts.distinct_invoices(
            invoices.dropna(subset=["account_id", "invoice_date", "amount_usd"])
        )
        .groupBy("account_id", date_to_month_number("invoice_date").alias("month_no"))
        .agg(F.sum("amount_usd").alias("amount"))
    )
    cohort_billings = (
        account_billings.join(_with_cohort_month(accounts), "account_id")
        .groupBy(
            *CAMPAIGN_KEY,
            (F.col("month_no") - date_to_month_number("signup_date")).alias("offset"),
        )
        .agg(F.sum("amount").alias("amount"))
        .filter(F.col("offset") >= 0)
        .withColumn(
            "earned",
            F.sum("amount").over(Window.partitionBy(*CAMPAIGN_KEY).orderBy("offset")),
        )
    )
    payback_offset = F.when(F.col("earned") >= F.col("spend_usd"), F.col("offset"))
    return (
        paid_campaigns.join(channel_acquisitions(accounts), CAMPAIGN_KEY, "left")
        .join(cohort_billings, CAMPAIGN_KEY, "left")
        .groupBy(*CAMPAIGN_KEY, "spend_usd", or_zero("new_accounts"))
        .agg(
            total("amount").alias("invoiced_usd"),
            F.min(payback_offset).alias("payback_months"),
        )
    )


def spend_response_fit(accounts: DataFrame, spend: DataFrame) -> DataFrame:
    """Fit a least-squares regression of monthly signups on spend in thousands of USD, per region and channel."""
    observations = (
        marketing_rollup(spend)
        .dropna(subset=["region", "acquisition_channel", "spend_usd"])
        .join(channel_acquisitions(accounts), CAMPAIGN_KEY, "left")
    )
    x = F.col("spend_usd").cast("double") / 1000
    y = F.coalesce("new_accounts", F.lit(0))
    spend_varies = F.min("spend_usd") < F.max("spend_usd")
    signups_vary = F.min(y) < F.max(y)
    return observations.groupBy("region", "acquisition_channel").agg(
        F.count("*").alias("month_count"),
        F.when(spend_varies, F.regr_slope(y, x)).alias("accounts_per_thousand_usd"),
        F.when(spend_varies, F.regr_intercept(y, x)).alias("base_accounts"),
        F.when(spend_varies & signups_vary, F.regr_r2(y, x)).alias("r_squared"),
    )


def _with_cohort_month(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("cohort_month", date_to_month_label("signup_date"))


def _new_accounts() -> Column:
    return F.count("*").alias("new_accounts")


def _activated_accounts() -> Column:
    return F.count_if("is_activated").alias("activated_accounts")


def _mean_initial_arr() -> Column:
    return rounded_mean("initial_arr_usd", 2).alias("avg_first_year_arr_usd")
