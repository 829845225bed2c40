"""Account lifecycle analysis: subscription spells, reporting gaps, survival, win-backs and lifetime totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.months import month_label, month_number
from arrbook.functions.numbers import mean, or_zero, safe_divide, total
from arrbook.functions.signals import is_active, is_paying
from arrbook.operators.facts import (
    distinct_invoices,
    distinct_metrics,
    account_month_window,
)


def subscription_spells(months: DataFrame, latest_month: Column) -> DataFrame:
    """Return each run of consecutive active months with its end reason: ongoing, inactive or missing."""
    month = F.col("month_no")
    spells = (
        months.withColumn(
            "reports_next_month",
            F.lead(month).over(account_month_window()) == month + 1,
        )
        .filter(is_active())
        # Gaps and islands: month minus row number is constant within a run, so it identifies the run.
        .withColumn("run", month - F.row_number().over(account_month_window()))
        .groupBy("account_id", "run")
        .agg(
            month_label(F.min(month)).alias("first_month"),
            month_label(F.max(month)).alias("last_month"),
            F.count("*").cast("int").alias("active_months"),
            F.min_by("arr_usd", month).alias("first_arr_usd"),
            F.max_by("arr_usd", month).alias("last_arr_usd"),
            F.max_by("reports_next_month", month).alias("reports_next_month"),
        )
    )
    end_reason = (
        F.when(F.col("last_month") == latest_month, "ongoing")
        .when(F.col("reports_next_month"), "inactive")
        .otherwise("missing")
    )
    return spells.withColumn("end_reason", end_reason).select(
        "account_id",
        F.row_number()
        .over(Window.partitionBy("account_id").orderBy("run"))
        .alias("spell_no"),
        "first_month",
        "last_month",
        "active_months",
        "first_arr_usd",
        "last_arr_usd",
        "end_reason",
    )


def metric_month_gaps(months: DataFrame, latest_month: Column) -> DataFrame:
    """Find paying account-months followed by missing rows, which the revenue bridge never reports as churn."""
    resumed_month_no = F.coalesce(
        month_number("resumed_month"), month_number(latest_month) + 1
    )
    return (
        months.withColumn(
            "resumed_month", F.lead("metric_month").over(account_month_window())
        )
        .select(
            "account_id",
            F.col("metric_month").alias("last_seen_month"),
            "resumed_month",
            (resumed_month_no - F.col("month_no") - 1).alias("missing_months"),
            "arr_usd",
        )
        .filter(is_paying() & (F.col("missing_months") > 0))
    )


def churn_survival_curve(
    accounts: DataFrame, metrics: DataFrame, latest_month: Column
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of account tenure, per segment.

    Accounts that are active in the latest month are right-censored there. All others count as churned in the
    month after their last active month.
    """
    month = month_number("metric_month")
    latest_month_no = month_number(latest_month)
    tenures = (
        metrics.filter(is_active())
        .groupBy("account_id")
        .agg(F.min(month).alias("first_no"), F.max(month).alias("last_no"))
        .join(accounts, "account_id")
        .select(
            "segment",
            (F.least(F.col("last_no") + 1, latest_month_no) - F.col("first_no")).alias(
                "tenure_months"
            ),
            (F.col("last_no") < latest_month_no).alias("is_lost"),
        )
    )
    segment_window = Window.partitionBy("segment")
    monthly_survival_rate = 1 - safe_divide("lost_accounts", "exposed_accounts")
    return (
        tenures.groupBy("segment", "tenure_months")
        .agg(
            F.count("*").alias("accounts"), F.count_if("is_lost").alias("lost_accounts")
        )
        .withColumn(
            "exposed_accounts",
            F.sum("accounts").over(segment_window.orderBy(F.desc("tenure_months"))),
        )
        .select("segment", "tenure_months", "exposed_accounts", "lost_accounts")
        .withColumn(
            "survival_pct",
            F.product(monthly_survival_rate).over(
                segment_window.orderBy("tenure_months")
            ),
        )
    )


def winback_rates(months: DataFrame) -> DataFrame:
    """Compute how many churned accounts resumed paying and the ARR won back, per churn month and segment."""
    month = F.col("month_no")
    winback = F.col("returned")
    next_payment = F.lead(F.when(is_paying(), F.struct(month, "arr_usd"))).over(
        account_month_window()
    )
    has_churned = (F.col("arr_usd") == 0) & (F.col("prior_arr_usd") > 0)
    return (
        # An account must pay again between two churns, so after this filter the row following a churn is its win-back.
        months.filter(is_paying() | has_churned)
        .withColumn("returned", next_payment)
        .filter(has_churned)
        .groupBy(F.col("metric_month").alias("churn_month"), "segment")
        .agg(
            F.count("*").alias("churned_accounts"),
            F.sum("prior_arr_usd").alias("churn_arr_usd"),
            F.count(winback).alias("won_back_accounts"),
            total(winback["arr_usd"]).alias("won_back_arr_usd"),
            safe_divide(F.count(winback), F.count("*")).alias("winback_pct"),
            mean(winback["month_no"] - month).alias("avg_months_away"),
        )
    )


def account_lifetime_summary(
    accounts: DataFrame, metrics: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one row per account with its active period, peak and last ARR, and lifetime billing."""
    month = month_number("metric_month")
    arr = F.col("arr_usd")
    active_month = F.when(is_active(), month)
    highest_then_earliest = F.when(arr.isNotNull(), F.struct(arr, -month))
    per_account = distinct_metrics(metrics).groupBy("account_id")
    history = per_account.agg(
        F.count(active_month).alias("active_months"),
        month_label(F.min(active_month)).alias("first_active_month"),
        month_label(F.max(active_month)).alias("last_active_month"),
        F.max(arr).alias("peak_arr_usd"),
        F.max_by("metric_month", highest_then_earliest).alias("peak_month"),
        F.max_by(arr, month).alias("last_arr_usd"),
    )
    billing = (
        distinct_invoices(invoices)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum("amount_usd").alias("invoiced_usd"),
            F.sum(F.when(F.col("days_to_pay").isNull(), F.col("amount_usd"))).alias(
                "unpaid_usd"
            ),
        )
    )
    zero_fill_cols = ("active_months", "invoice_count", "invoiced_usd", "unpaid_usd")
    return (
        accounts.select("account_id", "account_name")
        .join(history, "account_id", "left")
        .join(billing, "account_id", "left")
        .withColumns({name: or_zero(name) for name in zero_fill_cols})
    )
