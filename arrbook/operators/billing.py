"""Finance reports on invoices: statements, reconciliation with ARR, payment terms and receivables.

Invoices can be heavily skewed towards one account. They are therefore pre-aggregated before any join on the
account, and never sorted in a single window partition per account.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from arrbook import policy
from arrbook.functions.months import (
    date_to_month_number,
    date_to_month_label,
    month_start,
)
from arrbook.functions.numbers import or_zero, safe_divide, sum_columns
from arrbook.functions.signals import day_bucket, is_paying
from arrbook.operators.facts import (
    ACCOUNT_MONTH_KEY,
    distinct_invoices,
    distinct_metrics,
)
from arrbook.operators.lookups import broadcast_if_small
from arrbook.operators.slices import (
    SLICE_COLUMN,
    assign_range_slices,
    repartition_by_slice,
    filter_boundary_groups,
)

_DAYS_PER_YEAR = 365
_DAYS_PER_PERIOD = 30


def account_billing_ledger(invoices: DataFrame) -> DataFrame:
    """Return each invoice with its per-account entry number, running total and trailing-year total."""
    columns = ("invoice_id", "account_id", "invoice_date", "amount_usd")
    entries = distinct_invoices(
        invoices.dropna(subset=["account_id", "invoice_date"])
    ).select(*columns)
    sliced = assign_range_slices(
        entries, ["account_id"], ["invoice_date", "invoice_id"]
    ).withColumns(
        {"day_no": F.unix_date("invoice_date"), "amount": or_zero("amount_usd")}
    )

    account_window = Window.partitionBy("account_id")
    prior_slices_window = account_window.orderBy(SLICE_COLUMN).rangeBetween(
        Window.unboundedPreceding, -1
    )
    day_key = ["account_id", SLICE_COLUMN, "day_no"]
    cross_slice_totals = (
        filter_boundary_groups(sliced, ["account_id"])
        .groupBy(*day_key)
        .agg(F.count("*").alias("entries"), *sum_columns("amount"))
        .select(
            *day_key,
            F.sum("entries").over(prior_slices_window).alias("earlier_entries"),
            F.sum("amount").over(prior_slices_window).alias("earlier_amount"),
            _trailing_year_sum(account_window).alias("year_across_slices"),
        )
    )

    slice_window = Window.partitionBy("account_id", SLICE_COLUMN)
    running_window = slice_window.orderBy("day_no", "invoice_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return repartition_by_slice(
        sliced.join(broadcast_if_small(cross_slice_totals), day_key, "left")
    ).select(
        *columns,
        (or_zero("earlier_entries") + F.count("*").over(running_window)).alias(
            "entry_no"
        ),
        (or_zero("earlier_amount") + F.sum("amount").over(running_window)).alias(
            "running_total_usd"
        ),
        F.coalesce("year_across_slices", _trailing_year_sum(slice_window)).alias(
            "trailing_year_usd"
        ),
    )


def billing_reconciliation(metrics: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the account-months that are unbilled, billed without a subscription, or billed off contract."""
    billed = (
        distinct_invoices(
            invoices.dropna(subset=["account_id", "invoice_date", "amount_usd"])
        )
        .groupBy(
            "account_id", date_to_month_label("invoice_date").alias("metric_month")
        )
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum("amount_usd").alias("invoiced_amount_usd"),
        )
    )
    arr = F.col("arr_usd")
    is_billed = F.col("invoice_count").isNotNull()
    is_off_contract = (
        F.abs(F.col("invoiced_amount_usd") * 12 - arr) > arr * policy.BILLING_TOLERANCE
    )
    issue = (
        F.when(
            is_paying(),
            F.when(~is_billed, "unbilled").when(is_off_contract, "off_contract"),
        )
        .when(is_billed, "no_subscription")
        .alias("issue")
    )
    return (
        distinct_metrics(metrics)
        .join(billed, ACCOUNT_MONTH_KEY, "full")
        .select(
            *ACCOUNT_MONTH_KEY,
            issue,
            arr,
            or_zero("invoice_count"),
            or_zero("invoiced_amount_usd"),
        )
        .filter(F.col("issue").isNotNull())
    )


def payment_terms_report(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Summarize discounts and days to pay per month and segment.

    Percentiles are exact. They are computed from a histogram of days to pay, which avoids sorting the invoices.
    """
    amount = F.col("amount_usd")
    days = F.col("days_to_pay")
    measures = {
        "invoices": F.lit(1),
        "amount": amount,
        "discount": amount * F.col("discount_pct"),
        "discountable": F.when(F.col("discount_pct").isNotNull(), amount),
    }
    group_window = Window.partitionBy("month", "segment")
    paid_count = F.sum(F.when(days.isNotNull(), F.col("invoices")))
    histogram = (
        distinct_invoices(_filter_charges(invoices))
        .groupBy("account_id", F.trunc("invoice_date", "month").alias("month"), days)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .join(accounts, "account_id")
        .groupBy("month", "segment", days)
        .agg(*sum_columns(*measures))
        .withColumns(
            {
                "paid_by_then": paid_count.over(group_window.orderBy(days)),
                "paid": paid_count.over(group_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("paid_by_then") * 100 >= F.col("paid") * percent, days)
        )

    return histogram.groupBy(
        date_to_month_label("month").alias("invoice_month"), "segment"
    ).agg(
        F.sum("invoices").alias("invoice_count"),
        F.sum(F.when(days.isNull(), F.col("invoices")).otherwise(0)).alias(
            "unpaid_invoices"
        ),
        F.sum("amount").alias("invoiced_usd"),
        safe_divide(F.sum("discount"), F.sum("discountable")).alias(
            "weighted_discount_pct"
        ),
        percentile(50).alias("median_days_to_pay"),
        percentile(90).alias("p90_days_to_pay"),
    )


def receivables_aging(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Summarize the invoices open at each month end by region and age bucket.

    Invoices with the same region, invoice date and payment month age identically, so they are aggregated before
    being exploded to one row per month end.
    """
    charges = _filter_charges(invoices)
    issued_day = F.unix_date("invoice_date").cast("bigint")
    day_after_last_close = charges.agg(
        F.unix_date(F.last_day(F.max("invoice_date"))) + 1
    ).scalar()
    settled_day = F.greatest(
        issued_day, F.least(issued_day + F.col("days_to_pay"), day_after_last_close)
    )
    first_open_month = date_to_month_number("invoice_date")
    last_open_month = (
        date_to_month_number(F.date_from_unix_date(settled_day.cast("int"))) - 1
    )
    open_at_month_end = charges.withColumn("last_open", last_open_month).filter(
        F.col("last_open") >= first_open_month
    )

    outstanding_sums = sum_columns("open_invoices", "open_amount_usd")
    closing_day = F.last_day(month_start(F.col("closing_no")))
    age_bucket = day_bucket(F.datediff(closing_day, "invoice_date"))
    return (
        distinct_invoices(open_at_month_end)
        .groupBy("account_id", "invoice_date", "last_open")
        .agg(
            F.count("*").alias("open_invoices"),
            F.sum("amount_usd").alias("open_amount_usd"),
        )
        .join(accounts, "account_id", "left")
        .groupBy("region", "invoice_date", "last_open")
        .agg(*outstanding_sums)
        .withColumn("closing_no", F.explode(F.sequence(first_open_month, "last_open")))
        .groupBy(
            date_to_month_label(closing_day).alias("closing_month"),
            "region",
            age_bucket.alias("age_bucket"),
        )
        .agg(*outstanding_sums)
    )


def cash_collection_curve(invoices: DataFrame) -> DataFrame:
    """Return the amount paid in each 30-day period and the cumulative share collected, per invoice month.

    Payment on or before the invoice date is period 0. Unpaid charges have a null period.
    """
    days = F.col("days_to_pay")
    period = F.col("periods_to_pay")
    month_window = Window.partitionBy("invoice_month")
    cumulative_paid = F.sum(F.when(period.isNotNull(), F.col("amount_usd"))).over(
        month_window.orderBy(period)
    )
    return (
        distinct_invoices(_filter_charges(invoices))
        .groupBy(
            F.trunc("invoice_date", "month").alias("invoice_month"),
            F.when(days <= 0, 0)
            .otherwise(F.ceil(days / _DAYS_PER_PERIOD))
            .cast("int")
            .alias("periods_to_pay"),
        )
        .agg(F.count("*").alias("invoice_count"), *sum_columns("amount_usd"))
        .withColumn(
            "collected_pct",
            safe_divide(cumulative_paid, F.sum("amount_usd").over(month_window)),
        )
        .withColumn("invoice_month", date_to_month_label("invoice_month"))
    )


def _filter_charges(invoices: DataFrame) -> DataFrame:
    """Keep dated invoices with a positive amount, which excludes credit notes."""
    return invoices.filter(
        F.col("invoice_date").isNotNull() & (F.col("amount_usd") > 0)
    )


def _trailing_year_sum(window: WindowSpec) -> Column:
    """Sum the trailing year as a difference of running sums; a sliding frame would recompute the year for each day."""
    ordered_window = window.orderBy("day_no")
    running_total = F.sum("amount").over(
        ordered_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_total = F.sum("amount").over(
        ordered_window.rangeBetween(Window.unboundedPreceding, -_DAYS_PER_YEAR)
    )
    return running_total - F.coalesce(expired_total, F.lit(0))
