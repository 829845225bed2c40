"""The account-month fact table that the marts are built on.

Repeated source rows are exact duplicates. They are removed by aggregation, which starts map-side, so even a
very large group of duplicates is never shuffled to a single task. After that an account has at most one row per
month, so every per-account window is bounded by the number of calendar months. When the skewed accounts are
known (see :func:`find_skewed_accounts`), only their duplicates need that extra shuffle.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.functions.months import (
    month_label,
    month_number,
    date_to_month_label,
    month_start,
)
from arrbook.functions.numbers import mean, or_zero
from arrbook.functions.signals import utilization
from arrbook.operators.lookups import BUSY_KEYS, SKEW_THRESHOLD_ROWS, find_hot_keys

ACCOUNT_MONTH_KEY = ["account_id", "metric_month"]
BILLING_MEASURES = ("invoiced_amount_usd", "avg_discount_pct", "avg_days_to_pay")

# Maps each lagged column to the fact column that holds its value from the account's previous row.
_PRIOR_COLUMN_NAMES = {"arr_usd": "prior_arr_usd", "active_seats": "prior_active_seats"}
_PROBE_ROWS = 10


def account_month_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by month; range frames count calendar months."""
    return Window.partitionBy("account_id").orderBy("month_no")


def next_month_value(value: Column | str) -> Column:
    """Return the account's ``value`` in the next calendar month, or null if it has no row for that month."""
    has_next_month = (
        F.lead("month_no").over(account_month_window()) == F.col("month_no") + 1
    )
    return F.when(has_next_month, F.lead(value).over(account_month_window()))


def find_skewed_accounts(metrics: DataFrame) -> list[str] | None:
    """Return the accounts with too many rows for one task, or ``None`` if there are ``BUSY_KEYS`` or more of them."""
    counts = metrics.dropna(subset="account_id").groupBy("account_id").count()
    skewed_ids = find_hot_keys(
        metrics, "account_id", counts.filter(F.col("count") > SKEW_THRESHOLD_ROWS)
    )
    return skewed_ids if len(skewed_ids) < BUSY_KEYS else None


def deduplicate_skewed_accounts(
    metrics: DataFrame, busy: list[str]
) -> DataFrame | None:
    """Drop null account ids and exact duplicates of the ``busy`` accounts; return ``None`` if any is still skewed."""
    non_null_rows = metrics.filter(F.col("account_id").isNotNull())
    is_skewed = F.col("account_id").isin(busy)
    if not busy:
        return non_null_rows
    deduplicated = non_null_rows.filter(is_skewed).distinct()
    return (
        non_null_rows.filter(~is_skewed).unionByName(deduplicated)
        if find_skewed_accounts(deduplicated) == []
        else None
    )


def distinct_metrics(
    metrics: DataFrame, busy: list[str] | None = None, bucketed: bool = False
) -> DataFrame:
    """Deduplicate metrics to one row per account and month.

    If ``busy`` lists the skewed accounts, the result is partitioned by account and in :func:`account_month_window`
    order, so a window or join on the account needs no further shuffle or sort. Metrics that are ``bucketed`` by
    account are not repartitioned.
    """
    if busy is None:
        return _deduplicate_by_key(metrics, ACCOUNT_MONTH_KEY)
    if not bucketed:
        is_skewed = F.col("account_id").isNull() | F.col("account_id").isin(busy)
        rows = metrics.filter(~is_skewed).unionByName(
            _deduplicate_by_key(metrics.filter(is_skewed), ACCOUNT_MONTH_KEY)
        )
        metrics = rows.repartition("account_id")
    # Duplicates are adjacent once sorted, so a window can merge them without the hash tables of an aggregation.
    key = ["account_id", "month_no", "metric_month"]
    dedup_window = Window.partitionBy(*key).orderBy("metric_month")
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_cols = {
        name: F.max(name).over(unbounded_window)
        for name in metrics.columns
        if name not in key
    }
    return (
        _with_month_no(metrics)
        .withColumns({**merged_cols, "copy_no": F.row_number().over(dedup_window)})
        .filter(F.col("copy_no") == 1)
        .select(*metrics.columns)
    )


def distinct_invoices(invoices: DataFrame) -> DataFrame:
    """Deduplicate invoices to one row per invoice.

    Duplicates share the same account. Including it in the key leaves only fixed-width values to aggregate, so
    Spark uses a hash aggregate instead of a sort aggregate.
    """
    return _deduplicate_by_key(invoices, ["invoice_id", "account_id"])


def account_months(
    accounts: DataFrame,
    metrics: DataFrame,
    busy: list[str] | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Return one row per known account and reported month, with attributes, utilization and prior values."""
    rows = metrics if busy is None else _with_month_no(metrics)
    return build_account_months(accounts, distinct_metrics(rows, busy, bucketed))


def build_account_months(accounts: DataFrame, unique_metrics: DataFrame) -> DataFrame:
    """Build :func:`account_months` from metrics that are already deduplicated.

    "Prior" means the account's previous row, however long the gap. The window and the join share one
    shuffle on the account, and Spark prunes the window when no prior value is used.
    """
    return (
        _with_month_no(unique_metrics)
        .withColumns(_prior_values())
        .join(accounts, "account_id")
        .withColumn("utilization_pct", utilization())
    )


def build_single_month(
    accounts: DataFrame, metrics: DataFrame, month: Column, bucketed: bool = False
) -> DataFrame:
    """Build the :func:`account_months` rows for one ``yyyy-MM`` month, without sorting every account's history.

    Metrics that are ``bucketed`` by account have no shuffle to minimize, so a single aggregation is enough.
    """
    if bucketed:
        rows = _month_with_priors(metrics, month)
    else:
        with_month_no = metrics.withColumn("month_no", month_number("metric_month"))
        priors = (
            with_month_no.filter(F.col("metric_month") < month)
            .groupBy("account_id")
            .agg(
                *(
                    F.max_by(name, "month_no").alias(prior)
                    for name, prior in _PRIOR_COLUMN_NAMES.items()
                )
            )
        )
        rows = distinct_metrics(
            with_month_no.filter(F.col("metric_month") == month)
        ).join(priors, "account_id", "left")
    return rows.join(accounts, "account_id").withColumn(
        "utilization_pct", utilization()
    )


def first_month(accounts: DataFrame, metrics: DataFrame) -> Column:
    """Look up the first month in which a known account reported, as a literal."""
    return _boundary_month(F.asc("metric_month"), accounts, metrics)


def latest_month(accounts: DataFrame, metrics: DataFrame) -> Column:
    """Look up the last month in which a known account reported, as a literal to allow predicate pushdown."""
    return _boundary_month(F.desc("metric_month"), accounts, metrics)


def billing_measures() -> list[Column]:
    """Return the aggregates for deduplicated invoices: total amount, mean discount and mean days to pay."""
    measures = (F.sum("amount_usd"), mean("discount_pct"), mean("days_to_pay"))
    return [measure.alias(name) for measure, name in zip(measures, BILLING_MEASURES)]


def invoice_monthly(invoices: DataFrame) -> DataFrame:
    """Aggregate the billing measures per account and month. A null account or date forms its own group."""
    month = date_to_month_label("invoice_date").alias("metric_month")
    return (
        distinct_invoices(invoices)
        .groupBy("account_id", month)
        .agg(*billing_measures())
    )


def join_on_account_month(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Left- or anti-join two tables that are unique per account-month, preserving any bucketing by account.

    Spark shuffles both sides unless they are partitioned by every join key, so the month uses a range condition.
    """
    renamed_right = right.withColumnsRenamed(
        {"account_id": "other_account", "metric_month": "other_month"}
    )
    same_month = F.col("metric_month").between(
        F.col("other_month"), F.col("other_month")
    )
    joined = left.join(
        renamed_right, (F.col("account_id") == F.col("other_account")) & same_month, how
    )
    return joined.drop("other_account", "other_month")


def account_monthly_health(
    accounts: DataFrame,
    unique_metrics: DataFrame,
    billing: DataFrame,
    bucketed: bool = False,
) -> DataFrame:
    """Build the published fact table: each account-month with its :func:`invoice_monthly` billing, or 0 if none.

    Billing is joined first, while both sides are still partitioned by account and month, or ``bucketed`` by account.
    """
    if bucketed:
        with_billing = join_on_account_month(unique_metrics, billing, "left")
    else:
        with_billing = unique_metrics.join(billing, ACCOUNT_MONTH_KEY, "left")
    return build_account_months(accounts, with_billing).select(
        "metric_month",
        "account_id",
        "account_name",
        "region",
        "segment",
        "acquisition_channel",
        "signup_date",
        "initial_arr_usd",
        "arr_usd",
        "active_flag",
        "seats_purchased",
        "active_seats",
        "utilization_pct",
        "feature_adoption_pct",
        "support_tickets",
        "csat_score",
        "renewal_due_in_days",
        *map(or_zero, BILLING_MEASURES),
        *_PRIOR_COLUMN_NAMES.values(),
    )


def build_health_for_months(
    accounts: DataFrame,
    metrics: DataFrame,
    invoices: DataFrame,
    months: Collection[str],
    billing: DataFrame | None = None,
) -> DataFrame:
    """Build the rows of the published fact table for one or more ``yyyy-MM`` months.

    The month range is pushed down to the metrics and invoice scans. For earlier months, only each account's latest
    values are shuffled. No shuffle is needed if ``billing`` provides the precomputed :func:`invoice_monthly`,
    bucketed by account in the same way as the accounts and metrics. The metrics must then already be deduplicated.
    """
    month = F.col("metric_month")
    start_month = F.lit(min(months))
    end_month = F.lit(max(months))
    if billing is not None:
        history = metrics.filter(month <= end_month)
        billing = billing.filter(month.isin(*months))
        return account_monthly_health(accounts, history, billing, bucketed=True).filter(
            month.isin(*months)
        )
    last_values = (
        F.max_by(name, month_number(month)).alias(name) for name in _PRIOR_COLUMN_NAMES
    )
    prior_rows = metrics.filter(month < start_month).groupBy("account_id")
    prior_rows = prior_rows.agg(
        month_label(F.max(month_number(month))).alias("metric_month"), *last_values
    )
    range_metrics = union_by_name(
        [
            distinct_metrics(metrics.filter(month.between(start_month, end_month))),
            prior_rows,
        ]
    )
    date_range = month_start(month_number(start_month)), F.last_day(
        month_start(month_number(end_month))
    )
    month_invoices = invoices.filter(
        F.col("invoice_date").between(*date_range)
        & date_to_month_label("invoice_date").isin(*months)
    )
    return account_monthly_health(
        accounts, range_metrics, invoice_monthly(month_invoices)
    ).filter(month.isin(*months))


def find_affected_months(
    metrics: DataFrame, changed: DataFrame, stored: Collection[str] | None = None
) -> DataFrame:
    """Return the month of each ``changed`` account-month and of its next row in ``metrics``, whose prior values change.

    ``stored`` optionally lists the months in the fact table. If every stored month after the earliest change also
    has a change, the metrics are not read.
    """
    earliest, changed_months = changed.agg(
        F.min("metric_month"), F.collect_set("metric_month")
    ).first()
    if (
        stored is not None
        and changed_months
        and {month for month in stored if month > earliest} <= set(changed_months)
    ):
        return changed.select("metric_month")
    later_keys = (
        metrics.filter(F.col("metric_month") > F.lit(earliest))
        .select(*ACCOUNT_MONTH_KEY)
        .distinct()
    )
    changed_keys = changed.select(*ACCOUNT_MONTH_KEY, F.lit(True).alias("hit"))
    candidates = union_by_name(
        [later_keys.join(changed, "account_id", "left_semi"), changed_keys]
    )
    flagged_keys = candidates.groupBy(*ACCOUNT_MONTH_KEY).agg(F.max("hit").alias("hit"))
    follows_change = F.lag("hit").over(
        Window.partitionBy("account_id").orderBy("metric_month")
    )
    return (
        flagged_keys.withColumn("follows", follows_change)
        .filter("hit OR follows")
        .select("metric_month")
    )


def _with_month_no(metrics: DataFrame) -> DataFrame:
    """Add ``month_no`` if it is missing. Recomputing an existing column would make Spark sort again."""
    return (
        metrics
        if "month_no" in metrics.columns
        else metrics.withColumn("month_no", month_number("metric_month"))
    )


def _prior_values() -> dict[str, Column]:
    return {
        prior: F.lag(name).over(account_month_window())
        for name, prior in _PRIOR_COLUMN_NAMES.items()
    }


def _month_with_priors(metrics: DataFrame, month: Column) -> DataFrame:
    """Return each account's deduplicated row for ``month``, with prior values from its latest earlier row."""
    is_current = F.col("metric_month") == month
    earlier_month_no = F.when(
        F.col("metric_month") < month, month_number("metric_month")
    )
    measures = [name for name in metrics.columns if name not in ACCOUNT_MONTH_KEY]
    aggregated = metrics.groupBy("account_id").agg(
        F.max(F.when(is_current, month_number("metric_month"))).alias("month_no"),
        *(F.max(F.when(is_current, F.col(name))).alias(name) for name in measures),
        *(
            F.max_by(name, earlier_month_no).alias(prior)
            for name, prior in _PRIOR_COLUMN_NAMES.items()
        ),
    )
    reported = aggregated.filter(F.col("month_no").isNotNull()).withColumn(
        "metric_month", month
    )
    return reported.select(*metrics.columns, "month_no", *_PRIOR_COLUMN_NAMES.values())


def _deduplicate_by_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return one row per ``key``. For exact duplicates, ``max`` equals ``first`` and takes half the shuffle space."""
    aggregates = [F.max(name).alias(name) for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*aggregates).select(*rows.columns)


def _boundary_month(order: Column, accounts: DataFrame, metrics: DataFrame) -> Column:
    """Return the first month in ``order`` in which a known account reported, as a literal.

    A few rows from the boundary month nearly always include a known account, which avoids joining the whole table.
    """
    probe_rows = metrics.select(*ACCOUNT_MONTH_KEY).orderBy(order).take(_PROBE_ROWS)
    account_ids = [
        row.account_id
        for row in probe_rows
        if row.metric_month == probe_rows[0].metric_month
    ]
    if accounts.filter(F.col("account_id").isin(account_ids)).isEmpty():
        matched_keys = (
            metrics.select(*ACCOUNT_MONTH_KEY)
            .distinct()
            .join(accounts, "account_id", "left_semi")
        )
        probe_rows = matched_keys.orderBy(order).take(1)
    return F.lit(probe_rows[0].metric_month if probe_rows else None).cast("string")
