"""Renewal planning: upcoming renewals, accounts needing intervention and renewal outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions import signals
from arrbook.functions.months import month_number, date_to_month_number, utc_date
from arrbook.functions.numbers import safe_divide, total
from arrbook.operators import facts
from arrbook.operators.changes import latest_value
from arrbook.operators.totals import health_means

RENEWAL_GROUP_KEY = ["region", "segment", "renewal_window"]
LOST_STATE = "lost"

_DUE_NEXT_MONTH_DAYS = 30


def renewal_accounts(account_months: DataFrame) -> DataFrame:
    """Return every active account-month with its renewal window and intervention flag."""
    return account_months.filter(signals.is_active()).select(
        "metric_month",
        "region",
        "segment",
        "account_id",
        "account_name",
        "arr_usd",
        "utilization_pct",
        "feature_adoption_pct",
        "csat_score",
        "support_tickets",
        "renewal_due_in_days",
        signals.renewal_window().alias("renewal_window"),
        signals.intervention_flag().alias("intervention_flag"),
    )


def renewal_windows(totals: DataFrame) -> DataFrame:
    """Roll up monthly totals to active accounts, ARR, health and interventions per month and renewal group."""
    grouped = totals.filter(F.col("renewal_window").isNotNull()).groupBy(
        "metric_month", *RENEWAL_GROUP_KEY
    )
    return grouped.agg(
        F.sum("active_accounts").alias("accounts_due"),
        F.sum("arr_usd").alias("arr_due_usd"),
        *health_means(),
        F.sum("flagged_accounts").alias("intervention_accounts"),
    )


def renewal_exposure_by_owner(
    current_facts: DataFrame, account_changes: DataFrame, month: Column
) -> DataFrame:
    """Aggregate upcoming renewals in the fact rows for ``month`` by segment and owner as of month end."""
    owners = (
        account_changes.filter(
            date_to_month_number(utc_date("changed_at")) <= month_number(month)
        )
        .groupBy("account_id")
        .agg(latest_value("owner_id").alias("owner_id"))
    )
    needs_intervention = F.col("intervention_flag") == 1
    return (
        renewal_accounts(current_facts.filter(signals.renews_soon()))
        .join(owners, "account_id", "left")
        .groupBy("segment", "owner_id")
        .agg(
            F.count("*").alias("accounts_due"),
            total("arr_usd").alias("renewal_exposure_usd"),
            F.count_if(needs_intervention).alias("intervention_accounts"),
            total(F.when(needs_intervention, F.col("arr_usd"))).alias(
                "intervention_arr_usd"
            ),
        )
    )


def renewal_outcomes(account_months: DataFrame, latest_month: Column) -> DataFrame:
    """Compare ARR due within 30 days with the next month's ARR, per month, segment and intervention flag."""
    is_due = F.col("renewal_due_in_days").between(0, _DUE_NEXT_MONTH_DAYS)
    outcome_is_known = F.col("metric_month") < latest_month
    return (
        account_months.withColumn(
            "renewed_arr",
            facts.next_month_value(F.when(signals.is_paying(), F.col("arr_usd"))),
        )
        .filter(signals.is_active() & signals.is_paying() & is_due & outcome_is_known)
        .groupBy(
            "metric_month",
            "segment",
            signals.intervention_flag().alias("intervention_flag"),
        )
        .agg(
            F.count("*").alias("accounts_due"),
            F.sum("arr_usd").alias("arr_due_usd"),
            F.count("renewed_arr").alias("renewed_accounts"),
            total("renewed_arr").alias("renewed_arr_usd"),
        )
        .withColumn("arr_renewal_pct", safe_divide("renewed_arr_usd", "arr_due_usd"))
    )


def renewal_state() -> Column:
    """Combine the renewal window and intervention flag, e.g. ``31-60 days/1``. Null unless the row is active."""
    state = F.concat_ws(
        "/", signals.renewal_window(), signals.intervention_flag().cast("string")
    )
    return F.when(signals.is_active(), state)


def count_state_transitions(
    account_months: DataFrame, latest_month: Column
) -> DataFrame:
    """Count active account-months and sum their ARR per segment, state and next month's state.

    An account that is not active in the next month transitions to ``lost``. For the latest month the next state
    is not yet known, so it is null. With ten states, a segment has at most 120 rows.
    """
    next_state = F.coalesce(facts.next_month_value("from_state"), F.lit(LOST_STATE))
    return (
        account_months.withColumn("from_state", renewal_state())
        .withColumn("following", next_state)
        .filter(F.col("from_state").isNotNull())
        .withColumn(
            "to_state", F.when(F.col("metric_month") < latest_month, F.col("following"))
        )
        .groupBy("segment", "from_state", "to_state")
        .agg(F.count("*").alias("accounts"), total("arr_usd").alias("arr_usd"))
    )


def renewal_state_transitions(transition_counts: DataFrame) -> DataFrame:
    """Compute transition probabilities per segment and source state from :func:`count_state_transitions`.

    Transitions whose next state is not yet known are excluded.
    """
    from_state_total = F.sum("accounts").over(
        Window.partitionBy("segment", "from_state")
    )
    return transition_counts.filter(F.col("to_state").isNotNull()).select(
        "segment",
        "from_state",
        "to_state",
        F.col("accounts").alias("transition_count"),
        safe_divide("accounts", from_state_total).alias("transition_pct"),
    )
