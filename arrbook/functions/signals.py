"""Row-level expressions for an account-month: activity, warning signals, risk score and ARR movements.

The expressions reference account-month fact columns by name, so batch and streaming jobs can share them.
Conditions evaluate to null, and are therefore not met, when their input is null.
"""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrbook import policy
from arrbook.functions.numbers import rounded_integer_ratio

ARR_MOVEMENT_COLUMNS = (
    "new_arr_usd",
    "expansion_arr_usd",
    "contraction_arr_usd",
    "churn_arr_usd",
)


def is_active() -> Column:
    """Return whether the account is flagged active, regardless of its ARR."""
    return F.col("active_flag") == 1


def is_paying() -> Column:
    """Return whether the account has positive ARR, regardless of its active flag."""
    return F.col("arr_usd") > 0


def utilization() -> Column:
    """Return the ratio of active to purchased seats to 4 decimal places, or null if no seats were purchased."""
    return rounded_integer_ratio("active_seats", "seats_purchased", 4)


def seats_lost() -> Column:
    """Return the active seats lost since the account's previous row, or 0 for an increase or a null count."""
    return F.greatest(
        F.col("prior_active_seats").cast("decimal(20,0)") - F.col("active_seats"),
        F.lit(0),
    )


def renews_soon() -> Column:
    """Return whether the renewal is due soon or overdue."""
    return F.col("renewal_due_in_days") <= policy.RENEWAL_SOON_DAYS


def exposed_arr() -> Column:
    """Return the row's ARR if it renews soon, otherwise 0."""
    return F.when(renews_soon(), F.col("arr_usd")).otherwise(0)


def day_bucket(days: Column) -> Column:
    """Return the bucket label for a number of days. Negative values fall in the first bucket and null in the last."""
    labels = [
        F.when(days <= upper_bound, label) for upper_bound, label in policy.DAY_BUCKETS
    ]
    return F.coalesce(*labels, F.lit(policy.LAST_DAY_BUCKET))


def renewal_window() -> Column:
    """Return the bucket label for the days until renewal."""
    return day_bucket(F.col("renewal_due_in_days"))


def warning_signals() -> dict[str, Column]:
    """Return the four conditions that trigger an intervention, keyed by name."""
    return {
        "low_use": F.col("utilization_pct") < policy.LOW_UTILIZATION,
        "low_adoption": F.col("feature_adoption_pct") < policy.LOW_ADOPTION,
        "low_satisfaction": F.col("csat_score") < policy.LOW_SATISFACTION,
        "many_tickets": F.col("support_tickets") >= policy.HIGH_TICKET_COUNT,
    }


def intervention_flag() -> Column:
    """Return 1 if any warning signal is true, otherwise 0."""
    return F.when(reduce(operator.or_, warning_signals().values()), 1).otherwise(0)


def risk_score_terms() -> dict[str, Column]:
    """Return the five risk score terms, keyed by name. Only the support term can be null."""
    signals = warning_signals()
    points_per_ticket = F.when(
        signals["many_tickets"], policy.POINTS_PER_TICKET_HIGH_VOLUME
    ).otherwise(policy.POINTS_PER_TICKET)
    csat_shortfall = F.greatest(policy.LOW_SATISFACTION - F.col("csat_score"), F.lit(0))
    return {
        "seat_loss_points": seats_lost() * policy.POINTS_PER_LOST_SEAT,
        "support_points": F.col("support_tickets") * points_per_ticket,
        "satisfaction_points": csat_shortfall * policy.POINTS_PER_SATISFACTION_POINT,
        "renewal_points": F.when(
            renews_soon(), policy.POINTS_FOR_RENEWAL_SOON
        ).otherwise(Decimal(0)),
        "low_use_points": F.when(
            signals["low_use"], policy.POINTS_FOR_LOW_USAGE
        ).otherwise(Decimal(0)),
    }


def risk_score() -> Column:
    """Return the uncapped sum of the risk terms to 1 decimal place, or null if the ticket count is null."""
    return F.round(reduce(operator.add, risk_score_terms().values()), 1)


def movements(prior: str = "prior_arr_usd") -> dict[str, Column]:
    """Split the change from column ``prior`` to ``arr_usd`` into four non-negative ARR movements, keyed by name.

    At most one is non-zero. A first row or a reactivation counts as new ARR; null or negative ARR yields no movement.
    """
    prior_arr = F.coalesce(prior, F.lit(0))
    current_arr = F.col("arr_usd")
    amounts = (
        F.when((prior_arr == 0) & (current_arr > 0), current_arr),
        F.when((prior_arr > 0) & (current_arr > prior_arr), current_arr - prior_arr),
        F.when((current_arr > 0) & (current_arr < prior_arr), prior_arr - current_arr),
        F.when((prior_arr > 0) & (current_arr == 0), prior_arr),
    )
    return {
        name: F.coalesce(amount, F.lit(0))
        for name, amount in zip(ARR_MOVEMENT_COLUMNS, amounts)
    }
