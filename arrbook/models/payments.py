"""Predict days to payment from each account's mean delay, shrunk towards the mean of its segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.functions.frames import join_null_safe
from arrbook.functions.numbers import or_zero
from arrbook.operators.facts import distinct_invoices
from arrbook.operators.lookups import broadcast_if_small, find_hot_keys, salted_join
from arrbook.sources.scratch import materialize

RECENT_DAYS = 180

# Delays are averaged on an asinh scale, which is linear up to about this many days and logarithmic beyond. This
# limits the effect of outliers such as rare disputes, and handles prepayments without a special case.
_LINEAR_DAYS = 10
# Weight of the segment prior, expressed as a number of the account's own invoices.
_PRIOR_INVOICES = 1


def predict_payment_delays(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Predict days to payment for invoices from the last 180 days, training on those issued and paid before then.

    Accounts with no payment history fall back to their segment mean, and unknown accounts to the global mean.
    """
    dated_invoices = invoices.filter(F.col("invoice_date").isNotNull())
    (latest_date,) = dated_invoices.agg(F.max("invoice_date")).first()
    cutoff_date = F.date_sub(F.lit(latest_date), RECENT_DAYS)
    is_recent = F.col("invoice_date") >= cutoff_date
    training = dated_invoices.filter(
        ~is_recent & (F.col("days_to_pay") < F.datediff(cutoff_date, "invoice_date"))
    )

    history = (
        distinct_invoices(training)
        .groupBy("account_id")
        .agg(
            F.avg(F.asinh(F.col("days_to_pay") / _LINEAR_DAYS)).alias("habit"),
            F.count("*").alias("paid"),
        )
    )
    account_stats = materialize(
        history.join(accounts.select("account_id", "segment"), "account_id", "full")
    )
    global_mean = F.coalesce(account_stats.agg(F.avg("habit")).scalar(), F.lit(0.0))
    segment_means = account_stats.groupBy("segment").agg(
        F.avg("habit").alias("segment_habit")
    )
    weighted_sum = (
        or_zero("habit") * or_zero("paid")
        + F.coalesce("segment_habit", global_mean) * _PRIOR_INVOICES
    )
    expected_delays = join_null_safe(
        account_stats, broadcast_if_small(segment_means), ["segment"], "inner"
    ).select(
        "account_id",
        (weighted_sum / (or_zero("paid") + _PRIOR_INVOICES)).alias("expected"),
    )
    predicted_days = F.sinh(F.coalesce("expected", global_mean)) * _LINEAR_DAYS
    recent_invoices = dated_invoices.filter(is_recent)
    hot_keys = find_hot_keys(recent_invoices, "account_id")
    joined = salted_join(
        distinct_invoices(recent_invoices),
        expected_delays,
        "account_id",
        hot_keys,
        spread_by="invoice_id",
    )
    return joined.select(
        "invoice_id", "days_to_pay", predicted_days.alias("predicted_days")
    )
