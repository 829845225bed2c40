"""Account risk scoring: current scores, score history, churn backtesting and risk drivers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrbook import policy
from arrbook.functions.months import month_number, date_to_month_number, utc_date
from arrbook.functions.numbers import or_zero, safe_divide, total
from arrbook.functions.signals import is_active, is_paying, risk_score, risk_score_terms
from arrbook.operators.engagement import with_key_feature
from arrbook.operators.facts import account_month_window

RECENT_MONTHS = 3


def at_risk_accounts(current_facts: DataFrame) -> DataFrame:
    """Return the risk score and signals of every active account in one month's fact rows, with no threshold."""
    return current_facts.filter(is_active()).select(
        "metric_month",
        "account_id",
        "account_name",
        "region",
        "segment",
        "acquisition_channel",
        "arr_usd",
        "utilization_pct",
        "feature_adoption_pct",
        "support_tickets",
        "csat_score",
        "renewal_due_in_days",
        risk_score().alias("risk_score"),
    )


def riskiest_first() -> list[Column]:
    """Return the sort order for account review: highest risk score, then highest ARR, then account ID."""
    return [
        F.desc_nulls_last("risk_score"),
        F.desc_nulls_last("arr_usd"),
        F.asc("account_id"),
    ]


def risk_score_history(account_months: DataFrame) -> DataFrame:
    """Return each active account-month's score, its five terms and its change since the last scored month."""
    terms = [term.alias(name) for name, term in risk_score_terms().items()]
    return (
        account_months.filter(is_active())
        .select(
            "metric_month",
            "account_id",
            "month_no",
            *terms,
            risk_score().alias("risk_score")
        )
        .withColumn(
            "score_change",
            F.col("risk_score") - F.lag("risk_score").over(account_month_window()),
        )
        .drop("month_no")
    )


def with_churn_label(account_months: DataFrame, latest_month: Column) -> DataFrame:
    """Label active, paying account-months with ``churned``: 1 if ARR is zero within the horizon, else 0.

    An account that simply stops reporting does not count as churned. The label is null until the horizon has
    elapsed.
    """
    horizon = policy.CHURN_HORIZON_MONTHS
    churn_flag = F.max((F.col("arr_usd") == 0).cast("int")).over(
        account_month_window().rangeBetween(1, horizon)
    )
    horizon_has_passed = F.col("month_no") + horizon <= month_number(latest_month)
    return (
        account_months.withColumn("churned", F.coalesce(churn_flag, F.lit(0)))
        .filter(is_active() & is_paying())
        .withColumn("churned", F.when(horizon_has_passed, F.col("churned")))
    )


def risk_score_backtest(
    account_months: DataFrame, latest_month: Column, band_width: int = 10
) -> DataFrame:
    """Compute the historical churn rate per segment and score band. Scores that overflow bigint get a null band."""
    churned = F.col("churned") == 1
    score_band = (F.floor(risk_score() / band_width) * band_width).try_cast("bigint")
    return (
        with_churn_label(account_months, latest_month)
        .filter(F.col("churned").isNotNull())
        .groupBy("segment", score_band.alias("score_band"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if(churned).alias("churned_rows"),
            safe_divide(F.count_if(churned), F.count("*")).alias("churn_pct"),
            total(F.when(churned, F.col("arr_usd"))).alias("churned_arr_usd"),
        )
    )


def is_recent(timestamp_column: str, month: Column) -> Column:
    """Check whether a timestamp falls in the given ``yyyy-MM`` month or the two before it, in UTC."""
    return (
        month_number(month) - date_to_month_number(utc_date(timestamp_column))
    ).between(0, RECENT_MONTHS - 1)


def risk_ticket_themes(
    scored: DataFrame, tickets: DataFrame, month: Column
) -> DataFrame:
    """Return each account scored in ``month`` with its recent ticket counts and most frequent ticket theme."""
    theme_counts = (
        tickets.filter(is_recent("opened_at", month))
        .select(
            "ticket_id",
            "account_id",
            "theme",
            F.col("closed_at").isNull().alias("is_open"),
        )
        .distinct()
        .groupBy("account_id", "theme")
        .agg(F.count("*").alias("tickets"), F.count_if("is_open").alias("open"))
    )
    theme_sort_key = F.when(
        F.col("theme").isNotNull(), F.struct(-F.col("tickets"), "theme")
    )
    ticket_summary = theme_counts.groupBy("account_id").agg(
        F.sum("tickets").alias("recent_tickets"),
        F.sum("open").alias("open_tickets"),
        F.min_by(F.struct("theme", "tickets"), theme_sort_key).alias("top"),
    )
    return scored.join(ticket_summary, "account_id", "left").select(
        "account_id",
        "risk_score",
        or_zero("recent_tickets"),
        or_zero("open_tickets"),
        F.col("top.theme").alias("top_theme"),
        F.coalesce("top.tickets", F.lit(0)).alias("top_theme_tickets"),
    )


def risk_feature_gaps(
    scored: DataFrame, events: DataFrame, features: DataFrame, month: Column
) -> DataFrame:
    """Return each account scored in ``month`` with the key features it has not used recently.

    The collected feature sets are bounded by the size of the feature catalogue, regardless of event volume.
    """
    recent_events = events.filter(is_recent("event_at", month)).select(
        "event_id", "account_id", "feature_code"
    )
    usage = (
        with_key_feature(recent_events.distinct(), features)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("recent_events"),
            F.collect_set("key_feature").alias("used"),
        )
    )
    key_features = (
        features.filter("is_key")
        .agg(F.sort_array(F.collect_set("feature_code")))
        .scalar()
    )
    return (
        scored.join(usage, "account_id", "left")
        .withColumn("gaps", F.array_except(key_features, F.coalesce("used", F.array())))
        .select(
            "account_id",
            "risk_score",
            or_zero("recent_events"),
            F.size("gaps").cast("bigint").alias("gap_count"),
            F.array_join("gaps", ",").alias("gap_features"),
        )
    )


def usage_decline_alerts(account_months: DataFrame, periods: int = 3) -> DataFrame:
    """Return account-months that complete ``periods`` consecutive monthly declines in active seats.

    The account must be active in every month compared.
    """
    lagged_seats = [
        F.lag("counted_seats", offset).over(account_month_window())
        for offset in range(periods + 1)
    ]
    is_declining = (
        F.lag("month_no", periods).over(account_month_window())
        == F.col("month_no") - periods
    )
    for current, previous in zip(lagged_seats, lagged_seats[1:]):
        is_declining &= current < previous
    return (
        account_months.withColumn(
            "counted_seats", F.when(is_active(), F.col("active_seats"))
        )
        .withColumns({"is_declining": is_declining, "seats_before": lagged_seats[-1]})
        .filter("is_declining")
        .select(
            "metric_month",
            "account_id",
            "seats_before",
            "active_seats",
            (F.col("seats_before") - F.col("active_seats")).alias("seats_lost"),
            "arr_usd",
            "renewal_due_in_days",
        )
    )
