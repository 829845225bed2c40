"""Annual recurring revenue (ARR) movements, revenue bridges and retention metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.functions.months import month_label, month_number
from arrbook.functions.numbers import (
    or_zero,
    safe_divide,
    rounded_ratio,
    sum_columns,
    total,
)
from arrbook.functions.signals import ARR_MOVEMENT_COLUMNS, is_paying, movements
from arrbook.operators.facts import account_month_window

BRIDGE_MEASURES = (*ARR_MOVEMENT_COLUMNS, "ending_arr_usd")


def arr_movements(account_months: DataFrame) -> DataFrame:
    """Classify each account-month's ARR change as new, expansion, contraction or churn."""
    return account_months.withColumns(movements()).select(
        "metric_month", "account_id", *ARR_MOVEMENT_COLUMNS, "arr_usd"
    )


def revenue_bridge(totals: DataFrame, *extra_measures: Column) -> DataFrame:
    """Sum the four movements and ending ARR per month, from monthly totals or :func:`arr_movements`.

    Churn requires a row with zero ARR: an account that simply stops reporting drops out of ending ARR without
    appearing in any movement.
    """
    ending_arr = F.sum("arr_usd").alias("ending_arr_usd")
    return totals.groupBy("metric_month").agg(
        *sum_columns(*ARR_MOVEMENT_COLUMNS), ending_arr, *extra_measures
    )


def bridge_from_balances(balances: DataFrame, *extra_measures: Column) -> DataFrame:
    """Build the bridge from ``account_id``, ``metric_month`` and ``arr_usd``, given one row per account-month."""
    with_month_no = balances.withColumn("month_no", month_number("metric_month"))
    account_months = with_month_no.withColumn(
        "prior_arr_usd", F.lag("arr_usd").over(account_month_window())
    )
    return revenue_bridge(arr_movements(account_months), *extra_measures)


def bridge_increments(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the deltas to add to the :func:`bridge_from_balances` of ``existing`` to include ``incoming``.

    Each row's movement is computed against its predecessor in the combined data. For existing rows, the
    previously counted movement is subtracted. Incoming rows that duplicate an existing account-month are ignored.
    """
    was_counted = F.col("was_counted")
    arr = F.col("arr_usd")
    account_window = Window.partitionBy("account_id").orderBy(
        "metric_month", was_counted.desc()
    )
    preceding_frame = account_window.rowsBetween(Window.unboundedPreceding, -1)
    lag_columns = {
        "prior_arr_usd": F.lag(arr).over(account_window),
        "counted_prior": F.last(
            F.when(was_counted, or_zero("arr_usd")), ignorenulls=True
        ).over(preceding_frame),
        "is_repeat": F.lag("metric_month")
        .over(account_window)
        .eqNullSafe(F.col("metric_month")),
    }
    combined = union_by_name(
        [existing.withColumn("was_counted", F.lit(True)), incoming]
    ).fillna({"was_counted": False})
    updated = movements()
    previous = movements(prior="counted_prior")
    deltas = {
        name: updated[name] - F.when(was_counted, previous[name]).otherwise(0)
        for name in ARR_MOVEMENT_COLUMNS
    }
    deduplicated = combined.withColumns(lag_columns).filter(~F.col("is_repeat"))
    return revenue_bridge(
        deduplicated.withColumns({**deltas, "arr_usd": F.when(~was_counted, arr)})
    )


def with_opening_arr(bridge: DataFrame) -> DataFrame:
    """Add the previous bridge row's ending ARR. The unpartitioned window holds only one row per month."""
    return bridge.withColumn(
        "opening_arr_usd", F.lag("ending_arr_usd").over(Window.orderBy("metric_month"))
    )


def revenue_retention(bridge: DataFrame) -> DataFrame:
    """Compute the share of each month's opening ARR retained, before (gross) and after (net) expansion."""
    opening_arr = F.col("opening_arr_usd")
    retained_arr = opening_arr - F.col("contraction_arr_usd") - F.col("churn_arr_usd")
    return with_opening_arr(bridge).select(
        "metric_month",
        opening_arr,
        rounded_ratio(retained_arr, opening_arr, 4).alias(
            "gross_revenue_retention_pct"
        ),
        rounded_ratio(retained_arr + F.col("expansion_arr_usd"), opening_arr, 4).alias(
            "net_revenue_retention_pct"
        ),
    )


def annual_revenue_retention(
    account_months: DataFrame, latest_month: Column
) -> DataFrame:
    """Compute gross and net retention per month and segment for accounts that were paying a year earlier."""
    next_year_arr = F.max("arr_usd").over(account_month_window().rangeBetween(12, 12))
    closing_arr = F.col("closing_arr_usd")
    opening_total = F.sum("arr_usd")
    return (
        account_months.withColumn(
            "closing_arr_usd", F.greatest(next_year_arr, F.lit(0))
        )
        .filter(is_paying())
        .groupBy((F.col("month_no") + 12).alias("metric_month"), "segment")
        .agg(
            F.count("*").alias("opening_accounts"),
            F.count_if(closing_arr > 0).alias("retained_accounts"),
            opening_total.alias("opening_arr_usd"),
            safe_divide(F.sum(F.least(closing_arr, "arr_usd")), opening_total).alias(
                "gross_retention_pct"
            ),
            safe_divide(F.sum(closing_arr), opening_total).alias("net_retention_pct"),
        )
        .filter(F.col("metric_month") <= month_number(latest_month))
        .withColumn("metric_month", month_label(F.col("metric_month")))
    )


def growth_mix(totals: DataFrame) -> DataFrame:
    """Split ARR growth into acquisition and expansion, from monthly totals by region and segment.

    ``masks_churn`` flags groups where net new ARR is positive even though losses exceed expansion.
    """
    new = F.col("new_arr_usd")
    expansion = F.col("expansion_arr_usd")
    lost = F.col("contraction_arr_usd") + F.col("churn_arr_usd")
    net_new = new + expansion - lost
    group_columns = ("metric_month", "region", "segment")
    movement_totals = totals.groupBy(*group_columns).agg(
        *sum_columns(*ARR_MOVEMENT_COLUMNS)
    )
    return movement_totals.select(
        *group_columns,
        new,
        expansion,
        lost.alias("lost_arr_usd"),
        net_new.alias("net_new_arr_usd"),
        safe_divide(new, new + expansion).alias("acquisition_share"),
        ((net_new > 0) & (lost > expansion)).alias("masks_churn"),
    )


def seat_price_split(account_months: DataFrame) -> DataFrame:
    """Split net expansion into seat volume and price effects per month and segment.

    The seat change is valued at the account's previous price per seat and rounded to the cent; the remainder is
    the price effect. The change is unattributed unless both rows have a positive seat count.
    """
    seats = F.col("seats_purchased")
    prior_seats = F.col("prior_seats")
    prior_arr = F.col("prior_arr_usd")
    arr_change = F.col("arr_usd") - prior_arr
    seat_effect = F.col("by_seats")
    raw_seat_effect = rounded_ratio((seats - prior_seats) * prior_arr, prior_seats, 2)
    return (
        account_months.withColumn(
            "prior_seats", F.lag(seats).over(account_month_window())
        )
        .filter(is_paying() & (prior_arr > 0) & (arr_change != 0))
        .withColumn(
            "by_seats", F.when((seats > 0) & (prior_seats > 0), raw_seat_effect)
        )
        .groupBy("metric_month", "segment")
        .agg(
            F.count("*").alias("changed_accounts"),
            F.sum(arr_change).alias("net_expansion_usd"),
            total(seat_effect).alias("seat_effect_usd"),
            total(arr_change - seat_effect).alias("price_effect_usd"),
            total(F.when(seat_effect.isNull(), arr_change)).alias("unattributed_usd"),
        )
    )


def compare_bridges(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Compare two versions of the bridge per month and measure. Missing values count as 0 in the difference."""

    def unpivot_measures(bridge: DataFrame, value_column: str) -> DataFrame:
        return bridge.unpivot(
            "metric_month", list(BRIDGE_MEASURES), "measure_name", value_column
        )

    return (
        unpivot_measures(published, "published_usd")
        .join(
            unpivot_measures(restated, "restated_usd"),
            ["metric_month", "measure_name"],
            "full",
        )
        .withColumn(
            "difference_usd", or_zero("restated_usd") - or_zero("published_usd")
        )
    )
