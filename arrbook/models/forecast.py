"""ARR forecasts per region and segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.months import month_label
from arrbook.functions.numbers import safe_divide, total
from arrbook.sources.scratch import materialize

TREND_MONTHS = 6
# A single group's trend is noisy, so the remaining weight goes to the overall growth rate across all groups.
OWN_TREND_WEIGHT = 0.5


def forecast_arr(
    account_months: DataFrame, held_out_months: int = 3, horizon: int = 6
) -> DataFrame:
    """Extrapolate each group's recent monthly drift from an origin ``held_out_months`` before the latest month.

    The forecast uses only rows up to the origin. Actuals for the held-out months are returned alongside it.
    """
    group_keys = ["region", "segment"]
    monthly_arr = materialize(
        account_months.groupBy(*group_keys, "month_no").agg(
            total("arr_usd").alias("arr")
        )
    )
    origin = monthly_arr.agg(F.max("month_no") - held_out_months).scalar()
    history_months = monthly_arr.agg(
        F.max("month_no") - held_out_months - F.min("month_no")
    ).scalar()
    offset = F.col("offset")
    span = F.col("span")
    arr = F.col("arr")
    group_levels = (
        monthly_arr.withColumns(
            {"origin": origin, "span": F.least(history_months, F.lit(TREND_MONTHS))}
        )
        .withColumn("offset", F.col("month_no") - F.col("origin"))
        .groupBy(*group_keys, "origin", "span")
        .agg(
            F.sum(F.when(offset == 0, arr)).alias("level"),
            total(F.when(offset == -span, arr)).alias("earlier_level"),
            F.map_from_entries(
                F.collect_list(F.when(offset > 0, F.struct(offset, arr)))
            ).alias("actuals"),
        )
        .filter(F.col("level").isNotNull())
    )

    level = F.col("level")
    months_ahead = F.col("months_ahead")
    growth = level - F.col("earlier_level")
    # This single-partition window is safe because its input has only one row per region and segment.
    global_window = Window.partitionBy("origin")
    pooled_growth = (
        F.coalesce(
            safe_divide(
                F.sum(growth).over(global_window), F.sum(level).over(global_window)
            ),
            F.lit(0),
        )
        * level
    )
    blended_growth = growth * OWN_TREND_WEIGHT + pooled_growth * (1 - OWN_TREND_WEIGHT)
    actual = F.when(
        months_ahead <= held_out_months,
        F.coalesce(F.try_element_at("actuals", months_ahead), F.lit(0)),
    )
    return (
        group_levels.withColumn(
            "drift", F.coalesce(safe_divide(blended_growth, span), F.lit(0))
        )
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            *group_keys,
            months_ahead,
            month_label(F.col("origin") + months_ahead).alias("forecast_month"),
            actual.alias("actual_arr_usd"),
            F.greatest(level + F.col("drift") * months_ahead, F.lit(0.0)).alias(
                "forecast_arr_usd"
            ),
        )
    )
