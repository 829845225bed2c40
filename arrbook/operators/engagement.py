"""Monthly usage and support metrics per account, derived from product events and help desk tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.functions.months import date_to_month_label, utc_date
from arrbook.functions.numbers import mean, rounded_mean, rounded_ratio
from arrbook.operators.facts import ACCOUNT_MONTH_KEY
from arrbook.operators.slices import with_running_totals
from arrbook.sources.scratch import materialize

_MICROSECONDS_PER_HOUR = 3_600_000_000


def with_key_feature(events: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``key_feature``: the event's feature code if it exactly matches a key feature, otherwise null."""
    key_features = features.filter("is_key").select(
        F.col("feature_code").alias("key_feature")
    )
    # Safe to broadcast: the feature catalogue does not grow with data volume.
    return events.join(
        F.broadcast(key_features), F.col("feature_code") == F.col("key_feature"), "left"
    )


def monthly_usage_extract(events: DataFrame, features: DataFrame) -> DataFrame:
    """Compute event count, active seats and the share of key features used, per account and UTC month.

    Distinct counts also shuffle on the counted value, which spreads a skewed account across all tasks.
    """
    key_feature_count = features.agg(F.count_if("is_key")).scalar()
    return (
        with_key_feature(events, features)
        .groupBy(
            F.trunc(utc_date("event_at"), "month").alias("metric_month"), "account_id"
        )
        .agg(
            F.count_distinct("event_id").alias("event_count"),
            F.count_distinct("user_id").alias("active_seats"),
            F.count_distinct("key_feature").alias("key_features_used"),
        )
        .withColumn("metric_month", date_to_month_label("metric_month"))
        .withColumn(
            "feature_adoption_pct",
            rounded_ratio("key_features_used", key_feature_count, 4),
        )
    )


def monthly_support_extract(tickets: DataFrame) -> DataFrame:
    """Compute ticket counts, mean CSAT and exact median hours to close, per account and UTC month.

    Tickets are ranked in slices, because Spark's ``median`` would buffer a skewed account's whole month in memory.
    """
    group_cols = ["metric_month", "account_id"]
    durations = tickets.filter(F.col("account_id").isNotNull()).select(
        date_to_month_label(utc_date("opened_at")).alias("metric_month"),
        "account_id",
        "ticket_id",
        "csat_score",
        (F.unix_micros("closed_at") - F.unix_micros("opened_at")).alias("duration"),
    )
    is_closed = F.col("duration").isNotNull()
    order_cols = ["duration", "ticket_id"]
    ranked = with_running_totals(
        durations.distinct(), group_cols, order_cols, closed=is_closed.cast("int")
    )
    is_median_row = (F.col("running_closed") * 2 - F.col("total_closed")).between(0, 2)
    return ranked.groupBy(*group_cols).agg(
        F.count("*").alias("support_tickets"),
        F.count_if(~is_closed).alias("open_tickets"),
        rounded_mean("csat_score", 2).alias("csat_score"),
        (mean(F.when(is_median_row, F.col("duration"))) / _MICROSECONDS_PER_HOUR).alias(
            "median_hours_to_close"
        ),
    )


def with_derived_measures(
    unique_metrics: DataFrame, extract: DataFrame, **defaults: int | None
) -> DataFrame:
    """Overwrite the named measures with values from ``extract``, in every month for which it has any row.

    ``defaults`` maps each measure to the value used when an account is missing from the extract in such a month.
    """
    # Safe to broadcast: at most one row per month.
    covered_months = F.broadcast(
        extract.select("metric_month", F.lit(True).alias("is_covered")).distinct()
    )
    derived = extract.select(*ACCOUNT_MONTH_KEY, F.struct(*defaults).alias("derived"))
    measures = {
        name: F.when(F.isnull("is_covered"), F.col(name))
        .when(F.isnull("derived"), F.lit(default))
        .otherwise(F.col("derived")[name])
        .cast(unique_metrics.schema[name].dataType)
        for name, default in defaults.items()
    }
    joined = unique_metrics.join(covered_months, "metric_month", "left").join(
        derived, ACCOUNT_MONTH_KEY, "left"
    )
    return joined.withColumns(measures).select(*unique_metrics.columns)


def reported_usage_audit(
    metrics: DataFrame, events: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Reconcile reported and derived active seats and tickets, per account in each month with events or tickets."""
    account_tickets = tickets.filter(F.col("account_id").isNotNull())
    sources = {
        "active_seats": (events, "event_at", "user_id"),
        "support_tickets": (account_tickets, "opened_at", "ticket_id"),
    }
    key_cols = ["metric_month", "account_id", "measure_name"]
    derived = materialize(
        union_by_name(
            df.groupBy(
                F.trunc(utc_date(timestamp_col), "month").alias("month"), "account_id"
            )
            .agg(F.count_distinct(id_col).alias("derived"))
            .select(
                date_to_month_label("month"), "account_id", F.lit(measure), "derived"
            )
            .toDF(*key_cols, "derived")
            for measure, (df, timestamp_col, id_col) in sources.items()
        )
    )
    # Safe to broadcast: at most two rows per month.
    audit_scope = F.broadcast(derived.select("metric_month", "measure_name").distinct())
    reported = metrics.unpivot(
        ACCOUNT_MONTH_KEY, list(sources), "measure_name", "reported"
    ).join(audit_scope, audit_scope.columns)
    grouped = union_by_name(
        [reported.withColumn("has_row", F.lit(True)), derived]
    ).groupBy(*key_cols)
    compared = grouped.agg(
        F.max("reported").alias("reported_value"),
        F.coalesce(F.max("derived"), F.lit(0)).alias("derived_value"),
        F.max("has_row").alias("has_row"),
    )
    difference = F.col("reported_value") - F.col("derived_value")
    status = (
        F.when(F.isnull("has_row"), "no_metrics_row")
        .when(F.isnull("reported_value"), "not_reported")
        .when(difference > 0, "over_reported")
        .when(difference < 0, "under_reported")
        .otherwise("agrees")
    )
    return compared.withColumns({"difference": difference, "status": status}).drop(
        "has_row"
    )
