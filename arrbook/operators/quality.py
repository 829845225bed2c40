"""Data quality: source validation rules, mart checks and cross-mart reconciliation.

A comparison that evaluates to null is never treated as a violation.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name
from arrbook.functions.months import month_number, date_to_month_number
from arrbook.functions.numbers import or_zero, total
from arrbook.functions.signals import ARR_MOVEMENT_COLUMNS, is_active, is_paying
from arrbook.operators.lookups import broadcast_if_small
from arrbook.operators.revenue import with_opening_arr
from arrbook.operators.selection import filter_latest_month
from arrbook.sources.schemas import SCHEMAS

VIOLATION_COLUMN = "is_violation"


def check_retention_bounds(retention: DataFrame) -> DataFrame:
    """Flag cohort rows whose retention exceeds 100%."""
    return retention.withColumn(VIOLATION_COLUMN, F.col("retention_pct") > 1)


def check_negative_movements(bridge: DataFrame) -> DataFrame:
    """Flag bridge rows with a negative ARR movement. Negative ending ARR is allowed."""
    return bridge.withColumn(VIOLATION_COLUMN, F.least(*ARR_MOVEMENT_COLUMNS) < 0)


def check_segment_coverage(segments: DataFrame) -> DataFrame:
    """Return the latest month's segment rows, flagging those with no active accounts."""
    return filter_latest_month(segments).withColumn(
        VIOLATION_COLUMN, F.col("active_accounts") == 0
    )


def check_intervention_counts(windows: DataFrame) -> DataFrame:
    """Flag renewal groups where more accounts need intervention than are due for renewal."""
    return windows.withColumn(
        VIOLATION_COLUMN, F.col("intervention_accounts") > F.col("accounts_due")
    )


def compare_versions(
    old: DataFrame, new: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return a single row with added, removed, changed and unchanged row counts. Key matching is null-safe."""
    versions = (
        df.select(*key_columns, F.struct(*old.columns).alias(name))
        for name, df in (("old", old), ("new", new))
    )
    pairs = (
        union_by_name(versions)
        .groupBy(*key_columns)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    return pairs.agg(
        F.count_if(F.isnull("old")).alias("added_rows"),
        F.count_if(F.isnull("new")).alias("removed_rows"),
        F.count_if(F.col("old") != F.col("new")).alias("changed_rows"),
        F.count_if(F.col("old") == F.col("new")).alias("unchanged_rows"),
    )


def filter_violations(check_results: DataFrame) -> DataFrame:
    """Return the rows flagged by a check, with the mart's original columns."""
    return check_results.filter(VIOLATION_COLUMN).drop(VIOLATION_COLUMN)


def summarize_check(check_name: str, check_results: DataFrame) -> DataFrame:
    """Return a single row with a check's row count, violation count and pass/fail status."""
    violation_count = F.count_if(VIOLATION_COLUMN)
    return check_results.agg(
        F.lit(check_name).alias("check_name"),
        F.count("*").alias("rows_checked"),
        violation_count.alias("violations"),
        (violation_count == 0).alias("passed"),
    )


def mart_reconciliation(
    bridge: DataFrame, regions: DataFrame, segments: DataFrame, windows: DataFrame
) -> DataFrame:
    """Reconcile monthly totals across four marts and report any ARR change not explained by movements."""
    new, expansion, contraction, churn = map(or_zero, ARR_MOVEMENT_COLUMNS)
    expected_ending_arr = (
        or_zero("opening_arr_usd") + new + expansion - contraction - churn
    )
    marts = [
        with_opening_arr(bridge).withColumn(
            "unexplained", or_zero("ending_arr_usd") - expected_ending_arr
        ),
        regions.select(
            "metric_month", F.col("arr_usd").alias("region_arr_usd"), "active_accounts"
        ),
        segments.select("metric_month", F.col("arr_usd").alias("segment_arr_usd")),
        windows.select("metric_month", "accounts_due"),
    ]
    measures = (
        "ending_arr_usd",
        "region_arr_usd",
        "segment_arr_usd",
        "active_accounts",
        "accounts_due",
    )
    ending_arr, region_arr, segment_arr, active_count, due_count = map(total, measures)
    monthly = union_by_name(marts).groupBy("metric_month")
    return monthly.agg(
        *(total(name).alias(name) for name in measures),
        (
            (ending_arr == region_arr)
            & (ending_arr == segment_arr)
            & (active_count == due_count)
        ).alias("totals_agree"),
        F.sum("unexplained").alias("unexplained_arr_usd"),
    ).dropna(subset=["unexplained_arr_usd"])


def source_violations(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct source record and failed rule, with the record as JSON and its violation count."""
    accounts = sources["raw_accounts"]
    metrics = sources["raw_monthly_metrics"]
    invoices = sources["raw_invoices"]
    ids_with_metrics = metrics.select(
        "account_id", F.lit(True).alias("has_metrics")
    ).distinct()
    signups = accounts.select(
        "account_id", "signup_date", F.lit(True).alias("is_known")
    )
    # Unknown account IDs are usually few enough to broadcast, which avoids shuffling invoices on a skewed join key.
    invoiced_ids = invoices.select("account_id").distinct()
    unknown_ids = invoiced_ids.join(accounts, "account_id", "left_anti").withColumn(
        "is_stranger", F.lit(True)
    )
    enriched = {
        "raw_accounts": accounts.join(
            ids_with_metrics, "account_id", "left"
        ).withColumn("copies", F.lit(1)),
        "raw_monthly_metrics": _with_duplicate_counts(metrics).join(
            signups, "account_id", "left"
        ),
        "raw_invoices": _with_duplicate_counts(invoices).join(
            broadcast_if_small(unknown_ids), "account_id", "left"
        ),
        "raw_marketing_spend": sources["raw_marketing_spend"].withColumn(
            "copies", F.lit(1)
        ),
    }
    return union_by_name(
        _find_rule_violations(table, enriched[table], rules)
        for table, rules in _source_rules().items()
    )


def source_quality_report(
    sources: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Count rows checked and :func:`source_violations` per table and rule, including rules with no violations."""
    row_counts = union_by_name(
        sources[table]
        .agg(F.count("*").alias("rows_checked"))
        .select(
            F.lit(table).alias("table_name"),
            F.explode(F.lit(list(rules))).alias("rule_name"),
            "*",
        )
        for table, rules in _source_rules().items()
    )
    rule_key = ["table_name", "rule_name"]
    violation_counts = violations.groupBy(*rule_key).agg(
        F.sum("offending_copies").alias("violations")
    )
    return row_counts.join(violation_counts, rule_key, "left").withColumn(
        "violations", or_zero("violations")
    )


def category_spellings(accounts: DataFrame, spend: DataFrame) -> DataFrame:
    """Find regions, segments and channels that differ from the most common spelling only in case or padding.

    The marts compare strings exactly, so each variant forms a separate group until it is corrected.
    """
    bookings = spend.withColumnRenamed("channel", "acquisition_channel")
    account_values = accounts.unpivot(
        [], ["region", "segment", "acquisition_channel"], "category", "spelling"
    )
    spend_values = bookings.unpivot(
        [], ["region", "acquisition_channel"], "category", "spelling"
    )
    counts = (
        union_by_name(
            [account_values.withColumn("is_account", F.lit(True)), spend_values]
        )
        .groupBy("category", "spelling")
        .agg(
            F.count("is_account").alias("accounts"),
            F.count_if(F.isnull("is_account")).alias("bookings"),
        )
    )
    variant_window = Window.partitionBy("category", F.lower(F.trim("spelling")))
    canonical = F.first("spelling").over(
        variant_window.orderBy(-F.col("accounts") - F.col("bookings"), "spelling")
    )
    return counts.withColumn("usual_spelling", canonical).filter(
        F.col("spelling") != F.col("usual_spelling")
    )


def _source_rules() -> dict[str, dict[str, Column]]:
    """Return, per table and rule, an expression counting how many of a distinct row's ``copies`` violate it."""
    copies = F.col("copies")

    def copies_when(condition: Column) -> Column:
        return F.when(condition, copies)

    required_columns = ("region", "segment", "acquisition_channel", "signup_date")
    return {
        "raw_accounts": {
            "missing_attribute": copies_when(
                reduce(operator.or_, map(F.isnull, required_columns))
            ),
            "no_metrics": copies_when(F.isnull("has_metrics")),
        },
        "raw_monthly_metrics": {
            "repeated": copies - 1,
            "unknown_account": copies_when(F.isnull("is_known")),
            "before_signup": copies_when(
                month_number("metric_month") < date_to_month_number("signup_date")
            ),
            "negative_arr": copies_when(F.col("arr_usd") < 0),
            "flag_mismatch": copies_when(is_active() != is_paying()),
            "adoption_range": copies_when(~F.col("feature_adoption_pct").between(0, 1)),
        },
        "raw_invoices": {
            "repeated": copies - 1,
            "unknown_account": copies_when(
                F.isnull("account_id") | F.col("is_stranger")
            ),
            "undated": copies_when(F.isnull("invoice_date")),
        },
        "raw_marketing_spend": {
            "negative_spend": copies_when(F.col("spend_usd") < 0),
            "qualified_over_leads": copies_when(
                F.col("sql_generated") > F.col("leads_generated")
            ),
        },
    }


def _with_duplicate_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _find_rule_violations(
    table: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    rule_results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            count.cast("bigint").alias("offending_copies"),
        )
        for name, count in rules.items()
    ]
    record_json = F.to_json(
        F.struct(*SCHEMAS[table].names), {"ignoreNullFields": "false"}
    )
    return (
        df.filter(F.greatest(*rules.values()) > 0)
        .select(
            F.lit(table).alias("table_name"),
            F.inline(F.array(*rule_results)),
            record_json.alias("record"),
        )
        .filter(F.col("offending_copies") > 0)
    )
