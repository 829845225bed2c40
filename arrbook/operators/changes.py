"""Change data capture (CDC): select the latest changes, compute upserts and build version history.

Changes are ordered by ``changed_at``, with ties broken by the greater ``change_id``. Arrival order is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.numbers import or_zero
from arrbook.operators.facts import ACCOUNT_MONTH_KEY
from arrbook.operators.slices import (
    SLICE_COLUMN,
    assign_range_slices,
    filter_boundary_groups,
)

CRM_FIELDS = ("account_name", "region", "segment", "owner_id")


def latest_value(value: Column | str) -> Column:
    """Return an aggregate that selects ``value`` from a group's latest change, even if it is null."""
    return F.max_by(value, F.struct("changed_at", "change_id"))


def get_latest_changes(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, with ``change_id`` renamed to ``last_change_id``."""
    value_cols = [
        name for name in changes.columns if name not in (*key_cols, "received_at")
    ]
    return (
        changes.groupBy(*key_cols)
        .agg(latest_value(F.struct(*value_cols)).alias("winner"))
        .select(*key_cols, "winner.*")
        .withColumnRenamed("change_id", "last_change_id")
    )


def compute_upserts(
    target: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows to insert into or update in ``target`` to apply ``changes``.

    ``target`` stores each row's ``changed_at`` and ``last_change_id`` (null for rows from the initial load),
    so stale or duplicate changes are ignored. Columns missing from the feed keep their existing values.
    """
    latest_changes = get_latest_changes(changes, key_cols)
    target_only_cols = [
        name for name in target.columns if name not in latest_changes.columns
    ]
    version = F.struct("changed_at", "last_change_id")
    return (
        latest_changes.join(
            target.select(*key_cols, *target_only_cols, version.alias("applied")),
            list(key_cols),
            "left",
        )
        .filter(F.col("applied.last_change_id").isNull() | (version > F.col("applied")))
        .select(*target.columns)
    )


def apply_metric_changes(
    unique_metrics: DataFrame, metric_changes: DataFrame
) -> DataFrame:
    """Apply a full feed of inserts, updates and deletes to deduplicated metrics in one batch."""
    latest_changes = get_latest_changes(metric_changes, ACCOUNT_MONTH_KEY)
    upserts = latest_changes.filter(~F.col("is_deleted")).select(
        *unique_metrics.columns
    )
    return unique_metrics.join(
        latest_changes, ACCOUNT_MONTH_KEY, "left_anti"
    ).unionByName(upserts)


def apply_account_changes(accounts: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Apply a full CRM feed to the accounts in one batch. Accounts found only in the feed have null signup columns."""
    latest_changes = get_latest_changes(account_changes, ["account_id"]).select(
        "account_id", F.struct(*CRM_FIELDS).alias("crm")
    )
    crm_cols = [name for name in CRM_FIELDS if name in accounts.columns]
    updates = {
        name: F.when(F.isnull("crm"), F.col(name)).otherwise(F.col("crm")[name])
        for name in crm_cols
    }
    return (
        accounts.join(latest_changes, "account_id", "full")
        .withColumns(updates)
        .select(*accounts.columns)
    )


def account_history(account_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from the CRM feed. No-op updates do not create a version.

    An account's edits are compared within range slices, since the feed can be heavily skewed towards one account.
    """
    crm = latest_value(F.struct(*CRM_FIELDS)).alias("crm")
    edits = account_changes.groupBy("account_id", "changed_at").agg(crm)
    sliced = assign_range_slices(edits, ["account_id"], ["changed_at"])
    # Safe to broadcast: at most two rows per slice, for its first and last account.
    boundaries = F.broadcast(
        _slice_boundaries(
            _candidate_version_starts(filter_boundary_groups(sliced, ["account_id"]))
        )
    )
    slice_window = Window.partitionBy("account_id", SLICE_COLUMN).orderBy("changed_at")
    return (
        _candidate_version_starts(sliced)
        .join(boundaries, ["account_id", SLICE_COLUMN], "left")
        .filter(~(F.col("starts_slice") & F.col("continues").eqNullSafe(True)))
        .select(
            "account_id",
            (or_zero("earlier_versions") + F.row_number().over(slice_window))
            .cast("int")
            .alias("version_no"),
            "crm.*",
            F.col("changed_at").alias("valid_from"),
            F.coalesce(F.lead("changed_at").over(slice_window), "next_opening").alias(
                "valid_to"
            ),
        )
    )


def _candidate_version_starts(sliced: DataFrame) -> DataFrame:
    """Keep edits that differ from the previous one, and each account's first edit in a slice, which may also differ."""
    previous_crm = F.lag("crm").over(
        Window.partitionBy("account_id", SLICE_COLUMN).orderBy("changed_at")
    )
    return sliced.withColumns(
        {
            "starts_slice": previous_crm.isNull(),
            "differs": ~F.col("crm").eqNullSafe(previous_crm),
        }
    ).filter("differs")


def _slice_boundaries(candidates: DataFrame) -> DataFrame:
    """Return, per account and slice, a continuation flag, the prior version count and the next version's start."""
    slice_stats = candidates.groupBy("account_id", SLICE_COLUMN).agg(
        F.count("*").alias("openings"),
        F.min_by("crm", "changed_at").alias("first_crm"),
        F.max_by("crm", "changed_at").alias("last_crm"),
        F.min("changed_at").alias("first_at"),
        F.min(F.when(~F.col("starts_slice"), F.col("changed_at"))).alias("second_at"),
    )
    account_window = Window.partitionBy("account_id").orderBy(SLICE_COLUMN)
    is_continuation = F.col("continues")
    version_count = F.col("openings") - is_continuation.cast("int")
    first_valid_from = F.when(is_continuation, F.col("second_at")).otherwise(
        F.col("first_at")
    )
    matches_previous_slice = F.col("first_crm").eqNullSafe(
        F.lag("last_crm").over(account_window)
    )
    return slice_stats.withColumn("continues", matches_previous_slice).select(
        "account_id",
        SLICE_COLUMN,
        is_continuation,
        F.sum(version_count)
        .over(account_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_versions"),
        F.min(first_valid_from)
        .over(account_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_opening"),
    )
