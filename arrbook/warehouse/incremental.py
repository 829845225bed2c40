"""Incremental loads: apply a change feed to stored tables, one delivery (batch of changes) at a time.

Delivery ``n`` always turns version ``n - 1`` of a table into version ``n``, and progress is checkpointed last.
Retries are idempotent: an interrupted run replays that delivery and produces the same rows.
"""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrbook.operators import facts
from arrbook.operators.changes import compute_upserts
from arrbook.operators.facts import ACCOUNT_MONTH_KEY
from arrbook.sources import files
from arrbook.sources.keyed_table import KeyedTable

BACKLOG_DELIVERIES = 2

_PROGRESS_TABLE = "progress"
_PROGRESS_SCHEMA = "delivery int, applied_through timestamp, rows_at_instant bigint, rows_before bigint"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class FeedTarget(Protocol):
    """A sink for a change feed. Its progress is checkpointed under ``location``."""

    location: str

    def apply(self, delivery: int, changes: DataFrame) -> None:
        """Apply the changes of a delivery (numbered from 1). The most recent delivery may be replayed."""


class MergeTarget:
    """A stored table that changes are upserted into. It is initialized from ``initial_df`` on first use.

    Each row records the change that last wrote it. Deleted rows are kept as tombstones so that a late-arriving
    older change cannot restore them.
    """

    def __init__(
        self,
        location: str,
        initial_df: DataFrame,
        key: Sequence[str],
        bucket_by: Sequence[str],
    ) -> None:
        seed_df = initial_df.withColumns(
            {
                "last_change_id": F.lit(None).cast("bigint"),
                "changed_at": F.lit(None).cast("timestamp"),
            }
        )
        self.location = location
        self.table = KeyedTable.starting_from(location, seed_df, key, bucket_by)

    def apply(self, delivery: int, changes: DataFrame) -> None:
        """Upsert the changes of a delivery (numbered from 1)."""
        # Any change supersedes an initial row, so that row is only needed if it has columns the feed lacks.
        replaces_whole_rows = set(self.table.schema.names) <= {
            *changes.columns,
            "last_change_id",
        }
        lookup_filter = (
            F.col("last_change_id").isNotNull() if replaces_whole_rows else None
        )
        existing_df = self.table.lookup(
            delivery - 1, changes.select(*self.table.key).distinct(), lookup_filter
        )
        self.table.commit(
            delivery, compute_upserts(existing_df, changes, self.table.key)
        )

    def rows(self) -> DataFrame:
        """Return the non-deleted rows as of the latest delivery, with their ``last_change_id``."""
        return _drop_tombstones(self.table.read())

    def rows_of(self, delivery: int, account_ids: DataFrame) -> DataFrame:
        """Return the non-deleted rows of the given accounts as of a delivery."""
        return _drop_tombstones(self.table.lookup(delivery, account_ids))

    def changed_accounts(self, delivery: int) -> DataFrame:
        """Return the distinct IDs of the accounts modified by a delivery."""
        return self.table.changes(delivery).select("account_id").distinct()


def metrics_target(
    location: str, metrics: DataFrame, bucket_by: Sequence[str] = ("account_id",)
) -> MergeTarget:
    """Create the merge target for the metric change feed, initialized from the monthly metrics."""
    initial_df = facts.distinct_metrics(metrics).withColumn("is_deleted", F.lit(False))
    return MergeTarget(location, initial_df, ACCOUNT_MONTH_KEY, bucket_by)


def accounts_target(location: str, accounts: DataFrame) -> MergeTarget:
    """Create the merge target for the CRM change feed, initialized from the accounts with a null ``owner_id``."""
    initial_df = accounts.withColumn("owner_id", F.lit(None).cast("bigint"))
    return MergeTarget(location, initial_df, ["account_id"], bucket_by=["account_id"])


class FeedProgress(NamedTuple):
    """The last completed delivery, its ``received_at`` watermark, and the feed's row counts at and before it."""

    delivery: int = 0
    applied_through: datetime | None = None
    rows_at_instant: int | None = None
    rows_before: int | None = None


def apply_feed(
    target: FeedTarget, feed: DataFrame, deliveries: int | None = None
) -> None:
    """Split the changes received since the last run into similarly sized deliveries and apply them in order.

    By default, the first run splits its backlog into two deliveries and later runs use one. Late-arriving changes
    whose ``received_at`` is behind the watermark are applied too. Nothing is written if there are no new changes.
    """
    spark = feed.sparkSession
    received_at = F.col("received_at")
    checkpoint = read_feed_progress(spark, target.location)
    pending = _pending_changes(feed, checkpoint)
    deliveries = deliveries or (1 if checkpoint.delivery else BACKLOG_DELIVERIES)
    for delivery, cutoff in enumerate(
        _delivery_cutoffs(pending, deliveries), start=checkpoint.delivery + 1
    ):
        target.apply(delivery, pending.filter(received_at <= cutoff))
        progress = FeedProgress(
            delivery, cutoff, *_count_rows_at_and_before(feed, cutoff)
        )
        record = json.dumps(
            progress._asdict(), default=lambda ts: ts.isoformat(timespec="microseconds")
        )
        files.write_text(
            spark,
            files.join(target.location, _PROGRESS_TABLE, f"{delivery:08}.json"),
            record + "\n",
        )
        pending = feed.filter(received_at > cutoff)


def read_feed_progress(spark: SparkSession, location: str) -> FeedProgress:
    """Read a target's latest progress checkpoint, ignoring partially written records."""
    progress_dir = files.join(location, _PROGRESS_TABLE)
    if not files.exists(spark, progress_dir):
        return FeedProgress()
    records = spark.read.schema(_PROGRESS_SCHEMA).json(progress_dir)
    valid_df = records.dropna(subset="applied_through").withColumn(
        "applied_through", F.unix_micros("applied_through")
    )
    latest = valid_df.orderBy(F.desc("delivery")).first()
    return (
        FeedProgress()
        if latest is None
        else FeedProgress(latest[0], _from_epoch_micros(latest[1]), *latest[2:])
    )


def _pending_changes(feed: DataFrame, checkpoint: FeedProgress) -> DataFrame:
    """Return changes after the watermark, plus earlier ones if their count has changed. Replaying is idempotent."""
    if checkpoint.applied_through is None:
        return feed
    count_at, count_before = _count_rows_at_and_before(feed, checkpoint.applied_through)
    if count_before != checkpoint.rows_before:
        return feed
    received_at = F.col("received_at")
    is_boundary_unchanged = count_at == checkpoint.rows_at_instant
    return feed.filter(
        received_at > checkpoint.applied_through
        if is_boundary_unchanged
        else received_at >= checkpoint.applied_through
    )


def _count_rows_at_and_before(feed: DataFrame, cutoff: datetime) -> tuple[int, int]:
    received_at = F.col("received_at")
    return feed.agg(
        F.count_if(received_at == cutoff), F.count_if(received_at < cutoff)
    ).first()


def _delivery_cutoffs(pending: DataFrame, deliveries: int) -> list[datetime]:
    """Return the inclusive ``received_at`` upper bound of each delivery. Only the final one needs to be exact."""
    received_micros = F.unix_micros("received_at")
    fractions = [index / deliveries for index in range(deliveries)]
    quantiles, max_micros = pending.agg(
        F.percentile_approx(received_micros, fractions), F.max(received_micros)
    ).first()
    return (
        []
        if max_micros is None
        else [
            _from_epoch_micros(cutoff)
            for cutoff in sorted({*quantiles[1:], max_micros})
        ]
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    active_df = df.filter(~F.col("is_deleted")) if "is_deleted" in df.columns else df
    return active_df.drop("is_deleted", "changed_at")


def _from_epoch_micros(microseconds: int) -> datetime:
    return _EPOCH + timedelta(microseconds=microseconds)
