"""Streaming jobs that compute daily usage and user sessions from product events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from arrbook.functions.frames import join_null_safe
from arrbook.functions.months import utc_date
from arrbook.operators import sessions
from arrbook.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from arrbook.streaming.job import StreamJob

LATE_AFTER_HOURS = 24

_VISIT_KEY = ["usage_date", "account_id", "product_area"]
_VISITS_SCHEMA = "usage_date date, account_id string, product_area string, event_count bigint, late_events bigint"
_DAILY_USAGE_KEY = ["usage_date", "region", "product_area"]
_DAILY_USAGE_SCHEMA = """
    usage_date date, region string, product_area string, event_count bigint, active_accounts bigint,
    late_events bigint
"""
_SESSION_KEY = [*sessions.SEAT_KEY, "session_start"]
_SESSIONS_SCHEMA = """
    account_id string, user_id bigint, session_start timestamp, session_end timestamp, event_count bigint,
    last_day date
"""


class DailyUsage(StreamJob):
    """Counts events, active accounts and late events per UTC day, region and product area.

    A visit is one account's use of one product area on one day. Events are pre-aggregated per visit before the
    join to accounts, and an account adds to a day's distinct count only in the batch where the visit first appears.
    """

    source_table = "raw_usage_events"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        accounts: DataFrame,
        features: DataFrame,
    ) -> None:
        super().__init__(spark, location)
        self._accounts = accounts
        self._features = features
        self._visits = KeyedTable(
            spark,
            self.path("visits"),
            _VISITS_SCHEMA,
            _VISIT_KEY,
            "usage_date",
            bucket_by=["account_id"],
        )
        self._days = KeyedTable(
            spark, self.path("days"), _DAILY_USAGE_SCHEMA, _DAILY_USAGE_KEY
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("event_at")
        events = stream_df.select(
            "event_id",
            "account_id",
            "feature_code",
            utc_date("event_at").alias("usage_date"),
            (delay_micros > LATE_AFTER_HOURS * 3_600_000_000).alias("is_late"),
        )
        return {
            "days": events.dropDuplicates(["event_id"]).writeStream.foreachBatch(
                self._apply
            )
        }

    def result(self) -> DataFrame:
        return self._days.read()

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        # The feature catalogue is safe to broadcast because it does not grow with data volume.
        events_by_visit = events.join(
            F.broadcast(self._features), "feature_code", "left"
        ).groupBy(*_VISIT_KEY)
        counts = events_by_visit.agg(
            F.count("*").alias("event_count"),
            F.count_if("is_late").alias("late_events"),
        )
        self._visits.commit(batch_id, counts)
        visits = self._visits.changes(batch_id)
        (earliest_day,) = visits.agg(F.min("usage_date")).first()
        is_recent = F.col("usage_date") >= earliest_day
        previous_visits = self._visits.lookup(
            batch_id - 1, visits.select("usage_date", "account_id"), is_recent
        )
        existing_keys = previous_visits.select(
            *_VISIT_KEY, F.lit(True).alias("is_known")
        )
        increments = (
            join_null_safe(visits, existing_keys, _VISIT_KEY, "left")
            .join(self._accounts, "account_id")
            .groupBy(*_DAILY_USAGE_KEY)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.count_if(F.col("is_known").isNull()).alias("active_accounts"),
                F.sum("late_events").alias("late_events"),
            )
        )
        self._days.add(batch_id, increments)


class UsageSessions(StreamJob):
    """Sessionizes events per seat, including open sessions. A late event may extend a session or merge two."""

    source_table = "raw_usage_events"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._sessions = KeyedTable(
            spark,
            self.path("sessions"),
            _SESSIONS_SCHEMA,
            _SESSION_KEY,
            "last_day",
            bucket_by=sessions.SEAT_KEY,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        events = stream_df.filter(F.col("user_id").isNotNull()).select(
            "event_id", *sessions.SEAT_KEY, "event_at"
        )
        return {
            "sessions": events.dropDuplicates(["event_id"]).writeStream.foreachBatch(
                self._apply
            )
        }

    def result(self) -> DataFrame:
        return self._sessions.read().drop("last_day")

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        fragments = self.staged(sessions.build_session_fragments(events))
        # Look back one day, because a session that ended just before midnight can still be extended.
        (lookback_date,) = fragments.agg(
            F.date_sub(utc_date(F.min("session_start")), 1)
        ).first()
        is_recent = F.col("last_day") >= lookback_date
        existing = self._sessions.lookup(
            batch_id - 1, fragments.select(*sessions.SEAT_KEY), is_recent
        )
        changes = sessions.compute_session_changes(
            existing, fragments
        ).withColumnRenamed("is_absorbed", TOMBSTONE_COLUMN)
        self._sessions.commit(
            batch_id, changes.withColumn("last_day", utc_date("session_end"))
        )
