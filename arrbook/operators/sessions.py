"""Sessionization: group each seat's events into sessions with no inactivity gap longer than 30 minutes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrbook.functions.frames import union_by_name

SEAT_KEY = ["account_id", "user_id"]
SESSION_GAP_SECONDS = 30 * 60


def build_session_fragments(events: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated events into one session fragment per seat and 30-minute bucket.

    A gap within a bucket is too short to end a session, so no session boundaries are lost. Each seat's row
    count is bounded by the number of buckets, regardless of event volume.
    """
    time_bucket = F.floor(F.unix_seconds("event_at") / SESSION_GAP_SECONDS).alias(
        "half_hour"
    )
    fragments = events.groupBy(*SEAT_KEY, time_bucket).agg(
        F.min("event_at").alias("session_start"),
        F.max("event_at").alias("session_end"),
        F.count("*").alias("event_count"),
    )
    return fragments.drop("half_hour")


def compute_session_changes(sessions: DataFrame, new_fragments: DataFrame) -> DataFrame:
    """Merge ``new_fragments`` with their seats' existing ``sessions`` and return the changed rows.

    The result contains new and updated sessions, plus existing sessions that were merged into one with an
    earlier start, which have ``is_absorbed`` set to true.
    """
    existing = sessions.withColumn("old_start", F.col("session_start"))
    seat_window = Window.partitionBy(*SEAT_KEY).orderBy("session_start")
    previous_end = F.max("session_end").over(
        seat_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        F.unix_micros("session_start") - F.unix_micros(previous_end)
        > SESSION_GAP_SECONDS * 1_000_000
    )
    session_window = Window.partitionBy(*SEAT_KEY, "session_no")
    old_start = F.col("old_start")
    start = F.col("session_start")
    fragments = (
        union_by_name([existing, new_fragments])
        .withColumn("after_pause", exceeds_gap)
        .withColumn("session_no", F.count_if("after_pause").over(seat_window))
        .select(
            *SEAT_KEY,
            start,
            F.max("session_end").over(session_window).alias("session_end"),
            F.sum("event_count").over(session_window).alias("event_count"),
            (old_start > F.min(start).over(session_window)).alias("is_absorbed"),
            (F.row_number().over(session_window.orderBy(start)) == 1).alias("leads"),
            F.bool_or(old_start.isNull()).over(session_window).alias("has_new_events"),
        )
    )
    changed = fragments.filter(
        F.col("has_new_events") & (F.col("leads") | F.col("is_absorbed"))
    )
    return changed.drop("leads", "has_new_events")
