"""Streaming job that alerts on high support ticket volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from arrbook.functions.frames import union_by_name
from arrbook.functions.months import date_to_month_label, utc_date
from arrbook.operators.facts import ACCOUNT_MONTH_KEY
from arrbook.policy import HIGH_TICKET_COUNT
from arrbook.sources.keyed_table import KeyedTable
from arrbook.streaming.job import StreamJob

_TICKET_COUNTS_SCHEMA = """
    account_id string, metric_month string, support_tickets bigint,
    earliest array<struct<opened_at: timestamp, ticket_id: bigint>>
"""
_ALERTS_SCHEMA = """
    account_id string, metric_month string, support_tickets bigint, eighth_ticket_id bigint,
    reached_at timestamp
"""


class TicketVolumeAlerts(StreamJob):
    """Tracks the account-months with at least eight tickets, and the ticket that reached that threshold.

    Each account-month stores a count and only its eight earliest tickets. That is enough for a late-arriving
    ticket to move the alert earlier, however many tickets the account opens.
    """

    source_table = "raw_support_tickets"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._tallies = KeyedTable(
            spark,
            self.path("tallies"),
            _TICKET_COUNTS_SCHEMA,
            ACCOUNT_MONTH_KEY,
            "metric_month",
            bucket_by=["account_id"],
        )
        self._alerts = KeyedTable(
            spark,
            self.path("alerts"),
            _ALERTS_SCHEMA,
            ACCOUNT_MONTH_KEY,
            bucket_by=["account_id"],
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        account_tickets = stream_df.filter(F.col("account_id").isNotNull()).select(
            "ticket_id", "account_id", "opened_at"
        )
        month = date_to_month_label(utc_date("opened_at"))
        tickets = account_tickets.dropDuplicates(["ticket_id"]).withColumn(
            "metric_month", month
        )
        return {"alerts": tickets.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tickets = self.staged(batch_df)
        (earliest_month,) = tickets.agg(F.min("metric_month")).first()
        affected_keys = tickets.select(*ACCOUNT_MONTH_KEY).distinct()
        previous_counts = self._tallies.lookup(
            batch_id - 1, affected_keys, F.col("metric_month") >= earliest_month
        )
        self._tallies.commit(batch_id, _update_ticket_counts(previous_counts, tickets))
        threshold_ticket = F.get("earliest", HIGH_TICKET_COUNT - 1)
        alerts = (
            self._tallies.changes(batch_id)
            .filter(F.col("support_tickets") >= HIGH_TICKET_COUNT)
            .withColumns(
                {
                    "eighth_ticket_id": threshold_ticket["ticket_id"],
                    "reached_at": threshold_ticket["opened_at"],
                }
            )
        )
        self._alerts.commit(batch_id, alerts)


def _update_ticket_counts(previous_counts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Merge new tickets into each account-month's count and list of earliest tickets.

    Spark applies the row number limit in each task before the shuffle, so a skewed account-month
    shuffles at most eight tickets per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*ACCOUNT_MONTH_KEY).orderBy("opened_at", "ticket_id")
    )
    earliest_tickets = (
        tickets.withColumn("place", row_number)
        .filter(F.col("place") <= HIGH_TICKET_COUNT)
        .select(
            *ACCOUNT_MONTH_KEY,
            F.array(F.struct("opened_at", "ticket_id")).alias("earliest")
        )
    )
    new_counts = tickets.groupBy(*ACCOUNT_MONTH_KEY).agg(
        F.count("*").alias("support_tickets")
    )
    combined = union_by_name([previous_counts, new_counts, earliest_tickets])
    return combined.groupBy(*ACCOUNT_MONTH_KEY).agg(
        F.sum("support_tickets").alias("support_tickets"),
        F.slice(
            F.sort_array(F.flatten(F.collect_list("earliest"))), 1, HIGH_TICKET_COUNT
        ).alias("earliest"),
    )
