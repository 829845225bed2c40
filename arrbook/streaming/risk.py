"""Streaming jobs that compute risk scores and intervention alerts from metrics and their change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from arrbook.functions import signals
from arrbook.operators import facts
from arrbook.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from arrbook.streaming.job import StreamJob
from arrbook.warehouse.incremental import metrics_target

_ALERTS_SCHEMA = """
    metric_month string, account_id string, account_name string, region string, segment string,
    arr_usd decimal(18,2), renewal_window string, reasons string
"""


class LiveRiskScores(StreamJob):
    """Maintains a risk score for each account that is active in its own latest month, seeded from ``metrics``.

    Full history is retained, because deleting an account's latest month makes the previous one current again.
    """

    source_table = "raw_metric_changes"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        accounts: DataFrame,
        metrics: DataFrame,
    ) -> None:
        super().__init__(spark, location)
        self._accounts = accounts
        self._metrics = metrics_target(self.path("metrics"), metrics)
        initial_scores = self._score(self._metrics.rows())
        self._scores = KeyedTable.starting_from(
            self.path("scores"), initial_scores, ["account_id"], ["account_id"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"scores": stream_df.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self._scores.read()

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self._metrics.apply(version, changes)
        changed_accounts = self._metrics.changed_accounts(version)
        new_scores = self._score(self._metrics.rows_of(version, changed_accounts))
        score_updates = changed_accounts.join(new_scores, "account_id", "left")
        self._scores.commit(
            version,
            score_updates.withColumn(TOMBSTONE_COLUMN, F.col("metric_month").isNull()),
        )

    def _score(self, metric_history: DataFrame) -> DataFrame:
        return (
            facts.build_account_months(self._accounts, metric_history)
            .withColumn(
                "is_last",
                F.lead("month_no").over(facts.account_month_window()).isNull(),
            )
            .filter(F.col("is_last") & signals.is_active())
            .withColumn("risk_score", signals.risk_score())
            .select(
                "account_id",
                "metric_month",
                "arr_usd",
                "renewal_due_in_days",
                "risk_score",
            )
        )


class InterventionAlerts(StreamJob):
    """Emits one alert, with its reasons, per active account-month that has a warning signal close to renewal."""

    source_table = "raw_monthly_metrics"

    def __init__(self, spark: SparkSession, location: str, accounts: DataFrame) -> None:
        super().__init__(spark, location)
        self._accounts = accounts

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        reasons = [
            F.when(condition, name)
            for name, condition in signals.warning_signals().items()
        ]
        flagged = (
            stream_df.filter(signals.is_active() & signals.renews_soon())
            .withColumn("utilization_pct", signals.utilization())
            .withColumns(
                {
                    "renewal_window": signals.renewal_window(),
                    "reasons": F.concat_ws(",", *reasons),
                }
            )
            .filter(F.col("reasons") != "")
            .select(*facts.ACCOUNT_MONTH_KEY, "arr_usd", "renewal_window", "reasons")
        )
        accounts = self._accounts.select(
            "account_id", "account_name", "region", "segment"
        )
        alerts = flagged.dropDuplicates(facts.ACCOUNT_MONTH_KEY).join(
            accounts, "account_id"
        )
        return {
            "alerts": alerts.writeStream.format("parquet").option(
                "path", self.path("alerts")
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ALERTS_SCHEMA).parquet(self.path("alerts"))
