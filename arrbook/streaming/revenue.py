"""Streaming job that builds the revenue bridge from monthly metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from arrbook.operators.facts import ACCOUNT_MONTH_KEY, distinct_metrics
from arrbook.operators.revenue import BRIDGE_MEASURES, bridge_increments
from arrbook.sources.keyed_table import KeyedTable
from arrbook.streaming.job import StreamJob

_BALANCES_SCHEMA = "account_id string, metric_month string, arr_usd decimal(18,2)"
_BRIDGE_SCHEMA = ", ".join(
    ["metric_month string", *(f"{name} decimal(28,2)" for name in BRIDGE_MEASURES)]
)


class LiveBridge(StreamJob):
    """Maintains the revenue bridge incrementally, correcting it when a month arrives out of order.

    The bridge is additive across accounts. Each micro-batch applies a delta for the accounts it contains,
    so it reads only their buckets and shuffles no other account's history.
    """

    source_table = "raw_monthly_metrics"

    def __init__(self, spark: SparkSession, location: str, accounts: DataFrame) -> None:
        super().__init__(spark, location)
        self._accounts = accounts
        self._balances = KeyedTable(
            spark,
            self.path("balances"),
            _BALANCES_SCHEMA,
            ACCOUNT_MONTH_KEY,
            bucket_by=["account_id"],
        )
        self._bridge = KeyedTable(
            spark, self.path("bridge"), _BRIDGE_SCHEMA, ["metric_month"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "bridge": stream_df.select(
                *ACCOUNT_MONTH_KEY, "arr_usd"
            ).writeStream.foreachBatch(self._apply)
        }

    def result(self) -> DataFrame:
        return self._bridge.read()

    def _apply(self, metrics: DataFrame, batch_id: int) -> None:
        matched_metrics = distinct_metrics(metrics).join(
            self._accounts, "account_id", "left_semi"
        )
        self._balances.commit(batch_id, matched_metrics)
        new_balances = self._balances.changes(batch_id)
        previous_balances = self._balances.lookup(
            batch_id - 1, new_balances.select("account_id").distinct()
        )
        self._bridge.add(batch_id, bridge_increments(previous_balances, new_balances))
