"""Billing totals from a stream of invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from arrbook.functions.months import date_to_month_label
from arrbook.operators.facts import ACCOUNT_MONTH_KEY, billing_measures
from arrbook.sources.keyed_table import KeyedTable
from arrbook.sources.schemas import SCHEMAS
from arrbook.streaming.job import StreamJob

_TOTALS_SCHEMA = """
    account_id string, metric_month string, invoice_count bigint, invoiced_amount_usd decimal(28,2),
    avg_discount_pct double, avg_days_to_pay double
"""


class InvoiceTotals(StreamJob):
    """Aggregate billing per account and month. Invoices without an account or a date go to a quarantine table."""

    source_table = "raw_invoices"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._totals = KeyedTable(
            spark,
            self.path("totals"),
            _TOTALS_SCHEMA,
            ACCOUNT_MONTH_KEY,
            bucket_by=["account_id"],
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_valid = F.col("account_id").isNotNull() & F.col("invoice_date").isNotNull()
        totals = (
            stream_df.filter(is_valid)
            .dropDuplicates(["invoice_id"])
            .groupBy(
                "account_id", date_to_month_label("invoice_date").alias("metric_month")
            )
            .agg(F.count("*").alias("invoice_count"), *billing_measures())
        )
        invalid_df = stream_df.filter(~is_valid).dropDuplicates(["invoice_id"])
        return {
            "totals": totals.writeStream.outputMode("update").foreachBatch(self._apply),
            "quarantine": invalid_df.writeStream.format("parquet").option(
                "path", self.path("quarantine")
            ),
        }

    def result(self) -> DataFrame:
        return self._totals.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined invoices, deduplicated by ``invoice_id``."""
        return self.spark.read.schema(SCHEMAS[self.source_table]).parquet(
            self.path("quarantine")
        )

    def _apply(self, changed_totals: DataFrame, batch_id: int) -> None:
        self._totals.commit(batch_id, changed_totals)
