"""Base class for streaming jobs: checkpointing, state store configuration and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arrbook.sources import files

STATE_PARTITIONS_SETTING = "spark.arrbook.stream.statePartitions"
DEFAULT_STATE_PARTITIONS = 32

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_start_lock = Lock()

# No job sets a watermark, because late rows must not be dropped and duplicates can arrive arbitrarily far apart.
# Deduplication state is therefore unbounded and kept on disk in RocksDB, where it can exceed executor memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables under ``location`` from one source table.

    Each micro-batch writes the table version derived from its batch ID, so a batch replayed after a
    restart overwrites its first attempt. To resume, recreate the job with the same location.
    """

    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for ``stream_df``, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def path(self, *parts: str) -> str:
        """Return a path under the job's directory."""
        return files.join(self.location, *parts)

    def staged(self, batch_df: DataFrame) -> DataFrame:
        """Stage a micro-batch as Parquet, overwriting the previous one, and read it back for reuse.

        Reusing the batch directly would rerun its stateful operator each time, and self-joins miss Spark's cache.
        """
        batch_df.write.mode("overwrite").parquet(self.path("batch"))
        return self.spark.read.schema(batch_df.schema).parquet(self.path("batch"))

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="5 minutes"``.

        The number of state partitions cannot change after the first start, so size it for years of state
        growth: set ``spark.arrbook.stream.statePartitions``, which falls back to ``spark.sql.shuffle.partitions``.
        """
        conf = stream_df.sparkSession.conf
        partitions = conf.get(STATE_PARTITIONS_SETTING, None) or conf.get(
            _SHUFFLE_PARTITIONS, None
        )
        settings = {
            name: conf.get(name, None) or default
            for name, default in _STATE_SETTINGS.items()
        }
        with _override_settings(
            stream_df.sparkSession,
            {**settings, _SHUFFLE_PARTITIONS: partitions or DEFAULT_STATE_PARTITIONS},
        ):
            return [
                writer.option("checkpointLocation", self.path("checkpoints", name))
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings under a lock. A query copies the session's settings when it starts."""
    with _start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
