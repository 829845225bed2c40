"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from arrbook.sources import files

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arrbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, grouped by application ID for easy cleanup."""
    app_dir = f"arrbook-{spark.sparkContext.applicationId}"
    return files.join(get_scratch_root(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    The directory is created here and deleted when the application exits.
    """
    spark = rows.sparkSession
    location = new_scratch_path(spark, "step")
    rows.write.mode("errorifexists").parquet(location)
    fs, path = files.resolve(spark, location)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(location)


class BucketedScratchTable:
    """Like :func:`materialize`, but bucketed so that joins, aggregations and windows on ``key`` avoid a shuffle."""

    def __init__(self, spark: SparkSession, key: str, num_buckets: int) -> None:
        self._spark = spark
        self._key = key
        self._buckets = num_buckets
        fs, path = files.resolve(spark, new_scratch_path(spark, "step"))
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        self._location = fs.makeQualified(path).toString()

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return all rows written so far. The schema must be the same on every call.

        Each task writes one file per bucket it has rows for, so partition ``rows`` to match the bucketing.
        Bucketing metadata lives only in the catalog, so the directory is an external table during this call.
        """
        table_name = f"arrbook_step_{uuid.uuid4().hex}"
        escaped_location = re.sub(r"(['\\])", r"\\\1", self._location)
        self._spark.sql(
            f"CREATE TABLE {table_name} ({rows.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{self._key}`) INTO {self._buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        try:
            rows.write.insertInto(table_name)
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def materialize_in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` by ``key`` in a :class:`BucketedScratchTable` with one bucket per shuffle partition."""
    spark = rows.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return BucketedScratchTable(spark, key, num_buckets).append(
        rows.repartition(num_buckets, key)
    )
