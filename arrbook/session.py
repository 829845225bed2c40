"""SparkSession builder with the recommended configuration for the jobs."""

from pyspark.sql import SparkSession

# These settings do not affect results. Set resource sizes, the master and spark.checkpoint.dir via spark-submit.
SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The marts share most of their generated code, so compile it once and reuse it from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "arrbook") -> SparkSession.Builder:
    """Return a builder configured with ``SPARK_SETTINGS``. Add any overrides, then call ``getOrCreate``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_SETTINGS)
