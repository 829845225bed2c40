"""Named queries. Each takes a SparkSession and a source directory and returns a DataFrame.

Queries that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Stored tables keep exact decimals, while returned DataFrames use doubles.
"""

from arrbook.plans import (
    accounts,
    billing,
    channels,
    cohorts,
    engagement,
    loads,
    predictions,
    quality,
    renewals,
    reports,
    revenue,
    risk,
    scorecards,
    streams,
)
from arrbook.plans.catalog import QUERIES

__all__ = [
    "QUERIES",
    "accounts",
    "billing",
    "channels",
    "cohorts",
    "engagement",
    "loads",
    "predictions",
    "quality",
    "renewals",
    "reports",
    "revenue",
    "risk",
    "scorecards",
    "streams",
]
