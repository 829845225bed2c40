"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs and return their results in order, or raise the first exception once all have finished.

    Each job inherits the caller's job group and scheduler pool, so it can be cancelled with the caller.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job`` for each name using :func:`run_concurrently` and return the results keyed by name."""
    jobs = {name: partial(job, name) for name in names}
    return dict(zip(jobs, run_concurrently(spark, *jobs.values())))
