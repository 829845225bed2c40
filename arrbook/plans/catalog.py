"""The list of named queries, from which the command line picks."""

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame

from arrbook.functions.numbers import cast_decimals_to_double

Arguments = ParamSpec("Arguments")

QUERIES: dict[str, Callable[..., DataFrame]] = {}


def query(plan: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """List a plan under its own name, and have it return its finished decimals as doubles."""

    @wraps(plan)
    def run(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        return cast_decimals_to_double(plan(*args, **kwargs))

    QUERIES[plan.__name__] = run
    return run
