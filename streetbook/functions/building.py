"""Decorator that lets column functions accept column names, like Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Wrap ``build`` to accept column names and cache its result when no argument is a Column.

    Each expression node requires several Py4J calls. Without caching, the larger expressions add
    about a second per job, even though they depend only on the column names.
    """

    def build_expression(*args: Any, **kwargs: Any) -> Column:
        return build(
            *(F.col(arg) if isinstance(arg, str) else arg for arg in args), **kwargs
        )

    @lru_cache(maxsize=128)
    def build_cached(_spark_context: SparkContext, *args: Any, **kwargs: Any) -> Column:
        return build_expression(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> Column:
        if any(isinstance(arg, Column) for arg in (*args, *kwargs.values())):
            return build_expression(*args, **kwargs)
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
