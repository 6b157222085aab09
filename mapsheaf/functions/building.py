"""Helpers for putting larger column expressions together."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, col, lit, transform


def accepts_name(build: Callable[..., Column]) -> Callable[..., Column]:
    """Let the first argument be a column's name, and name the result after it, as Spark's functions do.

    The expression for a name is kept, because building one takes hundreds of calls into the JVM.
    """

    @lru_cache(maxsize=64)
    def for_name(
        session: SparkSession, name: str, *arguments: Hashable, **keywords: Hashable
    ) -> Column:
        return build(col(name), *arguments, **keywords).alias(
            f"{build.__name__}({name})"
        )

    @wraps(build)
    def function(
        column: Column | str, *arguments: Hashable, **keywords: Hashable
    ) -> Column:
        if isinstance(column, str):
            return for_name(SparkSession.active(), column, *arguments, **keywords)
        return build(column, *arguments, **keywords)

    return function


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once; Spark shares no subexpressions inside lambdas."""
    return transform(array(value), body)[0]


def total(values: Column) -> Column:
    """The sum of an array of reals, to which nulls add nothing."""
    return aggregate(
        values, lit(0.0), lambda so_far, value: so_far + coalesce(value, lit(0.0))
    )


def is_finite(value: Column) -> Column:
    """Neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf
