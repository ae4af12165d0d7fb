"""Helpers for operators that use only Spark SQL functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; in a lambda Spark re-evaluates it per use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
