"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, sequence, transform


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(n: Column) -> Column:
    """Return the array 0, 1, ..., n - 1. ``n`` must be positive."""
    return sequence(lit(0), (n - 1).cast("int"))
