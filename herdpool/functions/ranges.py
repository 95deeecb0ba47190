"""Range checks for measurements. Contributors use zeros, negatives and -999 as placeholders for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from herdpool.template import UPPER_LIMITS


def in_range(value: Column, upper: Column | float) -> Column:
    """Check whether ``0 < value <= upper``. Returns null for a null value."""
    return (value > 0) & (value <= upper)


def is_plausible(column_name: str) -> Column:
    """Check whether a measurement column is within its plausible range. Returns null for a null value."""
    return in_range(col(column_name), UPPER_LIMITS[column_name])


def null_if_implausible(column_name: str) -> Column:
    """Replace out-of-range values of a measurement column with null."""
    return when(is_plausible(column_name), col(column_name))
