"""Extract UTC date and time fields from timestamps.

Casts and ``convert_timezone`` go through the session's local time, which is ambiguous during the repeated hour at
the end of daylight saving time. These expressions use offsets from the Unix epoch instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros_to_ntz(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a ``TIMESTAMP_NTZ``."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def ntz_to_micros(timestamp_ntz: Column) -> Column:
    """Invert :func:`micros_to_ntz`. Avoids ``timestampdiff``, which would apply the session time zone."""
    return (
        (timestamp_ntz - expr(_EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def utc_clock(instant: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return micros_to_ntz(unix_micros(instant))


def time_bucket(instant: Column | str, bucket_micros: int) -> Column:
    """Return a timestamp's bucket index. The bucket width must be a whole number of seconds."""
    return floor(unix_seconds(instant) / (bucket_micros // MICROS_PER_SECOND))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, MICROS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(instant, MICROS_PER_HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Truncate a duration in microseconds to whole seconds."""
    return call_function("div", micros, lit(MICROS_PER_SECOND))
