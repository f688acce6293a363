"""Date and timestamp expressions.

All timestamps are stored as ``timestamp_ntz`` in UTC. These expressions avoid Spark's implicit
casts to timezone-aware timestamps, so results do not depend on the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    hour,
    lit,
    make_dt_interval,
    timestamp_seconds,
    to_date,
    try_make_timestamp_ntz,
    try_subtract,
    unix_micros,
    when,
)

from tillwater.schemas import DATE_PARTITION_COLUMNS, TIME

# Spark's cast alone would also accept date-only strings, time zones and surrounding whitespace.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_EPOCH = datetime(1970, 1, 1)


def event_time() -> Column:
    """Parse the event's ``timestamp`` string, returning null if it is invalid."""
    timestamp_str = col("timestamp")
    return when(timestamp_str.rlike(_TIMESTAMP_PATTERN), timestamp_str.try_cast(TIME))


def calendar_date(year_col: str, month_col: str, day_col: str) -> Column:
    """Build a date from year, month and day columns, returning null if it is invalid."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year_col, month_col, day_col, zero, zero, zero)
    return when(col(year_col).between(1, 9999), midnight.cast("date"))


def partition_date() -> Column:
    """Return the date of a row's data lake partition. Filtering on it enables partition pruning."""
    return calendar_date(*DATE_PARTITION_COLUMNS)


def timestamp_literal(value: date | datetime) -> Column:
    """Create a timestamp literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast(TIME)


def decimal_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal, so sums do not depend on row order."""
    return try_subtract(end, start).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return decimal_seconds_between(start, end).cast("double")


def floor_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes``, which must be a divisor of 60."""
    minute = F.minute(timestamp)
    since_midnight = make_dt_interval(
        lit(0), hour(timestamp), minute - minute % minutes
    )
    return to_date(timestamp).cast(TIME) + since_midnight


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware Spark timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        instant
    )


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the timezone-aware timestamp that watermarks require."""
    return timestamp_seconds(
        decimal_seconds_between(timestamp_literal(_EPOCH), timestamp)
    )


def utc_now() -> Column:
    """Return the query's current UTC timestamp. In streaming, it is fixed per micro-batch and stable across retries."""
    return from_instant(current_timestamp())


def current_utc_datetime() -> datetime:
    """Return the current UTC time as a naive ``datetime``, matching the stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
