"""Wall-clock timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    when,
    year,
)

# Sentinel value that the source database stores for unset dates.
ZERO_DATE = "0000-00-00 00:00:00"

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_EPOCH = datetime(1970, 1, 1)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` alone would apply the session time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def before(column: Column | str, horizon: datetime) -> Column:
    """Check whether a timestamp is strictly before ``horizon``.

    A null timestamp matches neither this predicate nor :func:`since`.
    """
    return _to_column(column) < timestamp_ntz_literal(horizon)


def since(column: Column | str, horizon: datetime) -> Column:
    """Check whether a timestamp is on or after ``horizon``."""
    return _to_column(column) >= timestamp_ntz_literal(horizon)


def after(column: Column | str, horizon: datetime) -> Column:
    """Check whether a timestamp is strictly after ``horizon``."""
    return _to_column(column) > timestamp_ntz_literal(horizon)


def parse_timestamp(column: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string, returning null if it is invalid.

    The regex is checked first because a cast alone also accepts padding, partial dates and year 0.
    """
    raw_value = col(column)
    return when(
        raw_value.rlike(_TIMESTAMP_PATTERN), raw_value.try_cast("timestamp_ntz")
    )


def classify_invalid_timestamp(column: str) -> Column:
    """Return ``zero_date`` or ``unreadable`` for an invalid timestamp string, otherwise null."""
    raw_value = col(column)
    is_unparseable = raw_value.isNotNull() & parse_timestamp(column).isNull()
    return when(raw_value == ZERO_DATE, "zero_date").when(is_unparseable, "unreadable")


def days_until(column: Column | str, end: datetime) -> Column:
    """Return the number of calendar days from a timestamp to ``end``."""
    return datediff(lit(end.date()), _to_column(column).cast("date"))


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would shift values that fall in DST gaps."""
    parts = (year(column), month(column), dayofmonth(column), hour(column))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def to_microseconds(column: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01."""
    seconds = (col(column) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_microseconds(microseconds: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_microseconds`."""
    return timestamp_ntz_literal(_EPOCH) + microseconds * expr("INTERVAL 1 MICROSECOND")
