"""Expressions for UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_format``, ``date_trunc`` and ``unix_*`` functions convert through the session time zone and
shift values that fall in a daylight-saving gap. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    lit,
    rpad,
    substring,
    timestamp_add,
    trunc,
    when,
)

from tierhouse.functions.columns import ColumnOrName, as_column

# A date with an optional time of day, which may have one to nine fractional digits.
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?\z"

EPOCH = datetime(1970, 1, 1)
MIN_EPOCH_MILLIS = (datetime.min - EPOCH) // timedelta(milliseconds=1)
MAX_EPOCH_MILLIS = (datetime.max - EPOCH) // timedelta(milliseconds=1)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. A naive input is assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_lit(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(value).isoformat() if value else None).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse a timestamp, truncating to microseconds. Malformed strings and invalid dates become null."""
    text = as_column(text)
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    in_range = millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return when(in_range, timestamp_add("MILLISECOND", millis, timestamp_lit(EPOCH)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return substring(as_column(timestamp).cast("string"), 1, 19).cast("timestamp_ntz")


def time_text(timestamp: ColumnOrName, digits: int = 6) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.`` followed by exactly ``digits`` fractional digits."""
    text = as_column(timestamp).cast("string")
    return concat(
        substring(text, 1, 19), lit("."), rpad(substring(text, 21, 6), digits, "0")
    )


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the time of day as ``HH:mm:ss.SSSSSS``."""
    return substring(time_text(timestamp), 12, 15)


def date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day`` as smallint columns, keyed by name."""
    date = as_column(timestamp).cast("date")
    parts = {"year": F.year(date), "month": F.month(date), "day": dayofmonth(date)}
    return {name: part.cast("smallint") for name, part in parts.items()}


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(as_column(timestamp).cast("date"), "month")


def in_month(timestamp: ColumnOrName, year: int, month: int) -> Column:
    """Test whether a timestamp is in a calendar month, using a range predicate to allow data skipping."""
    timestamp = as_column(timestamp)
    next_month = datetime(year + month // 12, month % 12 + 1, 1)
    return (timestamp >= timestamp_lit(datetime(year, month, 1))) & (
        timestamp < timestamp_lit(next_month)
    )
