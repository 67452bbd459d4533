"""Conversions between epoch milliseconds and UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    when,
)

from feedpulse.periods import DAY_MS, HOUR_MS, midnight_ms

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def is_valid_epoch_ms(column: str = "publish_ms") -> Column:
    """Return whether epoch milliseconds fall in years 1 to 9999. Other values count as missing."""
    return col(column).between(
        midnight_ms(date.min), midnight_ms(date.max) + DAY_MS - 1
    )


def to_utc_timestamp(column: str = "publish_ms") -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    timestamp = timestamp_add("MILLISECOND", col(column), expr(_EPOCH))
    return when(is_valid_epoch_ms(column), timestamp)


def to_utc_date(column: str = "publish_ms") -> Column:
    """Convert epoch milliseconds to a UTC date."""
    utc_date = date_from_unix_date(floor(col(column) / DAY_MS).cast("int"))
    return when(is_valid_epoch_ms(column), utc_date)


def to_utc_hour(column: str = "publish_ms") -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch milliseconds."""
    return floor(pmod(column, lit(DAY_MS)) / HOUR_MS)


def to_epoch_ms(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to exact, possibly fractional, epoch milliseconds."""
    return (col(column) - expr(_EPOCH)).cast("decimal(18,6)") * 1000


def report_dates(column: str = "publish_ms") -> Column:
    """Return the daily report dates for a timestamp. Midnight also belongs to the previous day."""
    utc_date = to_utc_date(column)
    is_midnight = col(column) % DAY_MS == 0
    return when(is_midnight, array(date_sub(utc_date, 1), utc_date)).otherwise(
        array(utc_date)
    )


def parse_date(text: Column) -> Column:
    """Parse a date formatted exactly as dd-MM-yyyy or yyyy-MM-dd. Returns null otherwise."""
    iso_text = regexp_replace(text, r"^(\d\d)-(\d\d)-(\d{4})\z", "$3-$2-$1")
    return when(iso_text.rlike(r"^\d{4}-\d\d-\d\d\z"), iso_text.try_cast("date"))
