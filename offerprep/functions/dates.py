"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerprep.functions.text import ColumnOrName

MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_week(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday that starts its UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def add_days(timestamp: ColumnOrName, days: int | Column) -> Column:
    """Add fixed 24-hour days to a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + days * MICROS_PER_DAY)
