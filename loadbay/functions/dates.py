"""Date and timestamp expressions.

Timestamps are stored as TIMESTAMP_NTZ in UTC. Many Spark functions interpret them in the session
time zone, where DST can skip or repeat an hour; these functions avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(text: str | None) -> Column:
    """Build a TIMESTAMP_NTZ literal from a string.

    A Python datetime would be shifted by the system time zone.
    """
    return F.lit(text).cast("timestamp_ntz")


def truncate_to_date(column: str) -> Column:
    """Cast a date or TIMESTAMP_NTZ column to a date."""
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ column to the first day of its month."""
    return F.trunc(truncate_to_date(column), "month")


def ntz_to_timestamp(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, the only type that watermarks accept."""
    return F.timestamp_micros(interval_to_microseconds(timestamp - F.expr(_EPOCH_NTZ)))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH_NTZ) + F.unix_micros(timestamp) * F.lit(_MICROSECOND)


def interval_to_microseconds(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    return F.call_function("div", interval, F.lit(_MICROSECOND))


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size bucket containing a TIMESTAMP_NTZ, from the Unix epoch."""
    elapsed = interval_to_microseconds(timestamp - F.expr(_EPOCH_NTZ))
    width = F.lit(bucket_size // _MICROSECOND)
    return F.call_function("div", elapsed - F.pmod(elapsed, width), width)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_parts(date_col: str) -> list[Column]:
    """Return a date's calendar and ISO 8601 attributes as aliased columns."""
    weekday = F.weekday(date_col) + 1
    return [
        date_key(date_col).alias("date_key"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        truncate_to_month(date_col).alias("month_start"),
        F.extract(F.lit("YEAROFWEEK"), date_col).alias("iso_year"),
        F.weekofyear(date_col).alias("iso_week"),
        weekday.alias("iso_weekday"),
        (weekday >= 6).alias("is_weekend"),
    ]
