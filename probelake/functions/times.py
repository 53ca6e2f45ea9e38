"""Calendar arithmetic on UTC timestamps.

All calculations use dates and time-of-day fields. Functions such as ``date_trunc`` and
``unix_timestamp`` are avoided because they interpret timestamps in the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    floor,
    hour,
    lit,
    minute,
    month,
    to_date,
    trunc,
    unix_date,
    weekofyear,
    year,
)

from probelake.schemas import TIME


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a UTC timestamp literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast(TIME)


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. Weekday 1 is Sunday; weeks are ISO, years are not."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "weekday": dayofweek(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
    }


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(to_date(timestamp), "quarter")


def month_number(timestamp: Column | str) -> Column:
    """Return a sequential month index that is continuous across years."""
    return year(timestamp) * 12 + month(timestamp) - 1


def year_month(timestamp: Column | str) -> Column:
    """Return the month as a YYYYMM integer, such as 201604, for readable partition paths."""
    return year(timestamp) * 100 + month(timestamp)


def time_bucket(timestamp: Column | str, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the epoch."""
    days = unix_date(to_date(timestamp)).cast("long")
    return floor(
        (days * 1440 + hour(timestamp) * 60 + minute(timestamp)) / bucket_minutes
    )
