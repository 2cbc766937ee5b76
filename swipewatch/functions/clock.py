"""UTC calendar arithmetic.

Everything is derived from microseconds since the epoch, so results do not depend on the session's time zone
and a "day" is always 24 hours.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofweek,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SUNDAY, SATURDAY = 1, 7
MAX_PUSHED_RANGES = 32

# Options that make Spark's JSON functions preserve microseconds and include the time zone offset.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def period_index(micros: Column, width: int) -> Column:
    """Return the index of the epoch-aligned period of ``width`` microseconds that contains ``micros``."""
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal that supports predicate pushdown to file scans."""
    return timestamp_micros(lit(micros))


def day_number(timestamp: Column | str = "timestamp") -> Column:
    """Return the number of UTC days since the epoch."""
    return period_index(unix_micros(timestamp), DAY).cast("int")


def is_on_days(days: Iterable[int]) -> Column:
    """Check whether ``timestamp`` is on one of these epoch days. Range predicates let scans skip the largest gaps."""
    days = sorted(set(days))
    gaps = sorted(
        (gap for gap in pairwise(days) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *days[:1],
            *(day for gap in gaps[: MAX_PUSHED_RANGES - 1] for day in gap),
            *days[-1:],
        ]
    )
    ts = col("timestamp")
    ranges = (
        (ts >= timestamp_literal(start * DAY))
        & (ts < timestamp_literal((end + 1) * DAY))
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, ranges, lit(False)) & day_number().isin(days)


def format_day_number(day: Column | str) -> Column:
    """Format an epoch day as ``yyyy-MM-dd``."""
    return date_from_unix_date(day).cast("string")


def utc_date(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date as ``yyyy-MM-dd``."""
    return format_day_number(day_number(timestamp))


def utc_month(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return substring_index(utc_date(timestamp), "-", 2)


def utc_hour(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(period_index(unix_micros(timestamp), HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def calendar_features(timestamp: Column | str = "timestamp") -> dict[str, Column]:
    """Return the hour of day, day of week (Sunday is 1) and a 0/1 weekend flag."""
    weekday = dayofweek(date_from_unix_date(day_number(timestamp)))
    return {
        "hour_of_day": utc_hour(timestamp),
        "day_of_week": weekday,
        "is_weekend": weekday.isin(SUNDAY, SATURDAY).cast("int"),
    }
