"""Date and time arithmetic on wall-clock timestamps, independent of the session time zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` all convert through the session
time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, to_date, trunc, weekday


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return call_function("div", timestamp - timestamp_ntz_literal(date.min), lit(width))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 1 for Monday to 7 for Sunday."""
    return weekday(to_date(timestamp)) + 1
