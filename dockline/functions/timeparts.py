"""Parsing and time arithmetic on zone-less (``timestamp_ntz``) wall-clock values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _strict(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name``. Casts skip white space around a value, so only what they refuse is looked at again."""
    blank = text.isNull() | (F.trim(text, F.lit(" \t\n\r\f\v")) == "")
    # fails the job on a non-blank value that does not parse, whatever the session's ANSI setting
    failure = F.raise_error(F.concat(F.lit(f"not a valid {type_name}: '"), text, F.lit("'"))).cast(type_name)
    return F.coalesce(text.try_cast(type_name), F.when(blank, F.lit(None).cast(type_name)).otherwise(failure))


def parse_timestamp(text: Column) -> Column:
    """Text to ``timestamp_ntz``; blank is null, anything else that does not parse fails the job."""
    return _strict(text, "timestamp_ntz")


def parse_double(text: Column) -> Column:
    """Text to double; blank is null, anything else that does not parse fails the job."""
    return _strict(text, "double")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to the wall-clock time ``ts`` (fraction cut off).

    Built from calendar fields so that no session time zone (and no daylight
    saving shift) is involved.
    """
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def whole_second_minutes(start: Column, end: Column) -> Column:
    """Minutes between two timestamps after cutting both down to the whole second.

    This counts second boundaries crossed, so 00:00:00.9 to 00:01:00.1 is one
    minute. Negative when ``end`` is before ``start``; null if either is null.
    """
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(60.0)


def iso_weekday(d: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("long")


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d.cast("date"), "month")
