"""Pickup-time parsing and local calendar features.

Times are held as ``timestamp_ntz`` (wall-clock time without a zone), so no
result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmeter.spec import LOCAL_SHIFT_HOURS

# Accepted pickup text after trimming: four-digit year, two-digit fields and
# the literal suffix " UTC", e.g. "2012-01-08 03:30:00 UTC".
PICKUP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"

# White space removed from both ends of pickup text: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_pickup_utc(text) -> Column:
    """Parse pickup text into a UTC wall-clock ``timestamp_ntz``.

    NULL, other layouts and impossible dates (February 30, month 13, hour 25)
    give NULL; the expression never raises, whatever the ANSI setting.
    """
    trimmed = F.trim(_col(text), F.lit(WHITESPACE))
    return F.when(
        trimmed.rlike(PICKUP_TEXT_PATTERN),
        F.substring(trimmed, 1, 19).try_cast("timestamp_ntz"),
    )


def local_time(ts, hours: int = LOCAL_SHIFT_HOURS) -> Column:
    """Shift a UTC wall-clock time to local time by a fixed number of hours."""
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(hours))


def hour_of_day(local_ts) -> Column:
    return F.hour(_col(local_ts))


def am_pm_flag(hour) -> Column:
    """0 before noon, 1 from noon on."""
    return F.when(_col(hour) < 12, F.lit(0)).otherwise(F.lit(1))


def weekday_index(local_ts) -> Column:
    """Sunday = 0 up to Saturday = 6."""
    return F.dayofweek(_col(local_ts)) - 1


def epoch_seconds(local_ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time.

    Built from the date and the clock fields so that neither daylight saving
    nor the session time zone can shift it.
    """
    ts = _col(local_ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86400)
        + F.hour(ts).cast("bigint") * 3600
        + F.minute(ts).cast("bigint") * 60
        + F.second(ts).cast("bigint")
    )
