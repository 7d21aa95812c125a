"""Date and time helpers for the formats used in police reports.

These avoid timestamp conversions, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbstone.functions.columns import ColumnOrName, as_column, flag

WEEKEND_DAYS = ("Saturday", "Sunday")

# In minutes since midnight. Both bounds are exclusive.
EARLY_MORNING_RANGE = (0, 5 * 60)

_DAY_FIRST_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}\z"
_ISO_DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``d/M/yyyy`` or ``yyyy-MM-dd`` date; return null if invalid."""
    text = as_column(text)
    day = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year_first = F.when(
        text.rlike(_DAY_FIRST_DATE_PATTERN), F.concat_ws("-", year, month, day)
    )
    return year_first.when(text.rlike(_ISO_DATE_PATTERN), text).try_cast("date")


def hour_of(text: ColumnOrName) -> Column:
    """Extract the hour from an ``H:m`` time (0:00 to 23:59); return null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIME_PATTERN), F.substring_index(text, ":", 1).try_cast("int")
    )


def minute_of_day(text: ColumnOrName) -> Column:
    """Convert an ``H:m`` time to minutes since midnight; return null if invalid."""
    return hour_of(text) * 60 + F.substring_index(text, ":", -1).try_cast("int")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.date_sub(date, F.weekday(date))


def is_weekend(day_name: ColumnOrName) -> Column:
    """Return 1 if the name exactly matches a weekend day, else 0."""
    return flag(as_column(day_name).isin(*WEEKEND_DAYS))


def in_time_range(text: ColumnOrName, start_minute: int, end_minute: int) -> Column:
    """Return 1 for a valid time strictly between the bounds (minutes since midnight), else 0."""
    return flag(minute_of_day(text).between(start_minute + 1, end_minute - 1))


def in_small_hours(text: ColumnOrName) -> Column:
    """Return 1 for a valid time after 00:00 and before 05:00, else 0."""
    return in_time_range(text, *EARLY_MORNING_RANGE)
