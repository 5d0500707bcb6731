"""Date and time expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first day of each season, as (month, day).
SEASON_STARTS = {
    "spring": (3, 20),
    "summer": (6, 21),
    "autumn": (9, 23),
    "winter": (12, 21),
}

# Days by which the Julian calendar trails the Gregorian from March 1900 to February 2100.
JULIAN_LAG_DAYS = 13

SUNDAY = 6


def season_name(day: str) -> Column:
    """Return the season for the date column named by `day`."""
    when_clauses = " ".join(
        f"WHEN month({day}) * 100 + day({day}) >= {month * 100 + first_day} THEN '{name}'"
        for name, (month, first_day) in reversed(SEASON_STARTS.items())
    )
    return F.expr(f"CASE {when_clauses} WHEN {day} IS NOT NULL THEN 'winter' END")


def week_in_month(day: Column) -> Column:
    """Return the week of the month: 1 for days 1 to 6, 2 for days 7 to 13, and so on."""
    return (F.floor(F.dayofmonth(day) / 7) + 1).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def orthodox_easter(year: Column) -> Column:
    """Return Orthodox Easter Sunday as a Gregorian date, using Meeus's Julian algorithm. Valid for 1900 to 2099."""
    days_to_full_moon = (19 * (year % 19) + 15) % 30
    days_to_sunday = (2 * (year % 4) + 4 * (year % 7) - days_to_full_moon + 34) % 7
    earliest_easter = F.make_date(year, F.lit(3), F.lit(22))
    return F.date_add(
        earliest_easter, days_to_full_moon + days_to_sunday + JULIAN_LAG_DAYS
    )


def project_date(last_date: Column, gap_days: Column, as_of: Column) -> Column:
    """Return the later of `last_date` plus `gap_days` and the day after `as_of`, or null if any input is null."""
    due_date = F.date_add(last_date, gap_days.cast("int"))
    return F.when(due_date > as_of, due_date).when(
        due_date <= as_of, F.date_add(as_of, 1)
    )


def minutes_since(day: Column, timestamp: Column) -> Column:
    """Return the minutes from the start of `day` to a TIMESTAMP_NTZ value, rounded down."""
    days = F.datediff(timestamp.cast("date"), day).cast("long")
    return (days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal. Plain `lit` would shift it by the system time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
