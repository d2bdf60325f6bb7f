"""Calendar expressions. They operate only on dates, so they are independent of locale and time zone."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAYS_PER_WEEK = len(DAY_NAMES)


class Period(NamedTuple):
    """An inclusive date range from ``start`` to ``end``. A period with null bounds contains no dates."""

    start: Column
    end: Column

    @classmethod
    def months_to(cls, end: Column, months: Column | int) -> "Period":
        """Build the period starting ``months`` calendar months before ``end``, clamped to month end."""
        return cls(F.add_months(end, -months), end)

    def holds(self, date: Column | str) -> Column:
        """Check whether the period contains the date."""
        return (F.col(date) if isinstance(date, str) else date).between(
            self.start, self.end
        )

    def length(self) -> Column:
        """Return the number of calendar days in the period."""
        return F.datediff(self.end, self.start) + 1

    def dates(self) -> Column:
        """Return all dates in the period as an array, or null if ``start`` is after ``end``."""
        return F.when(self.start <= self.end, F.sequence(self.start, self.end))

    def within(self, other: "Period") -> "Period":
        """Return the intersection with ``other``. A null bound falls back to the other period's bound."""
        return Period(F.greatest(self.start, other.start), F.least(self.end, other.end))


def window_exit_date(date: Column, months: int) -> Column:
    """Return the first day whose trailing window of ``months`` calendar months no longer includes ``date``."""
    next_day = F.date_add(date, 1)
    shifted = F.add_months(next_day, months)
    was_clamped = F.dayofmonth(shifted) < F.dayofmonth(next_day)
    return F.date_add(shifted, was_clamped.cast("int"))


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.trunc(date, "week")


def month_year(date: Column | str) -> Column:
    """Format the date as month and year, e.g. ``Jan 2021``."""
    return F.concat(F.monthname(date), F.lit(" "), F.year(date).cast("string"))


def month_key(date: Column | str) -> Column:
    """Return a month key that sorts chronologically, e.g. ``2021-01``."""
    return F.substring_index(month_start(date).cast("string"), "-", 2)


def quarter_label(date: Column | str) -> Column:
    """Return the quarter label, ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def day_name(date: Column | str) -> Column:
    """Return the weekday name, ``Monday`` to ``Sunday``."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date))


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= DAY_NAMES.index("Saturday")
