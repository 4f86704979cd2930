"""Date and age expressions shared by the clinical rules.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_ts(as_of) -> Column:
    """The evaluation instant: midnight at the start of the ``as_of`` day.

    ``as_of`` may be a ``datetime.date``, an ISO date string or a Column of
    dates, so one plan can evaluate several dates at once. A time counts as
    "on or before as_of" when it is at or before that midnight.
    """
    if isinstance(as_of, Column):
        return F.to_timestamp_ntz(F.to_date(as_of))
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.lit(_dt.datetime.fromisoformat(str(as_of)[:10]))


def day_start(ts: Column) -> Column:
    """Midnight of a timestamp's calendar day, as a zone-less timestamp."""
    return F.to_timestamp_ntz(F.to_date(ts))


def full_months(birth: Column, at: Column) -> Column:
    """Whole months between two dates: 12*dy + dm, minus one if the day is not reached."""
    b, d = F.to_date(birth), F.to_date(at)
    return (F.lit(12) * (F.year(d) - F.year(b)) + (F.month(d) - F.month(b))
            - F.when(F.dayofmonth(d) < F.dayofmonth(b), 1).otherwise(0))


def decimal_age(birth: Column, at: Column) -> Column:
    """Full months / 12, rounded half up to two decimals (years plus months / 12)."""
    return F.round(full_months(birth, at).cast("double") / 12.0, 2)


def age_in_days_years(birth: Column, at: Column) -> Column:
    """Whole days from birth to the calendar day of ``at``, divided by 365.25."""
    return F.datediff(F.to_date(at), birth).cast("double") / F.lit(365.25)


def add_days_rounded(ts: Column, days: Column) -> Column:
    """Add a fractional day count to a timestamp, rounding it half away from zero."""
    return F.timestamp_add("DAY", F.round(days, 0).cast("int"), ts)


def add_months_keep_time(ts: Column, months: Column) -> Column:
    """Calendar-month addition that keeps the time of day and clamps to month end."""
    return F.timestamp_add("MONTH", months.cast("int"), ts)


def format_day(ts: Column, pattern: str = "dd/MM/yyyy") -> Column:
    return F.date_format(ts, pattern)
