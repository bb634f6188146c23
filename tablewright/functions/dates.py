"""Date and time-of-day expressions.

Month and weekday names use English, the locale Spark formats with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The long date as written in the sale records, e.g. "April 9, 2013": a
# month name, one space, a one- or two-digit day, a comma, one space and a
# four-digit year.
LONG_DATE_PATTERN = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"
LONG_DATE_FORMAT = "MMMM d, yyyy"

# A wall-clock time written HH:MM:SS with a two-digit hour 00-23.
CLOCK_TEXT_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long_date(c: ColumnOrName) -> Column:
    """Parse ``'April 9, 2013'`` style text into a date.

    The month name may be in any case.  Anything else - blanks, ISO dates,
    abbreviated months, a leading space, or a day that does not exist such
    as February 30 - gives NULL rather than an error.
    """
    value = _col(c)
    return F.when(value.rlike(LONG_DATE_PATTERN),
                  F.try_to_date(value, LONG_DATE_FORMAT))


def month_name(c: ColumnOrName) -> Column:
    """Full English month name, e.g. ``'January'``."""
    return F.date_format(_col(c), "MMMM")


def weekday_name(c: ColumnOrName) -> Column:
    """Full English weekday name, e.g. ``'Friday'``."""
    return F.date_format(_col(c), "EEEE")


def hour_of_clock_text(c: ColumnOrName) -> Column:
    """Hour 0-23 of an ``HH:MM:SS`` text; NULL when it is not such a time."""
    value = _col(c)
    return F.when(value.rlike(CLOCK_TEXT_PATTERN),
                  F.substring(value, 1, 2).cast("int"))


def calendar_parts(date_col: ColumnOrName, time_col: ColumnOrName) -> dict[str, Column]:
    """The calendar columns used by the sales questions, ready for withColumns."""
    d = _col(date_col)
    return {
        "year": F.year(d),
        "month": month_name(d),
        "weekday": weekday_name(d),
        "order_hour": hour_of_clock_text(time_col),
    }
