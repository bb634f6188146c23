"""Column expressions shared by the operators and jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation with no Python in
the row path.
"""

from tablewright.functions.dates import (
    calendar_parts,
    hour_of_clock_text,
    month_name,
    parse_long_date,
    weekday_name,
)
from tablewright.functions.text import (
    ANY_SPELLING,
    blank_to_null,
    compared_by,
    first_part,
    last_part,
    nth_field,
    recode,
)

__all__ = [
    "ANY_SPELLING",
    "blank_to_null",
    "calendar_parts",
    "compared_by",
    "first_part",
    "hour_of_clock_text",
    "last_part",
    "month_name",
    "nth_field",
    "parse_long_date",
    "recode",
    "weekday_name",
]
