"""Text column expressions: blanks, delimited fields and value recodes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Texts that differ only in case, accents or trailing spaces are equal, as on many database servers.
ANY_SPELLING = "UNICODE_CI_AI_RTRIM"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """NULL where the text is exactly ``''``; white space is kept as is."""
    return F.nullif(_col(c), F.lit(""))


def compared_by(c: ColumnOrName, collation: str | None = ANY_SPELLING) -> Column:
    """The text as a key for grouping and joining under ``collation``; None compares exactly."""
    return F.collate(_col(c), collation) if collation else _col(c)


def first_part(c: ColumnOrName, delim: str = ",") -> Column:
    """Text before the first delimiter; the whole value when there is none."""
    return F.substring_index(_col(c), delim, 1)


def last_part(c: ColumnOrName, delim: str = ",") -> Column:
    """Text after the last delimiter; the whole value when there is none."""
    return F.substring_index(_col(c), delim, -1)


def nth_field(c: ColumnOrName, delim: str, position: int) -> Column:
    """The ``position``-th delimited field (1-based), leading spaces removed.

    A position past the last field, a position below 1 or an empty delimiter
    give ``''``; NULL input gives NULL.  Only spaces are trimmed, so tabs and
    trailing spaces stay.
    """
    value = _col(c)
    if position < 1 or delim == "":
        return F.when(value.isNotNull(), F.lit(""))
    return F.ltrim(F.split_part(value, F.lit(delim), F.lit(position)))


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace exact values by their mapped value; other values pass through."""
    value = _col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when(value == F.lit(source), F.lit(target)) if out is None
               else out.when(value == F.lit(source), F.lit(target)))
    return value if out is None else out.otherwise(value)
