"""Splitting raw CSV lines into fields with Spark's own regex functions.

A CSV export is read one physical line per row (for example with
``spark.read.text`` or from a table of landed lines), and each line is split
here without leaving the JVM.  The rules:

* one trailing carriage return is dropped;
* fields are separated by commas;
* a field that opens with a double quote runs to its closing quote, and a
  doubled quote inside it stands for one quote;
* text between a closing quote and the next comma belongs to the field, which
  is then kept as written, quotes included;
* a quoted field with no closing quote makes the line "unbalanced".

The tokenizer is a single ``regexp_extract_all`` whose matches are chained
with ``\\G`` so every field starts right after the previous one, and whose
quantifiers are possessive so long quoted fields cannot backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its comma: a closed quoted field with any text that
# follows it up to the next comma, an unterminated quoted field (which runs to the end of the line), or plain text.
_FIELD_RE = r'\G,("(?:[^"]|"")*+"[^,]*+|"(?:[^"]|"")*+\z|[^,]*+)'
_UNTERMINATED_RE = r'^"(?:[^"]|"")*+\z'
_QUOTED_RE = r'^"(?:[^"]|"")*+"\z'


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(text: Column) -> Column:
    """True for a line that holds nothing but white space."""
    return text.rlike(r"^\s*\z")


def raw_fields(text: Column) -> Column:
    """The fields of a line as written, quotes included (array of strings)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_RE), 1)


def has_unterminated_quote(fields: Column) -> Column:
    """True when a quoted field never closes.  Such a field runs to the end of
    the line, so only the last field can be one."""
    return F.element_at(fields, -1).rlike(_UNTERMINATED_RE)


def is_quoted(field: Column) -> Column:
    """A closed quoted field; the regex runs only for fields opening with a quote."""
    return field.startswith('"') & field.rlike(_QUOTED_RE)


def unquote(field: Column) -> Column:
    """A closed quoted field's content with doubled quotes undone; other fields as is."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - F.lit(2)), '""', '"')
    return F.when(is_quoted(field), inner).otherwise(field)


def field_values(fields: Column) -> Column:
    """Field values with quoting removed; empty fields become NULL."""
    return F.transform(fields, lambda f: F.nullif(unquote(f), F.lit("")))
