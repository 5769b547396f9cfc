"""Parsing expressions for the raw text the station archive delivers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal, with an optional exponent, between optional
# white space. Anything else (blank, "n/a", "NaN", "Infinity", hex, a
# trailing type letter) is not a number. Spark's cast trims the white space
# itself, so no separate strip is needed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def decimal_or_null(text: Column) -> Column:
    """Read a decimal number, ignoring surrounding white space; null
    otherwise. A number too large for a double reads as an infinity; pass
    the result through ``finite`` (in a later projection) to null it."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite(value: Column) -> Column:
    """Null unless ``value`` is a finite double. Apply it to a column that
    an earlier projection computed, so the parse is not evaluated twice."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def integer_or_null(text: Column, type_name: str = "bigint") -> Column:
    """Read a whole number (no decimal point), ignoring surrounding white
    space; null otherwise or when it does not fit ``type_name``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def station_id_from_path(file_path: Column) -> Column:
    """The station id is the integer before the first ``/`` of a file path."""
    return integer_or_null(F.substring_index(file_path, "/", 1), "bigint")


def file_month_from_path(file_path: Column) -> Column:
    """The file month ``yyyyMM``: the six characters after the first ``/``."""
    return F.substring(F.substring_index(file_path, "/", -1), 1, 6)


def is_data_line(line: Column) -> Column:
    """A data line starts with a comma; the header starts with ``,"Date``."""
    return line.startswith(",") & ~line.startswith(',"Date')


def is_header_line(line: Column) -> Column:
    return line.startswith(',"Date')


def split_all(line: Column) -> Column:
    """Split on every comma, keeping empty fields (trailing ones included)."""
    return F.split(line, ",", -1)


def month_of_date_text(date_text: Column) -> Column:
    """The month is the second hyphen-separated token of the date field.

    It is not range-checked here: month 13 reads as 13.
    """
    return integer_or_null(F.get(F.split(date_text, "-", -1), 1), "int")


def date_of_text(date_text: Column) -> Column:
    """Year-month-day with optional leading zeros; null unless a real date."""
    return F.try_to_date(strip(date_text), "yyyy-M-d")
