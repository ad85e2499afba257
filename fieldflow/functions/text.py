"""Column expressions for reading delimited text: cleaning, splitting and strict parsing.

Every parser returns NULL for text that does not parse, so callers can tell a bad
field from a good one without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent (money and other doubles).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A year-month-day date with four, two and two digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# White space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one carriage return at the end of a line."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank(text: Column | str) -> Column:
    """True for an empty line or one made only of white space."""
    return trim_space(text) == F.lit("")


def trim_space(text: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def split_exact(text: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields (also trailing ones)."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.split(_col(text), pattern, -1)


def parse_long(text: Column | str) -> Column:
    """Trimmed text as a 64-bit integer, NULL unless it is a whole number in range."""
    return _try_cast(trim_space(text), "bigint")


def parse_int(text: Column | str) -> Column:
    """Trimmed text as a 32-bit integer, NULL unless it is a whole number in range."""
    return _try_cast(trim_space(text), "int")


def parse_double(text: Column | str) -> Column:
    """Trimmed text as a double, NULL unless it is a plain decimal number."""
    cleaned = trim_space(text)
    return F.when(F.regexp_like(cleaned, F.lit(DECIMAL_PATTERN)),
                  _try_cast(cleaned, "double"))


def parse_date(text: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text as a date, NULL for other layouts or impossible days."""
    cleaned = trim_space(text)
    return F.when(F.regexp_like(cleaned, F.lit(DATE_PATTERN)),
                  F.try_to_date(cleaned, "yyyy-MM-dd"))


def _try_cast(column: Column, type_name: str) -> Column:
    return column.try_cast(type_name)


def field(fields: Column | str, index: int) -> Column:
    """The field at a 0-based position of a split array, NULL if absent."""
    return F.get(_col(fields), index)
