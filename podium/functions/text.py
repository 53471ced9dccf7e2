"""String expressions used when reading hand-edited list files and log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` treats as white space: ASCII tab to
# carriage return, the four information separators, NEXT LINE, and every
# Unicode space, line and paragraph separator (general category Z).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"

# A signed integer written with ASCII digits only.
ASCII_INTEGER = r"^[+-]?[0-9]+$"


def strip_unicode(col: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (Spark's ``trim`` only trims spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.regexp_replace(c, pattern, "")


def parse_ascii_long(col: Column | str) -> Column:
    """Integer value of ``[+-]digits`` text; NULL for anything else or on 64-bit overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ASCII_INTEGER), c.try_cast("bigint"))


def blank_to_null(col: Column | str) -> Column:
    """Empty text becomes NULL (Python's ``value or None``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)


def first_line(col: Column | str, width: int) -> Column:
    """Text before the first newline, cut to ``width`` characters; NULL when empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", F.substring(F.substring_index(c, "\n", 1), 1, width))
