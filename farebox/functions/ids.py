"""Parsing of identifiers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, leading zeros allowed, after trimming white space.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def trim_space(text: Column | str) -> Column:
    """Text without leading and trailing white space (tabs and newlines included)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_int_id(text: Column | str) -> Column:
    """The integer written in ``text`` ('7', '007' and ' 7 ' all give 7).

    NULL for NULL, blank or non-integer text, and for numbers outside the int range.
    """
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))
