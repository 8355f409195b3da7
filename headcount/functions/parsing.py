"""Parsing of raw export text into typed values.

All three parsers are plain Catalyst expressions (regex match, guarded casts, arithmetic), so
they run inside whole-stage code generation and give the same answer whatever the session's
ANSI or date-parser settings are: a value that does not fit the rule becomes null, never an
error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, since $ would also accept a line break after the value.
# Month/day/four-digit year; month and day with or without a leading zero; year 0000 is not a
# calendar year.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
# A whole number, optionally signed, with surrounding spaces.
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# A plain decimal number (no thousands separator, currency sign or exponent), with
# surrounding spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(text: Column | str) -> Column:
    """`M/d/yyyy` text to a date; other text, impossible calendar dates and null give null.

    One shape match, then the parts go to `try_make_timestamp_ntz`, which returns null for an
    impossible date (2/30/2019) whatever the session's ANSI setting. Each part is referenced
    once, so the expression stays cheap where Spark does not share common subexpressions
    (filter conditions).
    """
    text = _col(text)
    parts = F.split(text, "/")
    zero = F.lit(0)
    made = F.try_make_timestamp_ntz(
        F.get(parts, 2).try_cast("int"),
        F.get(parts, 0).try_cast("int"),
        F.get(parts, 1).try_cast("int"),
        zero,
        zero,
        zero,
    )
    return F.when(text.rlike(US_DATE_PATTERN), made.cast("date"))


def parse_whole_number(text: Column | str, type_name: str = "int") -> Column:
    """Whole-number text (surrounding spaces ignored) to an integer; out of range gives null."""
    text = _col(text)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), F.trim(text).try_cast(type_name))


def parse_decimal(text: Column | str) -> Column:
    """Decimal-number text (surrounding spaces ignored) to a double; other text gives null."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))
