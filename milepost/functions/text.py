"""Helpers for cleaning the text fields of raw files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    least,
    length,
    lit,
    octet_length,
    substring,
    when,
)

# Unicode's White_Space characters, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and statistics tools.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(col_name: str, values: tuple[str, ...]) -> Column:
    """Test membership like ``isin``, but with a single JVM call instead of one per value."""
    return expr(f"`{col_name}` IN ({', '.join(map(sql_text, values))})")


def is_missing_marker(text: Column) -> Column:
    """Check whether ``text`` is exactly a missing-value marker. Padded markers don't match."""
    return text.isin(*MISSING_MARKERS)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return when(_is_trimmed_ascii(text), text).otherwise(_trim_whitespace(text))


def clean_text(text: Column) -> Column:
    """Return the trimmed text, or null if it is a missing-value marker, empty or blank."""
    fast_path = when(_is_trimmed_ascii(text), when(~is_missing_marker(text), text))
    return fast_path.when(_trim_whitespace(text) != "", _trim_whitespace(text))


def _is_trimmed_ascii(text: Column) -> Column:
    """Check whether ``text`` is already trimmed ASCII, so the slow trim can be skipped."""
    is_ascii = length(text) == octet_length(text)
    return is_ascii & (least(text, substring(text, -1, 1)) >= "!")


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def strict_flag(text: Column) -> Column:
    """Parse exactly ``True`` or ``False`` as a boolean. A cast would also accept ``yes``."""
    return when(text == "True", True).when(text == "False", False)


def format_flag(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``, the inverse of ``strict_flag``."""
    return when(flag, "True").when(~flag, "False")
