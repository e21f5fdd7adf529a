"""Cleaning and splitting of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim() only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a comma and the next field, quoted or unquoted. Quoted fields may contain commas and doubled quotes.
_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)")?([^,]*)'


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, preserving nulls."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean(text: Column | str) -> Column:
    """Strip the text and replace null with an empty string."""
    return F.coalesce(strip(text), F.lit(""))


def fold(text: Column | str) -> Column:
    """Clean and lowercase the text for case-insensitive comparison of tags, keys and labels."""
    return F.lower(clean(text))


def has_text(text: Column | str) -> Column:
    """Check whether the text is non-blank. Never returns null."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: nearly all values start with a visible ASCII character, and checking that is 10x faster than stripping.
    return text.isNotNull() & (text.between("!", "~") | (strip(text) != ""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~has_text(text)


def blank_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def split_lines(text: Column) -> Column:
    """Split text into lines on LF, CRLF or CR."""
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.split(normalized, "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, unquoting them but preserving whitespace.

    Nearly all quotes in match files enclose empty fields. Lines with no other quotes are split
    directly on commas, and only the rest use the slower regex path.
    """
    without_empty_quotes = F.replace(line, F.lit(',""'), F.lit(","))
    newline_delimited = F.substr(
        F.regexp_replace(F.concat(F.lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2"),
        F.lit(2),
    )
    unquoted = F.split(F.replace(newline_delimited, F.lit('""'), F.lit('"')), "\n")
    return F.when(without_empty_quotes.contains('"'), unquoted).otherwise(
        F.split(without_empty_quotes, ",")
    )
