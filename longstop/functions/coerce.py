"""Lenient type coercion for strings: invalid values fall back to a default instead of failing the job."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from longstop.functions.text import strip

# Wide enough to sum longs without overflow.
WIDE_DECIMAL = "decimal(28, 0)"

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?"
_NON_NUMERIC_PATTERN = rf"(?s)^(?!{_DECIMAL_PATTERN}\z).*"
# A long has at most 19 digits. Zeroing the 20th stops rounding of later digits from carrying into them.
_TWENTIETH_DIGIT_PATTERN = r"(?<=[1-9][0-9]{18}|[1-9][0-9.]{19})[0-9]"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}([/-])[0-9]{1,2}\1[0-9]{1,2}\z"


def to_whole_number(text: Column) -> Column:
    """Parse a decimal string as a long, truncating toward zero.

    Accepts a sign, fraction and exponent. Returns 0 for invalid input or on 64-bit overflow.
    """
    # Spark inlines this code into one generated method for all numeric fields, and the JVM won't JIT-compile methods
    # over 8,000 bytes. To keep it small, use one replacement for both patterns and avoid nested conditionals.
    sanitized = F.regexp_replace(
        strip(text), f"{_NON_NUMERIC_PATTERN}|{_TWENTIETH_DIGIT_PATTERN}", "0"
    )
    has_non_digits = F.ltrim(text, F.lit(string.digits)) != ""
    truncated = sanitized.try_cast("decimal(38, 19)").try_cast("long")
    # Skip the cast for empty fields: they are common, and failed casts are slow.
    return F.coalesce(
        F.when(has_non_digits, truncated).when(text != "", text.try_cast("long")),
        F.lit(0),
    )


def to_over_and_ball(text: Column) -> tuple[Column, Column]:
    """Split on the first dot into over and ball: ``0.10`` is over 0, ball 10. Both are 0 if there is no dot."""
    dot_position = F.instr(text, ".")
    over_text = F.substring(text, 1, dot_position - 1)
    ball_text = F.when(dot_position > 0, F.substr(text, dot_position + 1))
    return to_whole_number(over_text), to_whole_number(ball_text)


def to_date(text: Column) -> Column:
    """Parse ``year/month/day`` or ``year-month-day``, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"),
    )


def safe_long_sum(number: Column | str) -> Column:
    """Sum a long column. As with the other conversions, 64-bit overflow returns 0 instead of failing the job."""
    return F.coalesce(F.try_sum(number), F.lit(0))


def narrow_to_long(total: Column) -> Column:
    """Cast a ``WIDE_DECIMAL`` total to long, returning 0 on overflow."""
    return zero_if_null(total.try_cast("long"))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0 and cast to long."""
    return F.coalesce(number, F.lit(0)).cast("long")
