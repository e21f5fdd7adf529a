"""DuckDB SQL fragments shared by the ``sql`` modules. They deliberately reuse no logic from the Spark code."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_not_blank(text: str) -> str:
    """Return SQL that checks whether the text is neither null nor blank."""
    return f"(NOT regexp_full_match(coalesce({text}, ''), '{_WHITESPACE_PATTERN}*'))"


def parse_integer(text: str) -> str:
    """Return SQL that parses a decimal string, truncating toward zero and defaulting to 0."""
    number = f"regexp_extract({text}, '^{_WHITESPACE_PATTERN}*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}*$', 1)"
    return f"coalesce(try_cast(trunc(try_cast({number} AS DOUBLE)) AS BIGINT), 0)"


def as_date(text: str) -> str:
    """Return SQL that parses ``year/month/day`` or ``year-month-day``, defaulting to null."""
    pattern = "[0-9]{4}(/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{1,2}"
    return f"try_cast(replace(regexp_extract({text}, '^{pattern}$'), '/', '-') AS DATE)"


def mentions_rain(text: str) -> str:
    """Return SQL that checks whether the text contains a rain rule keyword."""
    return rf"regexp_matches({text}, '(?i)(^|[^\pL\pN_])(D/L|DLS|Duckworth|Lewis|Stern)($|[^\pL\pN_])')"


def run_rate_sql(runs: str, balls: str) -> str:
    """Return SQL that computes runs per six balls, or 0 if there are no balls."""
    return f"coalesce(({runs}) / (nullif({balls}, 0) / 6), 0)"
