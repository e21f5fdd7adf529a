"""Column expressions shared by the corpus operators. All are evaluated in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"\s+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside an array lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def count_at_most(sorted_bounds: list, value: Column) -> Column:
    """Count the constants in ascending ``sorted_bounds`` that are <= ``value``, by binary search. Return 0 for null."""
    if not sorted_bounds:
        return F.lit(0)
    bounds = F.lit(sorted_bounds)
    strides = [1 << power for power in reversed(range(len(sorted_bounds).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds, count + stride) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
