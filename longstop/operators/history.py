"""Lookback windows for point-in-time features that must not leak future data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

TWO_YEARS_IN_DAYS = 730


def lookback_window(
    keys: Sequence[str], date_col: str, days: int | None = TWO_YEARS_IN_DAYS
) -> WindowSpec:
    """Return a window partitioned by ``keys`` over rows 1 to ``days`` days earlier, or all earlier days for ``None``.

    Apply it to data aggregated to one row per key and day. The number of days then bounds the
    partition size, regardless of how many matches a venue or team has.
    """
    start = Window.unboundedPreceding if days is None else -days
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date(date_col)).rangeBetween(start, -1)
    )
