"""Checksum of a table's rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def table_digest(*columns: Column | str) -> Column:
    """Aggregate all rows into a checksum that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    return F.sha2(F.concat_ws(":", F.count("*"), F.sum(row_hash)), 256)
