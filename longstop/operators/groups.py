"""Detect groups too large for a single task, so that only they incur the cost of skew handling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.sources.storage import materialize

GROUP_LIMIT_SETTING = "spark.longstop.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 100_000

# Maximum number of large groups to collect and broadcast. Above this, they are materialized as a table.
_MOST_BROADCAST_GROUPS = 1000


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


@dataclass(frozen=True)
class LargeGroups:
    """The keys and row counts (``_size``) of any groups over the limit, and the row count of the ``largest``."""

    largest: int = 0
    sizes: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.sizes is not None

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those in normal-sized groups and those in large groups."""
        hot_keys = self.sizes.drop("_size")
        return tuple(
            rows.join(hot_keys, hot_keys.columns, how).select(*rows.columns)
            for how in ("left_anti", "left_semi")
        )


def large_groups(rows: DataFrame, *keys: str, limit: int | None = None) -> LargeGroups:
    """Group by ``keys`` and find the groups with more than ``limit`` rows, defaulting to the session's limit."""
    limit = limit or group_limit(rows.sparkSession)
    sizes = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > limit)
    )
    top_groups = (
        sizes.orderBy(F.desc("_size")).limit(_MOST_BROADCAST_GROUPS + 1).toArrow()
    )
    if not top_groups.num_rows:
        return LargeGroups()
    max_size = top_groups["_size"][0].as_py()
    if top_groups.num_rows > _MOST_BROADCAST_GROUPS:
        return LargeGroups(max_size, materialize(sizes, "large-groups"))
    return LargeGroups(
        max_size, F.broadcast(rows.sparkSession.createDataFrame(top_groups))
    )
