"""Partition sizing that scales the task count with table size to keep rows per task constant.

Adaptive query execution coalesces partitions by compressed size and does not add any. Highly
compressible rows, such as deliveries, expand to many times that size when a task sorts them.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from longstop.session import defaults

TASK_ROWS_SETTING = "spark.longstop.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks for ``num_rows`` rows, with at least one per core."""
    return max(
        ceil(num_rows / get_rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )


def spread(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for up to ``max_rows`` rows, using the session default if they fit in one task."""
    if max_rows <= get_rows_per_task(df.sparkSession):
        return df.repartition(*keys)
    return df.repartition(get_task_count(df.sparkSession, max_rows), *keys)


def shuffle_partitions_for(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes the initial shuffle partition count for ``num_rows`` rows.

    Unlike with ``spread``, Spark can still coalesce small partitions and split skewed join partitions.
    """
    num_partitions = max(
        ceil(num_rows / get_rows_per_task(spark)),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return defaults(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        },
    )
