"""Consecutive global row numbers without shuffling the table into a single partition."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.sources.storage import materialize


def number_rows(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add a 1-based global row number, sorted by ``order``, which must not have ties.

    The sorted rows are materialized with their partition ID and a monotonically increasing ID. Only
    one summary row per shuffle partition is collected and broadcast, regardless of table size.
    """
    id_columns = {
        "_partition": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order).withColumns(id_columns), "sorted")
    partition_stats = sorted(
        sorted_df.groupBy("_partition")
        .agg(F.min("_id").alias("least"), F.count("*").alias("size"))
        .collect()
    )
    start_positions = accumulate((stats.size for stats in partition_stats), initial=1)
    offsets = pa.table(
        {
            "_partition": pa.array(
                [stats["_partition"] for stats in partition_stats], pa.int32()
            ),
            "_shift": pa.array(
                [
                    start - stats.least
                    for stats, start in zip(partition_stats, start_positions)
                ],
                pa.int64(),
            ),
        }
    )
    return (
        sorted_df.join(
            F.broadcast(sorted_df.sparkSession.createDataFrame(offsets)), "_partition"
        )
        .withColumn(name, F.col("_id") + F.col("_shift"))
        .drop("_partition", "_id", "_shift")
    )
