"""Distributed cumulative sums over ordered data that is too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from longstop.sources.storage import materialize


def with_offsets(df: DataFrame, order_by: Sequence[str], weight: Column) -> DataFrame:
    """Add ``offset``, the sum of ``weight`` over all preceding rows. Tied rows are accumulated sequentially.

    Rows are range-partitioned on ``order_by``, summed within each partition, and offset by the totals of the
    preceding partitions. Only those totals, one per shuffle partition, are moved to a single task and broadcast.
    Sampling the range boundaries scans ``df`` a second time, so it should be cheap to read.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    local_offset = _exclusive_cumsum(
        weight, Window.partitionBy("_range").orderBy(*order_by)
    )
    # Materialize so that the aggregation and the join below see the same partition boundaries.
    cumsum_df = materialize(
        partitioned_df.withColumn("offset", local_offset), "offsets"
    )
    totals_df = cumsum_df.groupBy("_range").agg(F.sum(weight).alias("_total"))
    base_offsets_df = totals_df.select(
        "_range",
        _exclusive_cumsum(F.col("_total"), Window.orderBy("_range")).alias("_carried"),
    )
    joined_df = cumsum_df.join(F.broadcast(base_offsets_df), "_range")
    return joined_df.withColumn("offset", F.col("offset") + F.col("_carried")).drop(
        "_range", "_carried"
    )


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
