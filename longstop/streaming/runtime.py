"""Streaming sources and checkpointed queries that can be stopped and resumed at any time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from longstop.sources import storage

# Input bytes per core in each micro-batch, so a backlog is processed and committed incrementally.
_BATCH_BYTES_PER_CORE = 128 * 2**20


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    # The file source requires a directory or a glob, so use a glob that matches only this path.
    parent_dir, _, name = storage.qualify_path(spark, path).rpartition("/")
    reader = spark.readStream.schema(schema).options(
        **_source_options(spark, files_per_batch)
    )
    return reader.parquet(f"{parent_dir}/{{{name}}}")


def start(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch, checkpointing under ``output_dir``.

    If ``every`` is set to a trigger interval, such as ``"30 seconds"``, the query runs until stopped.
    Otherwise it ends after processing all available data. After a failure Spark replays the last batch
    with the same batch ID, so a ``write_batch`` that overwrites its own output gives exactly-once results.
    """
    writer = stream_df.writeStream.foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=storage.join(output_dir, "_checkpoint"))


def _source_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    # By default Spark ignores files modified over a week before the newest one, which can skip moved files.
    base_options = {"maxFileAge": "36500d"}
    if files_per_batch:
        return {**base_options, "maxFilesPerTrigger": files_per_batch}
    return {
        **base_options,
        "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
