"""Process text in Python using size-bounded Arrow batches and one worker per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

Tool = TypeVar("Tool")

MAX_CHUNK_BYTES = 1 << 20
# Spark's default batches of 10,000 documents use tens of megabytes off-heap, and the same again in Python.
SENT_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SENT_BYTES = 4 << 20


@dataclass(frozen=True)
class DerivedColumn:
    """A column of SQL type ``kind``, computed from the ``source`` column in chunks of at most ``batch_bytes``."""

    name: str
    kind: str
    source: str
    compute: Callable[[pa.Array], pa.Array]
    batch_bytes: int = MAX_CHUNK_BYTES

    def added_to(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split the batches into chunks and yield each chunk with this column added."""
        for batch in batches:
            for chunk in split_batch(batch, self.source, self.batch_bytes):
                arrays = dict(zip(chunk.schema.names, chunk.columns))
                yield pa.record_batch(
                    arrays | {self.name: self.compute(chunk[self.source])}
                )


def make_text_derived_column(
    name: str, sql_type: str, func: Callable[[bytes], Any], source: str = "text"
) -> DerivedColumn:
    """Create a derived column that applies ``func`` to the bytes of each ``source`` value."""
    arrow_type = to_arrow_type(DataType.fromDDL(sql_type))
    return DerivedColumn(
        name,
        sql_type,
        source,
        lambda texts: pa.array(map(func, text_bytes(texts)), arrow_type),
    )


def with_derived_columns(
    df: DataFrame, *columns: DerivedColumn, drop: Sequence[str] = ()
) -> DataFrame:
    """Add derived columns, each of which may depend on earlier ones. Columns in ``drop`` aren't sent back to the JVM.

    Sets the session's Arrow batch size limit to ``SENT_BYTES`` unless it is already configured.
    """
    if df.sparkSession.conf.get(SENT_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(SENT_BYTES_SETTING, str(SENT_BYTES))
    excluded_names = {
        name.lower() for name in (*drop, *(column.name for column in columns))
    }
    source_names = {column.source for column in columns}
    # Give passthrough columns positional aliases, since their original names may need quoting.
    aliased_df = df.toDF(
        *(
            name if name in source_names else f"_{index}"
            for index, name in enumerate(df.columns)
        )
    )
    output_fields = {
        name: field
        for name, field in zip(df.columns, aliased_df.schema)
        if name.lower() not in excluded_names
    }
    output_fields |= {
        column.name: StructField(column.name, DataType.fromDDL(column.kind))
        for column in columns
        if column.name not in drop
    }
    output_names = [field.name for field in output_fields.values()]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in columns:
            batches = column.added_to(batches)
        return (batch.select(output_names) for batch in batches)

    return aliased_df.mapInArrow(
        process_batches, StructType(list(output_fields.values()))
    ).toDF(*output_fields)


def split_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk has a single row or at most ``max_bytes`` in ``column``."""
    if batch.num_rows > 1 and batch[column].nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from split_batch(batch.slice(0, midpoint), column, max_bytes)
        yield from split_batch(batch.slice(midpoint), column, max_bytes)
    elif batch.num_rows:
        yield batch


def text_bytes(texts: pa.Array) -> Sequence[bytes]:
    """Convert each string or binary value to bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Build an Arrow list array from consecutive slices of ``values`` with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[[Any], Tool], data: Any
) -> Callable[[], Tool]:
    """Broadcast ``data`` and return a function that tasks can call to get ``factory(data)``.

    The result is built once per Python worker and cached with that worker's copy of the broadcast, so its
    internal caches are reused across a job's tasks and freed with the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Tool:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(worker_cache["data"])
        return worker_cache["built"]

    return get_or_create
