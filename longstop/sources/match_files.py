"""Readers for raw match files in a flat folder or in a Parquet table with one file per row.

In both cases a file becomes one ``(file_name, content)`` row. This keeps its lines together and in
order, so parsing needs no shuffle.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, but these all count
as matches. Instead, a single task lists the folder once into a materialized manifest, and tasks then
read the files in that manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop import schemas
from longstop.sources import storage
from longstop.sources.tables import read_table, table_path
from longstop.sources.task_files import resolve_arrow_path

MATCH_SUFFIX = ".csv"
# Fewer input files per task would produce tiny Parquet output files.
_FILES_PER_TASK = 5000
_FILES_PER_BATCH = 256
# Opening a file in an object store is latency-bound, so read several concurrently.
_OPEN_FILES = 8


def read_match_files(
    spark: SparkSession, source: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read a single ``*.csv`` file, a flat folder of them, or a ``*.parquet`` table of files.

    A missing source raises an error. An empty folder returns no rows. If ``manifest`` is provided,
    the folder isn't listed again.
    """
    if is_file_table(source):
        return read_table(spark, str(source), schemas.MATCH_FILES)
    if manifest is None:
        manifest = storage.materialize(list_match_files(spark, source), "manifest")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _FILES_PER_TASK
    )
    return read_file_contents(manifest.repartition(num_partitions, "file_name"))


def list_match_files(spark: SparkSession, source: str) -> DataFrame:
    """Return a manifest of a folder's top-level ``*.csv`` files, or of one such file. Each action lists them again."""
    if not storage.exists(spark, source):
        raise FileNotFoundError(f"No match files at {source}")
    source_uri = storage.qualify_path(spark, source)
    is_single_file = storage.is_file(spark, source)
    folder = source_uri.rpartition("/")[0] if is_single_file else source_uri
    columns = schemas.MANIFEST.names

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_arrow_path(source_uri)
        entries = file_system.get_file_info(
            [path] if is_single_file else FileSelector(path)
        )
        files = (
            entry
            for entry in entries
            if entry.is_file and entry.base_name.endswith(MATCH_SUFFIX)
        )
        for rows in batched(
            ((folder, file.base_name, file.size, file.mtime_ns) for file in files),
            _FILES_PER_TASK,
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), columns)

    return spark.range(1, numPartitions=1).mapInArrow(list_files, schemas.MANIFEST)


def read_file_contents(manifest: DataFrame) -> DataFrame:
    """Read the files in a batch or streaming manifest as ``(file_name, content)``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolved_folders = {}

        def read_file(entry: dict) -> bytes:
            if entry["folder"] not in resolved_folders:
                resolved_folders[entry["folder"]] = resolve_arrow_path(entry["folder"])
            file_system, path = resolved_folders[entry["folder"]]
            with file_system.open_input_stream(
                f"{path}/{entry['file_name']}"
            ) as stream:
                return stream.read()

        with ThreadPoolExecutor(_OPEN_FILES) as pool:
            for entries in batched(
                (entry for batch in batches for entry in batch.to_pylist()),
                _FILES_PER_BATCH,
            ):
                names = [entry["file_name"] for entry in entries]
                yield pa.record_batch(
                    {"file_name": names, "content": list(pool.map(read_file, entries))}
                )

    return manifest.select("folder", "file_name").mapInArrow(
        read_partition, schemas.MATCH_FILES
    )


def resolve_match_source(spark: SparkSession, data_dir: str) -> str:
    """Return the ``match_files`` table path, or ``data_dir`` itself if it has raw files and no such table."""
    match_files_path = table_path(data_dir, "match_files")
    is_raw = not storage.exists(
        spark, match_files_path
    ) and storage.has_entry_with_suffix(spark, data_dir, MATCH_SUFFIX)
    return data_dir if is_raw else match_files_path


def load_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw matches from the source that ``resolve_match_source`` returns for ``data_dir``."""
    return read_raw_matches(spark, resolve_match_source(spark, data_dir))


def read_raw_matches(
    spark: SparkSession, source: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read the matches in ``source`` as ``(match_id, content)``, partitioned for parallel parsing."""
    matches = with_match_id(read_match_files(spark, source, manifest))
    return ensure_min_partitions(matches) if is_file_table(source) else matches


def read_drops(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of match file drops as ``(match_id, drop_id, issued_at, content)``."""
    return ensure_min_partitions(
        with_match_id(read_table(spark, path, schemas.MATCH_FILE_DROPS))
    )


def with_match_id(files: DataFrame) -> DataFrame:
    """Filter to match files and replace ``file_name`` with ``match_id``, the name without ``.csv``."""
    name = F.col("file_name")
    match_id = F.left(name, F.length(name) - len(MATCH_SUFFIX))
    return (
        files.filter(name.endswith(MATCH_SUFFIX))
        .select(match_id.alias("match_id"), "*")
        .drop("file_name")
    )


def file_name(match_id: Column | str) -> Column:
    """Return the source file name for a match id."""
    return F.concat(match_id, F.lit(MATCH_SUFFIX))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to keep the cluster busy; otherwise return it unchanged.

    Match files compress tenfold, so a table that Spark reads in one task can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def is_file_table(source: str) -> bool:
    """Return whether ``source`` refers to a Parquet table of files rather than raw files."""
    return str(source).rstrip("/").endswith(".parquet")
