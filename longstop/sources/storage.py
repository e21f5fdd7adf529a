"""Path utilities for any Hadoop-compatible file system, and scratch space shared by all executors."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_open_scopes: list[list[str]] = []
_owned_folders: set[str] = set()


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URL."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def has_entry_with_suffix(spark: SparkSession, path: str, suffix: str) -> bool:
    """Return whether a file's name, or any name in a folder, ends in ``suffix``. Listing stops at the first match."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if entries.next().getPath().getName().endswith(suffix):
            return True
    return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether Spark finished writing the table at ``path``, based on its ``_SUCCESS`` marker."""
    return exists(spark, join(path, SUCCESS_MARKER))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_distinct_paths(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    """Raise ``ValueError`` if the paths are the same, since the job would overwrite its input before reading it."""
    if qualify_path(spark, input_dir) == qualify_path(spark, output_dir):
        raise ValueError(
            f"The tables in {input_dir} can't be replaced while they are read. Choose another folder."
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def list_folder_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return, in ascending order, each number N for which ``folder`` has an entry named ``prefix`` + N."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(
        int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdecimal()
    )


def find_latest_complete(spark: SparkSession, folder: str, prefix: str) -> int | None:
    """Return the highest number from ``list_folder_numbers`` whose table is fully written, or ``None``."""
    numbers = reversed(list_folder_numbers(spark, folder, prefix))
    return next(
        (n for n in numbers if is_complete(spark, join(folder, f"{prefix}{n}"))), None
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The working folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="longstop-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    path = join(
        get_shared_folder(spark),
        "longstop",
        spark.sparkContext.applicationId,
        f"{label}-{uuid.uuid4().hex}",
    )
    for scope_paths in _open_scopes:
        scope_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this process created inside the block.

    Results are read lazily from these folders, so write out anything needed afterwards before the block ends.
    """
    scope_paths: list[str] = []
    _open_scopes.append(scope_paths)
    try:
        yield
    finally:
        _open_scopes.pop()
        for path in scope_paths:
            _remove_owned_folder(spark, path)


class Checkpoints:
    """Parquet checkpoints of a computation's successive states, stored in the shared folder.

    Writing a table truncates the lineage, survives executor loss and, unlike ``DataFrame.checkpoint``,
    gives Spark accurate size statistics for planning the next join.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_temp_path(spark, label)
        self._saved = 0

    def save(self, state: DataFrame, rows_per_file: int | None = None) -> DataFrame:
        """Checkpoint ``state`` and read it back. The previous checkpoint is deleted."""
        self._saved += 1
        path = join(self._folder, str(self._saved))
        writer = (
            state.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else state.write
        )
        writer.parquet(path)
        if self._saved > 1:
            _remove_owned_folder(self._spark, join(self._folder, str(self._saved - 1)))
        return self._spark.read.schema(state.schema).parquet(path)

    def save_and_measure(
        self, state: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``state`` and compute aggregate metrics over it in the same pass."""
        observation = Observation()
        saved = self.save(
            state.observe(
                observation, *(expr.alias(name) for name, expr in measures.items())
            )
        )
        return saved, observation.get


def materialize(
    rows: DataFrame, label: str, rows_per_file: int | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so that several steps can reuse the result."""
    return Checkpoints(rows.sparkSession, label).save(rows, rows_per_file)


def register_owned_folder(spark: SparkSession, path: str) -> None:
    """Register a folder this run will create, so ``remove_if_owned`` can delete it. Existing paths are ignored."""
    if not exists(spark, path):
        _owned_folders.add(path)


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder only if this run registered it with ``register_owned_folder``."""
    if path in _owned_folders:
        _owned_folders.remove(path)
        _remove_owned_folder(spark, path)


def _remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
