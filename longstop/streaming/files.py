"""Streaming jobs over whole match files. Each micro-batch reuses the batch jobs' transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from longstop import schemas
from longstop.drops.versions import (
    get_latest_versions,
    get_files_for_versions,
    filter_newer_versions,
)
from longstop.features.core import match_features
from longstop.ingest.deliveries import build_deliveries
from longstop.ingest.parser import summarize_files
from longstop.sources import storage
from longstop.sources.match_files import (
    is_file_table,
    list_match_files,
    ensure_min_partitions,
    read_file_contents,
    with_match_id,
)
from longstop.sources.revisions import VersionedTable
from longstop.sources.tables import empty_table, table_path, write_table
from longstop.streaming.runtime import start, stream_table

_BATCH = "batch="
# Maximum files per core in each micro-batch when processing a directory's backlog.
_FILES_PER_CORE = 5000
LIVE_MATCH_FEATURES = schemas.extend(schemas.MATCH_FEATURES, drop_id=schemas.LONG)


def ingest_arrivals(
    spark: SparkSession,
    source: str,
    output_dir: str,
    every: str | None = None,
    corrected: bool = False,
) -> None:
    """Ingest new match files from a directory or a ``*.parquet`` table, polling at interval ``every`` if set.

    For a directory, new file names are appended to the ``arrivals`` manifest, which the stream reads.
    This ensures that empty files and files Spark treats as hidden are also ingested, regardless of age.
    """
    if is_file_table(source):
        start_ingest(
            stream_table(spark, source, schemas.MATCH_FILES),
            output_dir,
            every,
            corrected,
        ).awaitTermination()
        return
    num_cores = spark.sparkContext.defaultParallelism
    manifest_path = table_path(output_dir, "arrivals")
    _record_new_files(spark, source, manifest_path)
    manifest = stream_table(
        spark, manifest_path, schemas.MANIFEST, files_per_batch=num_cores
    )
    query = start_ingest(
        read_file_contents(manifest.repartition(num_cores, "file_name")),
        output_dir,
        every,
        corrected,
    )
    try:
        while every and not query.awaitTermination(_interval_to_seconds(spark, every)):
            _record_new_files(spark, source, manifest_path)
        query.awaitTermination()
    finally:
        query.stop()


def start_ingest(
    files: DataFrame, output_dir: str, every: str | None = None, corrected: bool = False
) -> StreamingQuery:
    """Append each match file of a stream to the ``deliveries`` and ``matches`` tables, exactly once."""
    if storage.is_complete(files.sparkSession, table_path(output_dir, "deliveries")):
        raise ValueError(
            f"{output_dir} holds the output of a batch ingest, which a stream can't append to."
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch size scales with the core count, so more partitions than cores would only produce small files.
        batch_files = ensure_min_partitions(
            with_match_id(batch_df).coalesce(
                batch_df.sparkSession.sparkContext.defaultParallelism
            )
        )
        matches = summarize_files(batch_files, corrected).select(*schemas.MATCHES.names)
        write_table(
            build_deliveries(batch_files, corrected),
            _batch_output_path(output_dir, "deliveries", batch_id),
        )
        write_table(matches, _batch_output_path(output_dir, "matches", batch_id))

    return start(files, output_dir, append_batch, every)


def read_ingested(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read matches and deliveries from the batches committed to both tables. Safe while the stream is running."""
    batch_ids = storage.list_folder_numbers(
        spark, table_path(output_dir, "matches"), _BATCH
    )
    if batch_ids and not storage.is_complete(
        spark, _batch_output_path(output_dir, "matches", batch_ids[-1])
    ):
        batch_ids.pop()

    def read_committed_batches(name: str) -> DataFrame:
        batch_paths = [
            _batch_output_path(output_dir, name, batch_id) for batch_id in batch_ids
        ]
        schema = schemas.TABLES[name]
        return (
            spark.read.schema(schema).parquet(*batch_paths)
            if batch_paths
            else empty_table(spark, schema)
        )

    return read_committed_batches("matches"), read_committed_batches("deliveries")


def start_match_features(
    drops: DataFrame, output_dir: str, every: str | None = None, corrected: bool = False
) -> StreamingQuery:
    """Upsert or delete matches in the feature table as file drops arrive, in any order.

    The latest version of every match is also stored, including withdrawn matches, so that a
    late-arriving older version is skipped without being parsed.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_table, versions_table = _open_feature_tables(
            batch_df.sparkSession, output_dir
        )
        batch_files = ensure_min_partitions(with_match_id(batch_df))
        batch_versions = get_latest_versions(batch_files)
        new_versions = versions_table.commit(
            batch_id,
            filter_newer_versions(
                batch_versions,
                versions_table.lookup(batch_versions.select("match_id"), batch_id - 1),
            ),
        )
        files = get_files_for_versions(batch_files, new_versions)
        features = match_features(
            summarize_files(files, corrected), build_deliveries(files, corrected)
        )
        features_table.commit(
            batch_id, features.join(new_versions, "match_id"), replaced=new_versions
        )

    return start(drops, output_dir, upsert_batch, every)


def read_match_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of the table maintained by ``start_match_features``."""
    features_table, _ = _open_feature_tables(spark, output_dir)
    return features_table.read()


def _open_feature_tables(
    spark: SparkSession, output_dir: str
) -> tuple[VersionedTable, VersionedTable]:
    return tuple(
        VersionedTable(
            spark,
            storage.join(output_dir, name),
            schema,
            ["match_id"],
            keeps_history=False,
        )
        for name, schema in (
            ("match_features", LIVE_MATCH_FEATURES),
            ("issues", schemas.ISSUES),
        )
    )


def _record_new_files(spark: SparkSession, source: str, arrivals: str) -> None:
    """Append file names missing from the manifest. If a write is interrupted, the next call adds the rest."""
    new_files = list_match_files(spark, source)
    if storage.exists(spark, arrivals):
        new_files = new_files.join(
            spark.read.schema(schemas.MANIFEST).parquet(arrivals),
            "file_name",
            "left_anti",
        )
        if new_files.isEmpty():
            return
    new_files.write.option("maxRecordsPerFile", _FILES_PER_CORE).parquet(
        arrivals, "append"
    )


def _interval_to_seconds(spark: SparkSession, interval: str) -> int:
    return max(
        1, round(spark.sql(f"SELECT INTERVAL '{interval}'").first()[0].total_seconds())
    )


def _batch_output_path(output_dir: str, name: str, batch_id: int) -> str:
    return storage.join(table_path(output_dir, name), f"{_BATCH}{batch_id}")
