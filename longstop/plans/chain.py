"""Resumable end-to-end pipeline from raw files to validated features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.functions.digest import table_digest
from longstop.plans.features import FeaturePaths, run_features, run_validation
from longstop.plans.ingest import IngestPaths, ingest_files
from longstop.sources import storage
from longstop.sources.match_files import (
    is_file_table,
    list_match_files,
    read_raw_matches,
)

log = logging.getLogger(__name__)


def run_pipeline(
    spark: SparkSession, source: str, output_dir: str, corrected: bool = False
) -> DataFrame:
    """Ingest ``source``, build the features from the written base tables, and return their validation report.

    When a stage completes, each of its tables gets a marker file with a digest of the raw files'
    names, sizes and modification times. Reruns skip the leading stages whose tables all have the
    current marker. Overwriting a table removes its marker, so partial or stale output is never reused.
    """
    manifest = (
        None
        if is_file_table(source)
        else storage.materialize(list_match_files(spark, source), "manifest")
    )
    source_files = _list_part_files(spark, source) if manifest is None else manifest
    digest = source_files.agg(table_digest(*source_files.columns)).first()[0]
    marker_name = f"_BUILT_FROM_{digest}{'_corrected' if corrected else ''}"
    base_paths = IngestPaths.under(output_dir)
    feature_paths = FeaturePaths.under(output_dir)
    stages = [
        (
            base_paths,
            lambda: ingest_files(
                read_raw_matches(spark, source, manifest), output_dir, corrected
            ),
        ),
        (feature_paths, lambda: run_features(spark, output_dir)),
    ]

    def is_up_to_date(path: str) -> bool:
        return storage.is_complete(spark, path) and storage.exists(
            spark, storage.join(path, marker_name)
        )

    needs_rebuild = False
    for output_paths, run_stage in stages:
        needs_rebuild = needs_rebuild or not all(map(is_up_to_date, output_paths))
        if not needs_rebuild:
            log.info("Up to date: %s", ", ".join(output_paths))
            continue
        run_stage()
        for path in output_paths:
            storage.write_text(spark, storage.join(path, marker_name), "")
    return run_validation(spark, feature_paths)


def _list_part_files(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No match files at {path}")
    part_files = spark.read.format("binaryFile").load(
        str(path), recursiveFileLookup="true"
    )
    return part_files.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified")
    )
