"""Jobs that ingest raw match files and export deliveries in source order."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longstop import schemas
from longstop.ingest import as_feed
from longstop.ingest.deliveries import build_deliveries, normalize_deliveries, rejects
from longstop.ingest.parser import parse_files, summarize_files
from longstop.operators.actions import run_concurrently
from longstop.operators.ordered import OrderedGroups, exclusive_running_sum
from longstop.sources import storage
from longstop.sources.match_files import file_name, read_raw_matches, read_match_files
from longstop.sources.tables import save, table_path, write_table

log = logging.getLogger(__name__)


class IngestPaths(NamedTuple):
    """Output table paths for the ingest job."""

    matches: str
    deliveries: str
    rejects: str

    @classmethod
    def under(cls, folder: str) -> IngestPaths:
        return cls(*(table_path(folder, name) for name in cls._fields))


def run_ingest(
    spark: SparkSession, source: str, output_dir: str, corrected: bool = False
) -> IngestPaths:
    """Ingest raw match files, overwriting the ``deliveries``, ``matches`` and ``rejects`` tables.

    ``source`` is a flat directory of ``*.csv`` files, a single CSV file, or a Parquet table of files.
    With ``corrected``, extras don't count as wickets and only a method record sets the rain (DLS) flag.
    """
    return ingest_files(read_raw_matches(spark, source), output_dir, corrected)


def ingest_files(
    files: DataFrame, output_dir: str, corrected: bool = False
) -> IngestPaths:
    """Ingest match files already loaded as a DataFrame. See ``run_ingest``.

    Parsed deliveries are written directly to their table. The two small tables come from a
    cheaper pass that produces one row per file, so no caching or shuffle is needed.
    """

    def save_matches_and_rejects() -> int:
        summaries = storage.materialize(
            summarize_files(files, corrected).drop("delivery_rows"), "file-summaries"
        )
        save(summaries, output_dir, "matches")
        return save(rejects(summaries), output_dir, "rejects").count()

    _, reject_count = run_concurrently(
        files.sparkSession,
        lambda: save(build_deliveries(files, corrected), output_dir, "deliveries"),
        save_matches_and_rejects,
    )
    paths = IngestPaths.under(output_dir)
    if reject_count:
        log.warning(
            "Skipped or repaired %d lines and files; they are listed in %s",
            reject_count,
            paths.rejects,
        )
    return paths


def run_feed_ingest(spark: SparkSession, source: str, output_dir: str) -> None:
    """Ingest raw match files into the feed tables: ``ball_records``, ``match_sheets`` and ``squad_records``."""
    files = read_raw_matches(spark, source)
    run_concurrently(
        spark,
        lambda: save(as_feed.ball_records(files), output_dir, "ball_records"),
        lambda: save(as_feed.match_sheets(files), output_dir, "match_sheets"),
        lambda: save(as_feed.squad_records(files), output_dir, "squad_records"),
    )
    log.warning(
        "Match files don't tell when a ball was bowled: rolling form, scoring windows and sessions need that."
    )


def compact_files(spark: SparkSession, source: str, output_dir: str) -> None:
    """Compact a directory of match files into the ``match_files`` table, which is far cheaper to list and read."""
    storage.require_distinct_paths(spark, source, table_path(output_dir, "match_files"))
    save(read_match_files(spark, source), output_dir, "match_files")


def export_in_order(
    spark: SparkSession, source: str, path: str, corrected: bool = False
) -> DataFrame:
    """Write the deliveries sorted by file name and line number, with a 1-based global ``position``.

    Reading the Parquet files by part number preserves this order. Each source file's start offset
    is computed from per-file row counts, and whole files are range-partitioned by offset before
    parsing, so delivery rows are never shuffled or cached.
    """
    files = read_raw_matches(spark, source)
    row_counts = summarize_files(files).select(
        "match_id", "delivery_rows", F.lit(0).alias("archive")
    )
    row_counts = storage.materialize(row_counts, "file-sizes")
    file_order = OrderedGroups.measured(
        row_counts, ["archive"], [file_name("match_id")]
    )
    offsets = file_order.annotate(
        row_counts, start=exclusive_running_sum("delivery_rows")
    ).select("match_id", "start")
    partitioned_files = files.join(offsets, "match_id").repartitionByRange("start")
    deliveries = normalize_deliveries(
        parse_files(partitioned_files, corrected, "start"), "line_no", "start"
    )
    position = F.col("start") + F.row_number().over(
        Window.partitionBy("start").orderBy("line_no")
    )
    columns = (
        position.alias("position"),
        "match_id",
        "line_no",
        *schemas.DELIVERIES.names[1:],
    )
    return write_table(deliveries.select(*columns), path)
