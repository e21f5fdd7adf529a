"""Entry points that run the batch jobs on a data directory. Each returns its output or a report on it.

If ``output_dir`` is omitted, tables are written to a new subdirectory of the shared working directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.plans.backfill import read_backfill, run_backfill
from longstop.plans.chain import run_pipeline
from longstop.plans.ingest import export_in_order, run_ingest
from longstop.quality.inspection import compute_control_totals
from longstop.sources.match_files import resolve_match_source
from longstop.sources.storage import new_temp_path
from longstop.sources.tables import load, table_path


def ingest_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw files and return the deliveries table."""
    return load(spark, _ensure_ingested(spark, data_dir, output_dir), "deliveries")


def ingest_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw files and return the matches table."""
    return load(spark, _ensure_ingested(spark, data_dir, output_dir), "matches")


def ingest_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest with corrected wicket and rain (DLS) flags, and return the deliveries table."""
    return load(
        spark,
        _ensure_ingested(spark, data_dir, output_dir, corrected=True),
        "deliveries",
    )


def export_ordered_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deliveries sorted by file name and line number, with a global ``position``."""
    path = table_path(
        output_dir or new_temp_path(spark, "export"), "ordered_deliveries"
    )
    return export_in_order(spark, resolve_match_source(spark, data_dir), path)


def raw_files_to_validated_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline and return the match features, flagging whether all feature tables passed validation."""
    output_dir = output_dir or new_temp_path(spark, "chain")
    all_valid = (
        run_pipeline(spark, resolve_match_source(spark, data_dir), output_dir)
        .agg(F.bool_and("ok"))
        .first()[0]
    )
    return load(spark, output_dir, "match_features").withColumn(
        "all_valid", F.lit(all_valid)
    )


def backfill_innings_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the missing year partitions of the innings features and return the full table."""
    path = table_path(output_dir or new_temp_path(spark, "backfill"), "innings_by_year")
    run_backfill(spark, data_dir, path)
    return read_backfill(spark, path)


def _ensure_ingested(
    spark: SparkSession, data_dir: str, output_dir: str | None, corrected: bool = False
) -> str:
    output_dir = output_dir or new_temp_path(spark, "ingest")
    run_ingest(spark, resolve_match_source(spark, data_dir), output_dir, corrected)
    return output_dir
