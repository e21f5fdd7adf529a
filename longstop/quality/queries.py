"""Data quality checks for the match archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.features.core import build_feature_tables, match_features
from longstop.quality import drift, inspection
from longstop.sources.tables import load_base_tables, load_deliveries


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check natural key uniqueness in the deliveries table and the three feature tables."""
    matches, deliveries = load_base_tables(spark, data_dir)
    return inspection.check_key_uniqueness(
        {**build_feature_tables(matches, deliveries), "deliveries": deliveries}
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the two base tables and the three feature tables derived from them."""
    matches, deliveries = load_base_tables(spark, data_dir)
    return inspection.count_table_rows(
        {
            "matches": matches,
            "deliveries": deliveries,
            **build_feature_tables(matches, deliveries),
        }
    )


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the two base tables, e.g. after a load was interrupted between writes."""
    return inspection.reconcile(*load_base_tables(spark, data_dir))


def match_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's match features with all prior years and flag drift that warrants review or retraining."""
    return drift.compute_feature_drift(
        match_features(*load_base_tables(spark, data_dir))
    )


def profile_stored_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and the value range for each column of the deliveries table."""
    return inspection.profile_table(load_deliveries(spark, data_dir))
