"""Per-table validation steps that run before any output is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.features import core
from longstop.operators.actions import union_all
from longstop.quality import validation
from longstop.sources.tables import (
    resolve_base_table_path,
    load_base_tables,
    load_deliveries,
    read_table,
)


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both base tables are non-empty and have exactly the columns the feature job expects."""
    tables = {
        name: read_table(spark, resolve_base_table_path(spark, data_dir, name))
        for name in ("matches", "deliveries")
    }
    return union_all(validation.check_table(df, name) for name, df in tables.items())


def validate_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match features from the archive and return their validation report."""
    return validation.validate_match_features(
        core.match_features(*load_base_tables(spark, data_dir))
    )


def validate_innings_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the innings features from the archive and return their validation report."""
    return validation.validate_innings_features(
        core.innings_features(load_deliveries(spark, data_dir))
    )


def validate_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player features from the archive and return their validation report."""
    return validation.validate_player_features(
        core.player_features(load_deliveries(spark, data_dir))
    )
