"""Individual steps of the feature job, for tracing how a feature is derived from the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.features import core
from longstop.sources.storage import require_distinct_paths
from longstop.sources.tables import load_base_tables, load_deliveries, save


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored deliveries with their declared schema."""
    return load_deliveries(spark, data_dir)


def sink_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the stored deliveries into another folder, and return the copy."""
    if output_dir:
        require_distinct_paths(spark, data_dir, output_dir)
    return save(load_deliveries(spark, data_dir), output_dir, "deliveries")


def filter_in_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-play deliveries used to compute features."""
    return core.filter_in_play_deliveries(load_deliveries(spark, data_dir))


def match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, wickets and balls per match, including matches missing from the matches table."""
    return core.aggregate_match_totals(load_deliveries(spark, data_dir))


def overs_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add overs and run rate to the match totals."""
    return core.with_overs_and_run_rate(match_totals(spark, data_dir))


def join_matches_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match feature table without writing it."""
    return core.match_features(*load_base_tables(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, wickets and balls per innings."""
    return core.innings_totals(load_deliveries(spark, data_dir))


def batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs and balls per batter, including blank names."""
    return core.aggregate_batting_totals(load_deliveries(spark, data_dir))


def bowling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wickets and balls per bowler, including blank names."""
    return core.aggregate_bowling_totals(load_deliveries(spark, data_dir))


def join_batting_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting and bowling totals per player, including blank names."""
    return core.aggregate_player_totals(load_deliveries(spark, data_dir))


def filter_blank_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting and bowling totals per player, excluding blank names."""
    return core.drop_blank_players(join_batting_bowling(spark, data_dir))


def sort_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted player feature table without writing it."""
    return core.player_features(load_deliveries(spark, data_dir))
