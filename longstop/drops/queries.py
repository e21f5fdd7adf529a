"""Jobs that process the ``match_file_drops`` table. None of them modifies the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.drops import versions
from longstop.drops.merge import Amendments, refresh_player_table
from longstop.features.core import player_features
from longstop.operators.actions import run_concurrently
from longstop.sources import storage
from longstop.sources.match_files import read_drops
from longstop.sources.tables import load, load_deliveries, save, table_path


def merge_file_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, corrected and withdrawn files into a copy of the archive, and return its deliveries."""
    output_dir = output_dir or storage.new_temp_path(spark, "merge")
    _, deliveries = _merge_drops(spark, data_dir, output_dir).publish(
        data_dir, output_dir
    )
    return deliveries


def refresh_player_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the saved player features from the file drops and report which players changed."""
    output_dir = output_dir or storage.new_temp_path(spark, "refresh")
    base_deliveries = load_deliveries(spark, data_dir)

    def load_or_build_players() -> DataFrame:
        if storage.is_complete(spark, table_path(output_dir, "player_features")):
            return load(spark, output_dir, "player_features")
        return save(player_features(base_deliveries), output_dir, "player_features")

    store, base_players = run_concurrently(
        spark, lambda: _merge_drops(spark, data_dir, output_dir), load_or_build_players
    )
    return refresh_player_table(
        store,
        base_deliveries,
        base_players,
        storage.join(output_dir, "refreshed_players"),
    )


def file_drop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by counting the deliveries it would add and remove for each match with a file drop."""
    return versions.preview_changes(
        load_deliveries(spark, data_dir), _load_drops(spark, data_dir)
    )


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each match with a file drop, including validity periods and totals."""
    return versions.build_version_history(_load_drops(spark, data_dir))


def _load_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_drops(spark, table_path(data_dir, "match_file_drops"))


def _merge_drops(spark: SparkSession, data_dir: str, output_dir: str) -> Amendments:
    store = Amendments(spark, storage.join(output_dir, "amendments"))
    store.merge(_load_drops(spark, data_dir))
    return store
