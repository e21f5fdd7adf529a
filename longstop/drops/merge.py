"""Merge file drops into the archive and incrementally refresh the player features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop import schemas
from longstop.drops.versions import (
    get_latest_versions,
    get_files_for_versions,
    filter_newer_versions,
)
from longstop.features.core import (
    PLAYER_TOTAL_COLUMNS,
    explode_by_role,
    filter_in_play_deliveries,
    drop_blank_players,
    sum_columns,
)
from longstop.ingest.deliveries import build_deliveries
from longstop.ingest.parser import summarize_files
from longstop.operators.actions import run_concurrently
from longstop.operators.joins import salted_join
from longstop.sources import storage
from longstop.sources.revisions import VersionedTable
from longstop.sources.tables import (
    empty_table,
    load_base_tables,
    read_table,
    save,
    write_table,
)

# Revision of the original archive, before any merge.
BASE_REVISION = 0
_REVISION_PREFIX = "revision="
_TABLE_SCHEMAS = {
    "deliveries": schemas.DELIVERIES,
    "matches": schemas.MATCHES,
    "issues": schemas.extend(schemas.ISSUES, merged_in=schemas.LONG),
}


class Amendments:
    """Versioned store of the matches added, replaced or withdrawn by file drops, kept separate from the archive.

    A merge parses and writes only the incoming files and never modifies the base tables. Revisions
    are applied to the base tables at read time (merge-on-read), or materialized with ``publish``.

    The ``issues`` table tracks the version of every merged match, including withdrawn ones, so merges
    are idempotent and independent of batching. It is written last and acts as the commit marker.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._tables = {
            name: VersionedTable(
                spark,
                storage.join(folder, name),
                schema,
                ["match_id"],
                first_revision=BASE_REVISION + 1,
            )
            for name, schema in _TABLE_SCHEMAS.items()
        }

    def revision(self) -> int:
        """Return the current revision: the number of committed merges that made changes."""
        return max(self._tables["issues"].last_revision(), BASE_REVISION)

    def merge(self, drops: DataFrame, corrected: bool = False) -> int:
        """Merge the drops that are newer than the versions already merged and return the resulting revision."""
        current_revision = self.revision()
        new_versions = get_latest_versions(drops)
        if current_revision != BASE_REVISION:
            new_versions = filter_newer_versions(
                new_versions, self._tables["issues"].read(current_revision)
            )
        new_versions = storage.materialize(new_versions, "issues")
        if new_versions.isEmpty():
            return current_revision
        next_revision = current_revision + 1
        files = get_files_for_versions(drops, new_versions)
        deliveries = build_deliveries(files, corrected)
        run_concurrently(
            self._spark,
            lambda: self._tables["deliveries"].commit(
                next_revision, deliveries, replaced=new_versions
            ),
            lambda: self._tables["matches"].commit(
                next_revision, summarize_files(files, corrected), replaced=new_versions
            ),
        )
        self._tables["issues"].commit(
            next_revision, new_versions.withColumn("merged_in", F.lit(next_revision))
        )
        return next_revision

    def changed_matches(self, after_revision: int, as_of: int) -> DataFrame:
        """Return the ids of matches changed between ``after_revision`` (exclusive) and ``as_of`` (inclusive)."""
        return (
            self._tables["issues"]
            .read(as_of)
            .filter(F.col("merged_in") > after_revision)
            .select("match_id")
        )

    def amended(
        self, table_name: str, base_df: DataFrame, as_of: int | None = None
    ) -> DataFrame:
        """Apply revisions up to ``as_of`` (default: latest) to the base ``deliveries`` or ``matches`` table."""
        as_of = self.revision() if as_of is None else as_of
        if as_of == BASE_REVISION:
            return base_df
        # Deliveries can be skewed on match_id, so salt that join. The matches table has only one row per match.
        changed_ids = self.changed_matches(BASE_REVISION, as_of)
        join_keys = ["match_id"]
        if table_name == "deliveries":
            unchanged_df = salted_join(base_df, changed_ids, join_keys, "left_anti")
        else:
            unchanged_df = base_df.join(changed_ids, join_keys, "left_anti")
        return unchanged_df.unionByName(self._tables[table_name].read(as_of))

    def publish(self, archive_dir: str, output_dir: str) -> list[DataFrame]:
        """Write the amended archive as plain base tables to another folder, and return matches and deliveries."""
        storage.require_distinct_paths(self._spark, archive_dir, output_dir)
        matches, deliveries = load_base_tables(self._spark, archive_dir)
        as_of = self.revision()
        return run_concurrently(
            self._spark,
            lambda: save(
                self.amended("matches", matches, as_of), output_dir, "matches"
            ),
            lambda: save(
                self.amended("deliveries", deliveries, as_of), output_dir, "deliveries"
            ),
        )


def refresh_player_table(
    store: Amendments, base_deliveries: DataFrame, base_players: DataFrame, folder: str
) -> DataFrame:
    """Incrementally refresh the player features to the latest revision, with each player's change type in ``change``.

    ``base_players`` is the player table built from ``base_deliveries``. Each refresh starts from the
    latest snapshot under ``folder`` and writes a new one named after its revision. It subtracts the
    old contributions of the changed matches and adds the new ones, so a repeated or restarted
    refresh never double-counts.
    """
    spark = base_deliveries.sparkSession
    target_revision = store.revision()
    start_revision = _get_last_refresh_revision(spark, folder)
    old_players = (
        base_players
        if start_revision == BASE_REVISION
        else read_current_players(spark, folder)
    )
    if start_revision == target_revision:
        return old_players.withColumn("change", F.lit("unchanged"))
    changed_ids = store.changed_matches(start_revision, target_revision)

    def compute_deltas(base_df: DataFrame, as_of: int, sign: int) -> DataFrame:
        balls = store.amended("deliveries", base_df, as_of).join(
            changed_ids, "match_id", "left_semi"
        )
        return explode_by_role(filter_in_play_deliveries(balls)).withColumns(
            {name: sign * F.col(name) for name in PLAYER_TOTAL_COLUMNS}
        )

    # All new rows for the changed matches are in the revision store, so the archive is scanned only once.
    empty_df = empty_table(spark, schemas.DELIVERIES)
    combined_df = old_players.unionByName(
        compute_deltas(base_deliveries, start_revision, -1)
    ).unionByName(compute_deltas(empty_df, target_revision, 1))
    totals = drop_blank_players(
        combined_df.groupBy("player").agg(*sum_columns(PLAYER_TOTAL_COLUMNS))
    )
    new_players = totals.filter(
        F.col("balls_faced") + F.col("balls_bowled") > 0
    ).orderBy("player")
    return _compare_players(
        old_players,
        write_table(new_players, _get_revision_path(folder, target_revision)),
    )


def read_current_players(spark: SparkSession, folder: str) -> DataFrame:
    """Read the player table written under ``folder`` by the last completed refresh."""
    return read_table(
        spark,
        _get_revision_path(folder, _get_last_refresh_revision(spark, folder)),
        schemas.PLAYER_FEATURES,
    )


def _compare_players(old_players: DataFrame, new_players: DataFrame) -> DataFrame:
    old_totals = F.col("before")
    totals = F.struct(*PLAYER_TOTAL_COLUMNS)
    change_type = (
        F.when(old_totals.isNull(), "inserted")
        .when(F.col("balls_faced").isNull(), "deleted")
        .when(old_totals != totals, "updated")
        .otherwise("unchanged")
    )
    joined = new_players.join(
        old_players.select("player", totals.alias("before")), "player", "full"
    )
    return joined.select(
        "player", *PLAYER_TOTAL_COLUMNS, change_type.alias("change")
    ).fillna(0, PLAYER_TOTAL_COLUMNS)


def _get_last_refresh_revision(spark: SparkSession, folder: str) -> int:
    return (
        storage.find_latest_complete(spark, folder, _REVISION_PREFIX) or BASE_REVISION
    )


def _get_revision_path(folder: str, revision: int) -> str:
    return storage.join(folder, f"{_REVISION_PREFIX}{revision}")
