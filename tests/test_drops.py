"""Tests for merging file drops: batching, idempotency and failure recovery."""

import pytest
from pyspark.sql import functions as F

from longstop import schemas
from longstop.drops.merge import Amendments, read_current_players, refresh_player_table
from longstop.drops.sql import WITH_CURRENT_DROPS
from longstop.features.core import player_features
from longstop.sources.match_files import read_drops
from longstop.sources.revisions import VersionedTable
from longstop.sources.tables import load_deliveries
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    inject_failure,
)


@pytest.fixture
def drops(spark, odd_dir):
    return read_drops(spark, f"{odd_dir}/match_file_drops.parquet")


def test_merge_tolerates_out_of_order_batches_failures_and_replays(
    spark, odd_dir, drops, tmp_path
):
    revision_store = Amendments(spark, tmp_path / "amendments")
    stored_df = load_deliveries(spark, odd_dir)
    players_path = str(tmp_path / "players")
    first_batch, second_batch, third_batch = (
        drops.filter(F.col("drop_id") % 3 == remainder) for remainder in (2, 0, 1)
    )

    revision_store.merge(first_batch)
    refresh_player_table(
        revision_store, stored_df, player_features(stored_df), players_path
    )
    rows_after_first_batch = collect_sorted_rows(
        revision_store.amended("deliveries", stored_df)
    )
    fail_before_last_commit = inject_failure(
        VersionedTable,
        "commit",
        when=lambda table, *_, **__: table.path.endswith("issues"),
    )
    with fail_before_last_commit, pytest.raises(Stopped):
        revision_store.merge(third_batch)
    assert (
        collect_sorted_rows(revision_store.amended("deliveries", stored_df))
        == rows_after_first_batch
    )
    revision_store.merge(second_batch)
    assert revision_store.merge(third_batch) == revision_store.merge(drops) == 3

    matches_df, deliveries_df = revision_store.publish(odd_dir, tmp_path / "published")
    assert_matches_sql(deliveries_df, "merge_file_drops", odd_dir)
    merged_matches_sql = "FROM stored_matches ANTI JOIN current_drops USING (match_id) UNION ALL FROM ingested_matches"
    assert_same_rows(
        matches_df, run_sql(WITH_CURRENT_DROPS + merged_matches_sql, odd_dir)
    )

    refresh_player_table(
        revision_store, stored_df, player_features(stored_df), players_path
    )
    rerun_df = refresh_player_table(
        revision_store, stored_df, player_features(stored_df), players_path
    )
    assert {row.change for row in rerun_df.collect()} == {"unchanged"}
    assert_same_rows(
        read_current_players(spark, players_path), player_features(deliveries_df)
    )


def test_publish_rejects_overwriting_source_archive(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError):
        Amendments(spark, tmp_path).publish(odd_dir, odd_dir + "/")


def test_versioned_table_upserts_and_deletes_by_key_across_rollups(spark, tmp_path):
    schema = schemas.make_schema(key=schemas.INT, value=schemas.INT)
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], rollup_every=2)
    assert table.read().count() == 0

    state, expected_snapshots = {}, []
    for revision, change in enumerate(
        [{1: [1, 1], 2: [2]}, {1: [3]}, {2: [], 3: [4]}, {}, {2: [5, 6], 1: []}]
    ):
        rows = [(key, value) for key, values in change.items() for value in values]
        table.commit(
            revision,
            spark.createDataFrame(rows, schema),
            spark.createDataFrame(zip(change), "key int"),
        )
        state |= change
        expected_snapshots.append(
            sorted((key, value) for key, values in state.items() for value in values)
        )

    (tmp_path / "revision=5").mkdir()
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "rollup=3",
        "revision=4",
    }
    assert collect_sorted_rows(
        table.lookup(spark.createDataFrame([(1,), (2,)], "key int"), as_of=3)
    ) == [(1, 3)]
    assert collect_sorted_rows(table.read()) == expected_snapshots[-1]
    with pytest.raises(ValueError, match="already past"):
        table.commit(0, table.read())
    assert [
        collect_sorted_rows(table.read(as_of)) for as_of in range(5)
    ] == expected_snapshots


def test_null_key_or_missing_revision_raises(spark, tmp_path):
    schema = schemas.make_schema(key=schemas.INT)
    table = VersionedTable(spark, str(tmp_path), schema, ["key"])
    with pytest.raises(Exception, match="Null key"):
        table.commit(0, spark.createDataFrame([(None,)], schema))
    table.commit(1, spark.createDataFrame([(1,)], schema))
    with pytest.raises(FileNotFoundError, match="Revision 0"):
        table.read()


def test_lookup_prunes_buckets_and_compacted_revisions_expire(spark, tmp_path):
    schema = schemas.make_schema(name=schemas.STRING, value=schemas.INT)
    table = VersionedTable(
        spark,
        str(tmp_path),
        schema,
        ["name"],
        rollup_every=2,
        buckets=8,
        keeps_history=False,
    )
    # Simulate an incomplete revision left by an earlier run.
    (tmp_path / "revision=0").mkdir()
    for revision in range(7):
        table.commit(
            revision,
            spark.createDataFrame(
                [("all", revision), (f"only {revision}", revision)], schema
            ),
        )

    expected_dirs = {
        "revision=0",
        "rollup=3",
        "revision=4",
        "revision=5",
        "rollup=5",
        "revision=6",
    }
    assert {path.name for path in tmp_path.iterdir()} == expected_dirs
    assert table.read().count() == 8
    result_df = table.lookup(spark.createDataFrame([("all",)], "name string"), as_of=6)
    assert (
        collect_sorted_rows(result_df) == [("all", 6)]
        and len({path.split("/")[-2] for path in result_df.inputFiles()}) == 1
    )
