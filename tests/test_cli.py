"""End-to-end CLI tests, from raw files to reports."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from longstop.catalog import QUERIES
from longstop.cli import main
from longstop.sources.storage import materialize
from tests.helpers import (
    assert_matches_sql,
    make_ball_line,
    make_match_file,
    collect_sorted_rows,
)

ALL_PASS = ["match_features: PASS", "innings_features: PASS", "player_features: PASS"]


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its stdout lines."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.mark.parametrize("loader", ["ingest", "watch"])
def test_builds_and_validates_features_from_raw_files(run, tmp_path, loader):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "1.csv").write_bytes(make_match_file(make_ball_line()))
    run(loader, tmp_path / "raw", tmp_path / "out")
    counts = [line.partition(" in ")[0] for line in run("features", tmp_path / "out")]
    assert counts == [
        "match_features: 1 rows",
        "innings_features: 1 rows",
        "player_features: 2 rows",
    ]
    assert run("validate", tmp_path / "out") == ALL_PASS


def test_failed_checks_do_not_fail_the_run(run, tmp_path):
    (tmp_path / "raw").mkdir()
    assert run("chain", tmp_path / "raw", tmp_path / "out") == [
        line.replace("PASS", "FAIL - table_is_empty") for line in ALL_PASS
    ]


def test_merge_publish_and_backfill(run, spark, odd_dir, tmp_path):
    assert run(
        "merge", f"{odd_dir}/match_file_drops.parquet", tmp_path / "amendments"
    ) == ["revision: 1"]
    run("publish", odd_dir, tmp_path / "amendments", tmp_path / "new")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/new/deliveries.parquet"),
        "merge_file_drops",
        odd_dir,
    )
    assert run("backfill", tmp_path / "new", tmp_path / "years", "--years", 2020) == [
        "years written: 2020"
    ]


def test_train_and_predict(run, small_dir, tmp_path):
    assert run("train", small_dir, tmp_path) == [f"{tmp_path}/match_winner/v1"]
    assert "predicted_winner" in run("predict", small_dir, tmp_path, tmp_path)[1]


def test_audits_and_standings_require_only_raw_files(run, spark, tmp_path):
    (tmp_path / "raw").mkdir()
    header = [
        "info,team,Reds",
        "info,team,Blues",
        "info,event,Cup",
        "info,season,2020",
        "info,eliminator,Blues",
    ]
    for name in ("1.csv", "1 (copy).csv"):
        (tmp_path / "raw" / name).write_bytes(
            make_match_file(*header, make_ball_line())
        )
    for command in ("pack", "feed"):
        run(command, tmp_path / "raw", tmp_path)
    assert QUERIES["duplicate_match_files"](spark, tmp_path).count() == 2
    standings_df = QUERIES["league_standings"](spark, tmp_path).select(
        "team", "points", "net_run_rate"
    )
    assert collect_sorted_rows(standings_df) == [("Blues", 4, -6.0), ("Reds", 0, 6.0)]


def test_command_cleans_up_only_its_own_scratch_directories(run, spark, odd_dir):
    materialized_df = materialize(spark.range(3), "kept")
    scratch_root = Path(urlparse(materialized_df.inputFiles()[0]).path).parents[2]
    paths_before = set(scratch_root.iterdir())
    run("query", "resolve_team_renames", odd_dir)
    assert set(scratch_root.iterdir()) == paths_before and materialized_df.count() == 3


def test_lists_and_runs_named_queries(run, spark, odd_dir, tmp_path):
    assert [line.split()[0] for line in run("list")] == list(QUERIES)
    for name in ("toss_advantage", "build_innings_features"):
        run("query", name, odd_dir, tmp_path)
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"), name, odd_dir
        )
