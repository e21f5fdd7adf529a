"""Tests for the physical plan properties and shared folder configuration that the jobs rely on at scale."""

import re
from types import SimpleNamespace
from unittest import mock

import pytest

from longstop.catalog import QUERIES
from longstop.operators import ordered
from longstop.plans.backfill import run_backfill
from longstop.sources import storage
from tests.helpers import write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture
def plan_of(spark, data_dir, configure, capsys):
    """Return a function that explains a query as if its tables were too large to broadcast or read in a few tasks."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        QUERIES[name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_parsing_uses_single_scan_without_shuffle_or_python_udfs(plan_of):
    plan = plan_of("normalize_deliveries")
    assert not re.search("Exchange|Sort|Python|Arrow", plan)
    assert plan.count("FileScan") == plan.count("makeValid") == 1


def test_features_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("innings_totals")
    assert "GreaterThan(innings,0)" in plan
    assert (
        "ReadSchema: struct<match_id:string,innings:bigint,runs:bigint,wicket:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "batting_scorecards",
        "bowling_figures",
        "partnerships",
        "wicket_streaks",
        "feed_gaps",
    ],
)
def test_per_match_queries_reuse_deduplication_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1


def test_chase_states_scans_and_shuffles_ball_records_once(plan_of):
    plan = plan_of("chase_states")
    assert (plan.count("ball_records.parquet"), plan.count("Exchange")) == (1, 2)


@pytest.mark.parametrize("years, join", [([2020], "LeftSemi"), ([0, 2020], "LeftAnti")])
def test_backfill_filters_years_before_aggregating(
    spark, odd_dir, tmp_path, years, join
):
    with mock.patch.object(
        storage, "materialize", wraps=storage.materialize
    ) as mock_materialize:
        run_backfill(spark, odd_dir, tmp_path, years)
    plan = (
        mock_materialize.call_args.args[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.index("Aggregate") < plan.index(f"Join {join}") < plan.rindex("year(")


@pytest.mark.parametrize(
    "name", ["ingest_deliveries", "export_ordered_deliveries", "merge_file_drops"]
)
def test_deliveries_are_not_cached(spark, odd_dir, name):
    with mock.patch.object(type(spark.range(0)), "persist") as mock_persist:
        QUERIES[name](spark, odd_dir)
    mock_persist.assert_not_called()


@pytest.mark.parametrize(
    "name", ["over_progression", "player_recent_form", "lineup_experience"]
)
def test_outlier_over_and_many_empty_matches_do_not_trigger_global_sort(
    spark, tmp_path, name
):
    tables = make_edge_case_tables(seed=1)
    tables["stored_deliveries"][0] = {
        **tables["stored_deliveries"][0],
        "innings": 1,
        "over": 200_000,
    }
    tables["stored_matches"] += [{"match_id": f"empty {i}"} for i in range(100_001)]
    tables["match_sheets"] += [{"match_id": 1000 + i} for i in range(100_001)]
    with mock.patch.object(ordered, "number_rows") as mock_number_rows:
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    mock_number_rows.assert_not_called()


def test_leaderboards_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("season_leaderboards"))


def make_stub_session(master, shared_folder):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={storage.SHARED_FOLDER_SETTING: shared_folder}
    )


def test_cluster_requires_shared_folder_setting():
    assert (
        storage.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_stub_session("yarn", None))
