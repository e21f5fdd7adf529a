"""Compare every query that has an exact expected result with its DuckDB reference SQL."""

import pytest

from longstop.catalog import QUERIES
from tests.helpers import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
JOBS = [
    name for name, query in QUERIES.items() if not query.__module__.endswith(".steps")
]
# Queries that switch execution plans when a group is too large for one task.
SPLITTING = [
    "over_progression",
    "player_recent_form",
    "match_version_history",
    "duplicate_match_files",
    "normalize_ball_records",
    "quarantine_ball_records",
    "resolve_player_identities",
    "feed_gaps",
    "batting_scorecards",
    "partnerships",
    "wicket_streaks",
    "super_over_results",
    "chase_states",
    "league_standings",
    "team_win_streaks",
    "team_rolling_form",
    "lineup_experience",
    "player_team_spells",
    "resolve_team_renames",
    "file_drop_changes",
    "match_feature_drift",
    "export_ordered_deliveries",
    "stream_play_sessions",
    "stream_batting_milestones",
]


@pytest.mark.parametrize("name", [name for name in QUERIES_WITH_SQL if name in JOBS])
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, odd_dir, configure, name
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir) > 0


@pytest.mark.parametrize("name", SPLITTING)
def test_matches_sql_with_forced_group_splitting(spark, odd_dir, as_if_huge, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, name, empty_dir)
    else:
        assert result_df.collect() == []
