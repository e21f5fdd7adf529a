"""Test that a synthetic match whose run total overflows 64 bits does not break reports on other matches."""

import datetime

import pytest

from longstop.catalog import QUERIES
from longstop.drops.queries import file_drop_changes
from longstop.features.innings import over_progression
from longstop.features.players import compute_recent_form
from longstop.operators.groups import GROUP_LIMIT_SETTING
from tests.helpers import NOON, make_dataframe, write_tables

NEAR_MAX_LONG = 9 * 10**18
FLAGS = {"is_dls": False, "is_super_over": False, "is_abandoned": False}


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Write two two-ball matches with distinct venues, batters and years, and a drop deleting the overflowing one."""
    matches, deliveries = [], []
    for name, year, runs in (("sound", 2020, 4), ("absurd", 2021, NEAR_MAX_LONG)):
        match = {
            "match_id": name,
            "venue": name,
            "date": datetime.date(year, 5, 1),
            **FLAGS,
        }
        delivery = {
            **match,
            "innings": 1,
            "over": 0,
            "batsman": name,
            "bowler": "Bo",
            "runs": runs,
            "wicket": 0,
        }
        matches.append({**match, "is_super_over": True})
        deliveries += [{**delivery, "ball": 1}, {**delivery, "ball": 2}]
    drops = [{"drop_id": 1, "file_name": "absurd.csv", "issued_at": NOON}]
    archive_dir = tmp_path_factory.mktemp("absurd")
    return write_tables(
        archive_dir,
        stored_matches=matches,
        stored_deliveries=deliveries,
        match_file_drops=drops,
    )


@pytest.mark.parametrize(
    "query, key, column, sound, absurd",
    [
        ("venue_features", "venue", "median_first_innings", 8, None),
        ("venue_par_before_match", "match_id", "first_innings_runs", 8, None),
        ("scoring_cube", "venue", "runs", 8, 0),
        ("innings_phase_features", "match_id", "powerplay_runs", 8, 0),
        ("season_leaderboards", "player", "total", 8, 0),
        ("batter_bowler_matchups", "batsman", "strike_rate", 400, 0),
        ("reconcile_stored_tables", "match_id", "runs", 8, 0),
        ("sample_matches_by_year", "match_id", "runs", 8, 0),
    ],
)
def test_overflow_does_not_affect_valid_match(
    spark, archive, query, key, column, sound, absurd
):
    actual = {row[key]: row[column] for row in QUERIES[query](spark, archive).collect()}
    assert (actual["sound"], actual["absurd"]) == (sound, absurd)


def test_previews_deletion_of_overflowing_match(spark, archive):
    (change,) = file_drop_changes(spark, archive).collect()
    assert (change.action, change.rows_removed, change.runs_change) == ("delete", 2, 0)


@pytest.mark.parametrize("group_limit", ["2", "1000"])
def test_running_total_is_zero_only_during_overflow(spark, configure, group_limit):
    configure(GROUP_LIMIT_SETTING, group_limit)
    delivery = {"match_id": "absurd", "innings": 1, "ball": 1, "wicket": 0, **FLAGS}
    deliveries = [
        {**delivery, "over": over, "runs": runs}
        for over, runs in enumerate(
            [NEAR_MAX_LONG, NEAR_MAX_LONG, -NEAR_MAX_LONG, -NEAR_MAX_LONG, 4]
        )
    ]
    overs = (
        over_progression(make_dataframe(spark, "stored_deliveries", deliveries))
        .orderBy("over")
        .collect()
    )
    assert (
        [row.runs_so_far for row in overs]
        == [row.runs_last_five for row in overs]
        == [NEAR_MAX_LONG, 0, NEAR_MAX_LONG, 0, 4]
    )


@pytest.mark.parametrize("group_limit", ["2", "1000"])
def test_recent_form_recovers_after_overflow_leaves_window(
    spark, configure, group_limit
):
    configure(GROUP_LIMIT_SETTING, group_limit)
    matches = [
        {"match_id": str(day), "date": datetime.date(2020, 5, day), **FLAGS}
        for day in range(1, 6)
    ]
    delivery = {
        "innings": 1,
        "over": 0,
        "ball": 1,
        "batsman": "Asha",
        "bowler": "",
        "wicket": 0,
    }
    deliveries = [
        {**match, **delivery, "runs": runs}
        for match, runs in zip(matches, [NEAR_MAX_LONG, NEAR_MAX_LONG, 1, 2, 3])
    ]
    form_df = compute_recent_form(
        make_dataframe(spark, "stored_matches", matches),
        make_dataframe(spark, "stored_deliveries", deliveries),
        span=2,
    )
    assert [row.form_runs for row in form_df.orderBy("date").collect()] == [
        0,
        NEAR_MAX_LONG,
        0,
        NEAR_MAX_LONG + 1,
        3,
    ]
