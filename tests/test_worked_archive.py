"""Check reports on a small synthetic archive and its raw files against hand-calculated values."""

import datetime

import pytest

from longstop import schemas
from longstop.catalog import QUERIES
from tests.helpers import (
    NOON,
    assert_same_rows,
    make_ball_line,
    make_match_file,
    write_tables,
)

DATES = {
    "1": datetime.date(2020, 12, 30),
    "2": datetime.date(2020, 12, 31),
    "3": datetime.date(2021, 1, 10),
}
LATER = NOON + datetime.timedelta(hours=1)
# Match, innings, over, batter, bowler, runs and wicket. Match 4 has no row in the matches table.
BALLS = [
    ("1", 1, 0, "Asha", "Bo", 4, 0),
    ("1", 1, 0, "Asha", "Bo", 0, 1),
    ("1", 1, 4, "Cyr", "Bo", 2, 0),
    ("1", 1, 6, "Cyr", "Bo", 1, 0),
    ("1", 2, 15, "Bo", "Asha", 6, 0),
    ("2", 1, 0, "Asha", "Bo", 2, 0),
    ("3", 1, 0, "Asha", "Bo", 3, 0),
    ("4", 0, 0, "", "", 0, 0),
]
BALL_LINES = [
    make_ball_line(runs="3.9"),
    make_ball_line(position="7", ending="1,,,,,,"),
    make_ball_line(ending=",,,,,lbw,Asha"),
]
FILES = {
    "1.csv": make_match_file(
        "info,player,Reds,Asha",
        "info,player,Reds,E Lewis",
        "info,registry,people,Asha,a1",
        *BALL_LINES
    ),
    "2.csv": make_match_file("info,Method,D/L", "", *BALL_LINES),
}
# Match 2 is sent twice with identical content and then corrected. Match 3 is deleted.
DROPS = [
    (1, "2.csv", NOON, make_match_file(make_ball_line(runs=2**63 - 1, extras=1))),
    (2, "2.csv", NOON, make_match_file(make_ball_line(runs=2**63 - 1, extras=1))),
    (
        3,
        "2.csv",
        LATER,
        make_match_file(make_ball_line(runs=5), make_ball_line(extras=1)),
    ),
    (4, "3.csv", NOON, None),
]

EXPECTED = {
    "venue_features": (
        "true",
        [("Oval", 3, 0, 0, DATES["1"], DATES["3"], 18, 1, 7, 108 / 7, 3.0)],
    ),
    "venue_par_before_match": (
        "match_id != '2'",
        [
            ("1", "Oval", DATES["1"], 7, 0, None, None),
            ("3", "Oval", DATES["3"], 3, 2, 4.5, 7),
        ],
    ),
    "innings_phase_features": (
        "match_id = '1'",
        [
            ("1", 1, 6, 1, 12.0, 1, 0, 6.0, 0, 0, 0.0),
            ("1", 2, 0, 0, 0.0, 0, 0, 0.0, 6, 0, 36.0),
        ],
    ),
    "over_progression": (
        "match_id = '1' AND innings = 1",
        [
            ("1", 1, 0, 4, 1, 2, 4, 1, 12.0, 4),
            ("1", 1, 4, 2, 0, 1, 6, 1, 12.0, 6),
            ("1", 1, 6, 1, 0, 1, 7, 1, 10.5, 3),
        ],
    ),
    "player_recent_form": (
        "player = 'Asha' AND match_id != '2'",
        [
            ("Asha", "1", DATES["1"], 0, 0, 0, 0, 0, None),
            ("Asha", "3", DATES["3"], 2, 6, 3, 0, 1, 10),
        ],
    ),
    "season_leaderboards": (
        "match_year = 2020 AND board = 'runs'",
        [
            (2020, "runs", "Asha", 1, 6, 3),
            (2020, "runs", "Bo", 1, 6, 1),
            (2020, "runs", "Cyr", 3, 3, 2),
        ],
    ),
    "batter_bowler_matchups": (
        "batsman = 'Asha'",
        [("Asha", "Bo", 3, 4, 9, 1, 1, 225.0, DATES["3"])],
    ),
    "scoring_cube": (
        "level IN (3, 7)",
        [
            (3, 2020, None, None, 2, 3, 15, 1, 6, 15.0),
            (3, 2021, None, None, 1, 1, 3, 0, 1, 18.0),
            (7, None, None, None, 3, 3, 18, 1, 7, 108 / 7),
        ],
    ),
    "match_feature_drift": (
        "feature = 'total_runs'",
        [
            (2020, "total_runs", 2, 0, 7.5, None, None, False),
            (2021, "total_runs", 1, 2, 3.0, 7.5, 0.5, False),
        ],
    ),
    "reconcile_stored_tables": ("true", [("4", "no_match_row", 1, 0)]),
    "profile_stored_deliveries": (
        "column_name IN ('over', 'batsman', 'date')",
        [
            ("over", 8, 0, 0, 4, "0", "15"),
            ("batsman", 8, 0, 1, 4, "", "Cyr"),
            ("date", 8, 1, 0, 3, "2020-12-30", "2021-01-10"),
        ],
    ),
    "coercion_audit": (
        "true",
        [("runs_off_bat", "3.9", "3", 2, 2), ("over_ball", "7", "0.0", 2, 2)],
    ),
    "wicket_rule_audit": ("match_id = '1'", [("1", 1, 3, 2, 1, 1, False)]),
    "rain_flag_audit": (
        "true",
        [
            ("1", 2, "player", "Reds,E Lewis", 1, False),
            ("2", 1, "method", "D/L", 1, True),
        ],
    ),
    "duplicate_match_files": ("true", [("1", "1", 2), ("2", "1", 2)]),
    "extract_squads": (
        "true",
        [("1", "Reds", "Asha", "a1", 3, 0), ("1", "Reds", "E Lewis", None, 0, 0)],
    ),
    "match_info_multimap": (
        "info_key != 'registry'",
        [("1", "player", ["Reds,Asha", "Reds,E Lewis"]), ("2", "method", ["D/L"])],
    ),
    "file_drop_changes": (
        "true",
        [("2", 3, "replace", 2, 1, 5), ("3", 4, "delete", 0, 1, -3)],
    ),
    "match_version_history": (
        "true",
        [
            ("2", 1, 1, NOON, LATER, 2, False, 1, 0),
            ("2", 2, 3, LATER, None, 1, False, 2, 7),
            ("3", 1, 4, NOON, None, 1, True, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def make_match_row(match_id):
        flags = dict.fromkeys(schemas.FLAGS, False)
        return {
            "match_id": match_id,
            "venue": "Oval",
            "date": DATES.get(match_id),
            **flags,
        }

    columns = ("match_id", "innings", "over", "batsman", "bowler", "runs", "wicket")
    return write_tables(
        tmp_path_factory.mktemp("archive"),
        stored_matches=map(make_match_row, DATES),
        stored_deliveries=[
            {**make_match_row(ball[0]), "ball": 1, **dict(zip(columns, ball))}
            for ball in BALLS
        ],
        match_files=[
            {"file_name": name, "content": content} for name, content in FILES.items()
        ],
        match_file_drops=[
            dict(zip(schemas.MATCH_FILE_DROPS.names, drop)) for drop in DROPS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(spark, folder, name):
    predicate, expected_rows = EXPECTED[name]
    assert_same_rows(QUERIES[name](spark, folder).filter(predicate), expected_rows)
