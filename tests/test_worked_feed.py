"""Check feed reports on one short synthetic match against hand-calculated values."""

import datetime

import pytest

from longstop.catalog import QUERIES
from tests.helpers import NOON, assert_same_rows, write_tables

DAY = NOON.date()


def ball(
    ball_seq,
    innings,
    batters,
    bowler,
    runs_off_bat=0,
    out=(None, None),
    delay=5,
    **extras
):
    bowled_at = NOON + datetime.timedelta(minutes=ball_seq)
    return {
        "match_id": 1,
        "ball_seq": ball_seq,
        "innings": innings,
        "over": 0,
        "ball": 1,
        "batting_team": "Reds" if innings in (1, 4) else "Blues",
        "striker": batters[0],
        "non_striker": batters[1],
        "bowler": bowler,
        "runs_off_bat": runs_off_bat,
        "extras": sum(extras.values()),
        **extras,
        "wicket_type": out[0],
        "player_dismissed": out[1],
        "bowled_at": bowled_at,
        "received_at": bowled_at + datetime.timedelta(seconds=delay),
    }


# The Reds score 14 for 3. The Blues tie, then lose the super over. Records 9 and 10 are missing; 1 is duplicated.
BALLS = [
    ball(1, 1, "AB", "X", 4),
    ball(1, 1, "AB", "X", 4),
    ball(2, 1, "AB", "X", wides=1, delay=61),
    ball(3, 1, "AB", "X", byes=2, delay=4000),
    ball(4, 1, "AB", "X", out=("bowled", "A"), delay=-1),
    ball(5, 1, "CB", "X", out=("stumped", "C")),
    ball(6, 1, "DB", "X", 1, out=("run out", "B")),
    ball(7, 1, "DE", "X", 6),
    ball(8, 2, "XY", "D", 4, noballs=1),
    ball(11, 2, "XY", "D", out=("caught", "X")),
    ball(12, 2, "YZ", "D", 9),
    ball(13, 3, "YZ", "D", 1),
    ball(14, 4, "DE", "X", 2),
]
SHEET = {
    "match_id": 1,
    "match_date": DAY,
    "venue": "Oval",
    "pitch_type": " Dry",
    "team1": "Reds",
    "team2": "Blues",
}
SQUADS = [
    ("Reds", "A", "a2"),
    ("Reds", "a ", "a1"),
    ("Reds", "D", "d"),
    ("Blues", "X", "x"),
    ("Reds", "x", "other"),
]

EXPECTED = {
    "batting_scorecards": (
        "innings = 1",
        [
            (1, 1, "A", 1, 4, 3, 1, 0, 400 / 3, "bowled"),
            (1, 1, "B", 2, 0, 0, 0, 0, None, "run out"),
            (1, 1, "C", 3, 0, 1, 0, 0, 0.0, "stumped"),
            (1, 1, "D", 4, 7, 2, 0, 1, 350.0, "not out"),
            (1, 1, "E", 5, 0, 0, 0, 0, None, "not out"),
        ],
    ),
    "bowling_figures": (
        "innings < 3",
        [(1, 1, "X", 6, 0, 12, 2, 3, 12.0), (1, 2, "D", 2, 0, 14, 1, 1, 42.0)],
    ),
    "partnerships": (
        "innings = 1",
        [
            (1, 1, 1, "A", "B", 7, 4, 7, True, "A"),
            (1, 1, 2, "C", "B", 0, 1, 7, True, "C"),
            (1, 1, 3, "D", "B", 1, 1, 8, True, "B"),
            (1, 1, 4, "D", "E", 6, 1, 14, False, None),
        ],
    ),
    "wicket_streaks": ("true", [(1, 1, "X", 4, 5, 2, False, ["A", "C"])]),
    "career_batting_records": (
        "true",
        [
            ("a2", "A", 1, 4, 3, 1, 4, 0, 0, 4.0, 400 / 3),
            ("d", "D", 1, 7, 2, 0, 7, 0, 0, None, 350.0),
            ("x", "X", 1, 4, 2, 1, 4, 0, 0, 4.0, 200.0),
        ],
    ),
    "feed_gaps": ("true", [(1, 9, 10, 2)]),
    "super_over_results": ("true", [(1, 1, "Blues", 1, "Reds", 2, "Reds", True)]),
    "reconcile_results": (
        "true",
        [(1, 14, 14, None, "agrees"), (2, None, None, None, "not_checked")],
    ),
    "quarantine_ball_records": ("true", [(1, 12, ["bad_runs"])]),
    "pitch_type_scoring": (
        "true",
        [
            ("dry", "Dusty", 1, 10, 28, 16.8, 4, 1, 1),
            ("mat", None, 0, 0, 0, 0.0, 0, 0, 0),
        ],
    ),
    "chase_states": (
        "true",
        [
            (1, 8, 15, 15, 120, 10, 0, 0.75, None),
            (1, 11, 15, 10, 120, 10, 5, 0.5, None),
            (1, 12, 15, 10, 119, 9, 5, 60 / 119, None),
        ],
    ),
    "team_rolling_form": (
        "ball_seq IN (1, 8, 14)",
        [
            (1, 1, "Reds", 1, 0, 0, 0, 0.0),
            (1, 8, "Blues", 1, 0, 0, 0, 0.0),
            (1, 14, "Reds", 8, 14, 14, 3, 12.0),
        ],
    ),
    "normalize_ball_records": (
        "ball_seq IN (0, 6)",
        [
            ("1", 6, 1, 0, 1, "D", "X", 1, 1, "Oval", DAY, False, True, False),
            ("2", 0, 0, 0, 0, "", "", 0, 0, None, None, False, False, True),
        ],
    ),
    # A has two IDs, and X shares a name with another player in the match.
    "publish_ball_facts": (
        "ball_seq IN (4, 8)",
        [
            (1, 4, DAY, 1, "Rubies", "Blues", "a1", None, None, "a1", 0, "bowled"),
            (1, 8, DAY, 2, "Blues", "Rubies", None, None, "d", None, 5, None),
        ],
    ),
    "export_feed_as_match_files": (
        "line_no IN (2, 4, 7, 12, 18)",
        [
            ("1", 2, ["info", "team", "Reds"]),
            ("1", 4, ["info", "date", "2020/05/01"]),
            ("1", 7, ["info", "player", "Blues", "X"]),
            ("1", 12, ["info", "registry", "people", "A", "a2"]),
            (
                "1",
                18,
                [
                    "ball",
                    "1",
                    "0.1",
                    "Reds",
                    "A",
                    "B",
                    "X",
                    "0",
                    "1",
                    "1",
                    "",
                    "",
                    "",
                    "",
                    "",
                    "",
                ],
            ),
            ("2", 2, ["info", "event", '"Cup",  final']),
        ],
    ),
    "stream_live_scoreboard": (
        "innings < 3",
        [
            (1, 1, "Oval", 14, 3, 7, 12.0, 7, "D", "X"),
            (1, 2, "Oval", 14, 1, 3, 28.0, 12, "Y", "D"),
        ],
    ),
    "stream_player_features": (
        "true",
        [
            ("A", 7, 4, 0, 0),
            ("C", 0, 1, 0, 0),
            ("D", 9, 3, 1, 4),
            ("X", 5, 2, 3, 8),
            ("Y", 10, 2, 0, 0),
        ],
    ),
    "stream_scoring_windows": (
        "batting_team = 'Blues'",
        [
            ("Blues", NOON + datetime.timedelta(minutes=offset), *metrics)
            for offset, metrics in {
                -20: (1, 5, 1, 0),
                -10: (4, 15, 1, 1),
                0: (4, 15, 1, 1),
                10: (3, 10, 0, 1),
            }.items()
        ],
    ),
    "stream_feed_lateness": ("true", [(DAY, 12, 1, 2, 1, 1, 0, 4000)]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("feed"),
        ball_records=BALLS,
        match_sheets=[
            {**SHEET, "outcome": "tie"},
            {"match_id": 2, "competition": '"Cup",\r\nfinal', "outcome": "no result"},
        ],
        squad_records=[
            {"match_id": 1, "team": team, "player": name, "person_id": id_}
            for team, name, id_ in SQUADS
        ],
        team_name_map=[
            {"raw_team": "Reds", "canonical_team": "Roses"},
            {"raw_team": "Roses", "canonical_team": "Rubies"},
        ],
        pitch_types=[
            {"pitch_type": "dry", "description": "Dusty"},
            {"pitch_type": "mat"},
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(spark, folder, name):
    predicate, expected_rows = EXPECTED[name]
    assert_same_rows(QUERIES[name](spark, folder).filter(predicate), expected_rows)
