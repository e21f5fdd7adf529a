"""Check team reports on one short synthetic season against hand-calculated values."""

import datetime

import pytest

from longstop.catalog import QUERIES
from tests.helpers import assert_same_rows, write_tables


def may_date(day):
    return datetime.date(2020, 5, day)


# Home team, away team, winner and outcome, on consecutive days. C is a former name of B.
RESULTS = [
    ("A", "B", "A", None),
    ("B", "A", "A", None),
    ("A", "B", None, "tie"),
    ("A", "C", "C", None),
    ("C", "A", None, "no result"),
    ("A", "B", None, None),
]
# Each match's line-ups, by team.
LINEUPS = {1: {"A": "pq", "B": "r"}, 2: {"A": "ps", "B": "q"}, 4: {"C": "qr"}}

EXPECTED = {
    "league_standings": (
        "true",
        [
            ("Cup", "2020", "A", 5, 2, 1, 1, 1, 6, 18.0, 1),
            ("Cup", "2020", "C", 2, 1, 0, 0, 1, 3, 0.0, 2),
            ("Cup", "2020", "B", 3, 0, 2, 1, 0, 1, -18.0, 3),
        ],
    ),
    "team_head_to_head": ("true", [("A", "B", 6, 2, 1, 3, "B", may_date(4))]),
    "team_win_streaks": (
        "true",
        [
            ("A", 3, 2, may_date(1), 1, -1),
            ("B", 2, 0, None, 2, -2),
            ("C", 1, 1, may_date(4), 0, 1),
        ],
    ),
    "toss_advantage": (
        "true",
        [("Oval", "bat", 3, 1, 1 / 3, 0.061490315276, 0.792345044874)],
    ),
    "prematch_team_features": (
        "match_id IN (1, 6)",
        [
            (1, may_date(1), 0, 0, 0.0, 0, 0, 0.0, 0, 0, True),
            (6, may_date(6), 3, 2, 24.0, 2, 0, 6.0, 2, 2, None),
        ],
    ),
    "lineup_experience": (
        "true",
        [
            (1, "A", 2, 0, 2, None),
            (1, "B", 1, 0, 1, None),
            (2, "A", 2, 1, 1, 1),
            (2, "B", 1, 1, 0, 0),
            (4, "C", 2, 3, 0, None),
        ],
    ),
    "player_team_spells": (
        "person_id IN ('q', 'r')",
        [
            ("q", 1, "A", may_date(1), may_date(1), 1, "B"),
            ("q", 2, "B", may_date(2), may_date(4), 2, None),
            ("r", 1, "B", may_date(1), may_date(4), 2, None),
        ],
    ),
    # IDs p and s share a player name and team. ID r has the same name but a different team.
    "resolve_player_identities": (
        "true",
        [("p", "p", 2, 2), ("s", "p", 2, 2), ("q", "q", 1, 3), ("r", "r", 1, 2)],
    ),
    "resolve_team_renames": (
        "true",
        [("A", "A", False, 6), ("B", "B", False, 6), ("C", "B", False, 6)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    common_fields = {
        "competition": "Cup",
        "season": "2020",
        "venue": "Oval",
        "toss_decision": "bat",
    }
    return write_tables(
        tmp_path_factory.mktemp("teams"),
        match_sheets=[
            {
                "match_id": day,
                "match_date": may_date(day),
                "toss_winner": result[0],
                **common_fields,
            }
            | dict(zip(("team1", "team2", "winner", "outcome"), result))
            for day, result in enumerate(RESULTS, 1)
        ],
        ball_records=[
            {
                "match_id": 1,
                "ball_seq": 1,
                "innings": 1,
                "batting_team": "A",
                "runs_off_bat": 4,
            },
            {
                "match_id": 1,
                "ball_seq": 2,
                "innings": 2,
                "batting_team": "B",
                "extras": 1,
            },
        ],
        squad_records=[
            {
                "match_id": match_id,
                "team": team,
                "person_id": person_id,
                "player": "Quin" if person_id == "q" else "Pat",
            }
            for match_id, lineups in LINEUPS.items()
            for team, person_ids in lineups.items()
            for person_id in person_ids
        ],
        team_name_map=[{"raw_team": "C", "canonical_team": "B"}],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(spark, folder, name):
    predicate, expected_rows = EXPECTED[name]
    assert_same_rows(QUERIES[name](spark, folder).filter(predicate), expected_rows)
