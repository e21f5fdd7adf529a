"""Check ratings and the expected runs table against direct solutions of their equations."""

import collections
import itertools

import numpy as np
import pandas as pd
import pytest

from longstop.feed.queries import expected_runs_table
from longstop.feed.sql import WITH_FEED
from longstop.functions.sql import is_not_blank
from longstop.ratings import queries
from longstop.ratings.elo import elo_ratings
from longstop.ratings.strengths import fit_team_strengths
from longstop.sources.tables import load
from tests.helpers import assert_same_rows, make_dataframe, collect_sorted_rows, run_sql


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_rows_within_tolerance(actual, expected, tolerance):
    """Assert that the last column matches within a relative tolerance and all other columns match exactly."""
    assert {row[:-1]: row[-1] for row in collect_sorted_rows(actual)} == pytest.approx(
        {row[:-1]: row[-1] for row in expected}, rel=tolerance
    )


def reference_elo_ratings(folder):
    matches = run_sql(
        """SELECT match_id, competition, team1, team2, winner FROM match_sheets
        WHERE team1 <> team2 AND competition IS NOT NULL AND match_date IS NOT NULL
            AND (winner IN (team1, team2) OR outcome = 'tie') ORDER BY match_date, match_id""",
        folder,
    )
    ratings = collections.defaultdict(lambda: 1500.0)
    for match_id, league, home, away, winner in (
        match.values() for match in matches.to_pylist()
    ):
        before = ratings[league, home], ratings[league, away]
        expected = 1 / (1 + 10 ** ((before[1] - before[0]) / 400))
        delta = 20 * ({home: 1, away: 0}.get(winner, 0.5) - expected)
        ratings[league, home], ratings[league, away] = after = (
            before[0] + delta,
            before[1] - delta,
        )
        yield match_id, league, *before, expected, *after


def test_elo_matches_reference(spark, folder):
    assert_same_rows(
        queries.team_elo_ratings(spark, folder), list(reference_elo_ratings(folder))
    )


def test_elo_carries_ratings_across_slices(spark, odd_dir, as_if_huge):
    assert_same_rows(
        elo_ratings(load(spark, odd_dir, "match_sheets"), slice_rows=9),
        list(reference_elo_ratings(odd_dir)),
    )


def newton_strengths(results):
    teams = sorted({team for result in results for team in result})
    design = np.array(
        [
            [(team == winner) - (team == loser) for team in teams]
            for winner, loser in results
        ],
        float,
    )
    augmented_design = np.vstack(
        [design, *[np.eye(len(teams)), -np.eye(len(teams))] * 5]
    )
    log_strengths = np.zeros(len(teams))
    for _ in range(40):
        loss_prob = 1 / (1 + np.exp(augmented_design @ log_strengths))
        log_strengths += np.linalg.solve(
            augmented_design.T * loss_prob * (1 - loss_prob) @ augmented_design,
            augmented_design.T @ loss_prob,
        )
    return list(
        zip(teams, (design != 0).sum(0), (design > 0).sum(0), np.exp(log_strengths))
    )


def test_team_strengths_match_newton_solution(spark, folder):
    sql = """SELECT winner, if(winner = team1, team2, team1) FROM match_sheets
        WHERE team1 <> team2 AND winner IN (team1, team2)"""
    assert_rows_within_tolerance(
        queries.team_strengths(spark, folder),
        newton_strengths(collect_sorted_rows(run_sql(sql, folder))),
        0.01,
    )


def test_team_strengths_handle_unbeaten_team_and_skewed_matchups(spark):
    results = (
        [("A", "B")] * 3000
        + [("B", "A")] * 1000
        + [("B", "C")] * 2
        + [("D", "C")] * 300
        + [("E", "F")]
    )
    sheets = [
        {"match_id": n, "team1": winner, "team2": loser, "winner": winner}
        for n, (winner, loser) in enumerate(results)
    ]
    assert_rows_within_tolerance(
        fit_team_strengths(make_dataframe(spark, "match_sheets", sheets)),
        newton_strengths(results),
        0.01,
    )


def test_duel_rank_matches_exact_pagerank(spark, folder):
    balls = run_sql(
        f"""{WITH_FEED} SELECT striker, bowler, hit, coalesce(is_out AND player_dismissed = striker, false) FROM play
        WHERE {is_not_blank("striker")} AND {is_not_blank("bowler")} AND striker <> bowler""",
        folder,
    )
    index = {
        name: i
        for i, name in enumerate(
            sorted({name for row in collect_sorted_rows(balls) for name in row[:2]})
        )
    }
    weights, adjacency = np.zeros((2, len(index), len(index)))
    for striker, bowler, runs_off_bat, is_out in collect_sorted_rows(balls):
        weights[index[bowler], index[striker]] += max(runs_off_bat, 0)
        weights[index[striker], index[bowler]] += 25 * is_out
        adjacency[index[striker], index[bowler]] = adjacency[
            index[bowler], index[striker]
        ] = 1
    weights[weights.sum(1) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights.T / weights.sum(1),
        np.full(len(index), 0.15),
    )
    assert_rows_within_tolerance(
        queries.player_duel_rank(spark, folder),
        list(zip(index, adjacency.sum(1), scores)),
        0.01,
    )


def test_opponent_adjusted_ratings_match_ridge_solution(spark, folder):
    pairs = run_sql(
        f"""SELECT batsman AS bat, bowler AS bowl, count(*) AS balls, sum(runs)::BIGINT AS runs FROM stored_deliveries
        WHERE innings > 0 AND {is_not_blank("batsman")} AND {is_not_blank("bowler")} GROUP BY ALL""",
        folder,
    ).to_pandas()
    one_hot = pd.concat(
        {role: pd.get_dummies(pairs[role], dtype=float) for role in ("bat", "bowl")},
        axis=1,
    )
    design = one_hot.to_numpy()
    balls = pairs["balls"].to_numpy()
    runs = pairs["runs"].to_numpy()
    mean = runs.sum() / balls.sum()
    effects = np.linalg.solve(
        design.T * balls @ design + 120 * np.eye(design.shape[1]),
        design.T @ (runs - mean * balls),
    )
    expected = [
        (name, role, *rest)
        for (role, name), *rest in zip(
            one_hot, balls @ design, runs @ design, mean + effects
        )
    ]
    assert_rows_within_tolerance(
        queries.opponent_adjusted_ratings(spark, folder), expected, 0.005
    )


def test_expected_runs_match_markov_chain_solution(spark, folder):
    balls = run_sql(
        f"{WITH_FEED} SELECT match_id, runs, legal, is_out FROM play WHERE innings = 1 ORDER BY ball_seq",
        folder,
    )
    match_states = collections.defaultdict(lambda: (0, 0))
    transitions = collections.defaultdict(list)
    for match_id, runs, legal, is_out in (ball.values() for ball in balls.to_pylist()):
        state = match_states[match_id]
        match_states[match_id] = (state[0] + legal, state[1] + is_out)
        transitions[state].append((runs, match_states[match_id]))
    states = [
        s
        for s in transitions
        if s[0] < 120 and s[1] < 10 and any(target != s for _, target in transitions[s])
    ]
    index = {state: i for i, state in enumerate(states)}
    system = np.eye(len(states))
    for state in states:
        for _, target in transitions[state]:
            if target in index:
                system[index[state], index[target]] -= 1 / len(transitions[state])
    values = np.linalg.solve(
        system, [np.mean([runs for runs, _ in transitions[state]]) for state in states]
    )
    expected = [
        (*state, len(transitions[state]), value) for state, value in zip(states, values)
    ]
    assert_same_rows(expected_runs_table(spark, folder), expected)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_title_odds_match_exhaustive_enumeration(spark, request, tables):
    folder = request.getfixturevalue(tables)
    strengths = {
        row.team: row.strength
        for row in queries.team_strengths(spark, folder).collect()
    }
    points = collections.defaultdict(collections.Counter)
    pending = collections.defaultdict(list)
    sheets_sql = "FROM match_sheets WHERE team1 <> team2 AND competition IS NOT NULL AND season IS NOT NULL"
    for sheet in run_sql(sheets_sql, folder).to_pylist():
        season, teams = (sheet["competition"], sheet["season"]), (
            sheet["team1"],
            sheet["team2"],
        )
        if sheet["winner"] in teams:
            points[season].update(
                {team: 2 * (team == sheet["winner"]) for team in teams}
            )
        elif sheet["outcome"] in ("tie", "no result"):
            points[season].update(teams)
        elif sheet["winner"] is None and sheet["outcome"] is None:
            points[season].update(dict.fromkeys(teams, 0))
            pending[season].append(teams)

    actual = {
        row[:3]: row[3:] for row in queries.season_title_odds(spark, folder).collect()
    }
    assert pending and len(actual) == sum(map(len, points.values()))
    for season, standings in points.items():
        outcomes = {tuple(standings.values()): 1.0}
        for teams in pending[season]:
            previous_outcomes, outcomes = outcomes, collections.Counter()
            for (outcome, prob), winner in itertools.product(
                previous_outcomes.items(), teams
            ):
                win_prob = strengths.get(winner, 1) / sum(
                    strengths.get(team, 1) for team in teams
                )
                outcomes[
                    tuple(
                        total + 2 * (team == winner)
                        for team, total in zip(standings, outcome)
                    )
                ] += (prob * win_prob)
        for i, team in enumerate(standings):
            winning_outcomes = (
                outcome for outcome in outcomes if outcome[i] == max(outcome)
            )
            title_prob = sum(
                outcomes[outcome] / outcome.count(outcome[i])
                for outcome in winning_outcomes
            )
            assert actual[*season, team] == (
                standings[team],
                sum(team in teams for teams in pending[season]),
                pytest.approx(
                    sum(prob * outcome[i] for outcome, prob in outcomes.items())
                ),
                pytest.approx(title_prob, abs=0.02 if pending[season] else 1e-9),
            )
        assert sum(actual[*season, team][3] for team in standings) == pytest.approx(1)
