"""Elo ratings, computed independently for each competition."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.functions.cricket import TIE
from longstop.operators.actions import union_all
from longstop.operators.groups import large_groups
from longstop.operators.ordered import OrderedGroups, place
from longstop.sources.storage import Checkpoints, materialize
from longstop.teams.fixtures import filter_dated_sheets, fixtures

INITIAL_RATING = 1500.0
# The maximum rating change per match, and the rating difference that gives ten-to-one odds.
K_FACTOR = 20.0
SCALE = 400.0

_TEAM_COLUMNS = ("team1", "team2")
_RATING_COLUMNS = [
    "team1_before",
    "team2_before",
    "team1_expected",
    "team1_after",
    "team2_after",
]


def elo_ratings(sheets: DataFrame, slice_rows: int = 1_000_000) -> DataFrame:
    """Compute both teams' ratings before and after every dated win or tie, and team1's expected result.

    Each update depends on all earlier ones, so games within a competition are processed sequentially
    while competitions run in parallel. A competition with more than ``slice_rows`` fixtures is split
    into batches, with ratings checkpointed between them. No task holds more than one batch, and losing
    an executor recomputes at most one.
    """
    games = (
        filter_dated_sheets(fixtures(sheets))
        .where(
            F.col("competition").isNotNull()
            & (F.col("team1_won").isNotNull() | (F.col("outcome") == TIE))
        )
        .withColumn("result", F.coalesce(F.col("team1_won").cast("double"), F.lit(0.5)))
        .select("match_id", "competition", "match_date", *_TEAM_COLUMNS, "result")
        .withColumns(dict.fromkeys(_RATING_COLUMNS, F.lit(INITIAL_RATING)))
    )
    if large_competitions := large_groups(games, "competition", limit=slice_rows):
        ordering = OrderedGroups(
            ["competition"], ["match_date", "match_id"], large_competitions
        )
        rated = _rate_games_in_batches(
            ordering.annotate(games, turn=place()),
            large_competitions.largest,
            slice_rows,
        )
    else:
        rated = _rate_games(games)
    return rated.select("match_id", "competition", *_RATING_COLUMNS)


def _rate_games_in_batches(
    games: DataFrame, max_group_size: int, slice_rows: int
) -> DataFrame:
    # Write sorted files so that each batch can skip the other batches' rows on read.
    games = materialize(games.orderBy("turn"), "elo-games")
    checkpoints = Checkpoints(games.sparkSession, "elo-ratings")
    rated_batches, ratings = [], None
    for batch_start in range(1, max_group_size + 1, slice_rows):
        batch = games.where(
            F.col("turn").between(batch_start, batch_start + slice_rows - 1)
        )
        rated = materialize(
            _rate_games(
                batch if ratings is None else _with_initial_ratings(ratings, batch)
            ),
            "elo-slice",
        )
        ratings = checkpoints.save(_get_latest_ratings(rated, ratings))
        rated_batches.append(rated)
    return union_all(rated_batches)


def _with_initial_ratings(ratings: DataFrame, games: DataFrame) -> DataFrame:
    for side in _TEAM_COLUMNS:
        team_ratings = ratings.select(
            "competition", F.col("team").alias(side), "rating"
        )
        games = games.join(team_ratings, ["competition", side], "left")
        games = games.withColumn(
            f"{side}_before", F.coalesce("rating", f"{side}_before")
        ).drop("rating")
    return games


def _get_latest_ratings(rated: DataFrame, previous: DataFrame | None) -> DataFrame:
    updates = [
        rated.selectExpr(
            "competition", f"{side} AS team", "turn", f"{side}_after AS rating"
        )
        for side in _TEAM_COLUMNS
    ]
    by_team = union_all(updates if previous is None else [previous, *updates]).groupBy(
        "competition", "team"
    )
    return by_team.agg(
        F.max("turn").alias("turn"), F.max_by("rating", "turn").alias("rating")
    )


def _rate_games(games: DataFrame) -> DataFrame:
    """Apply Elo updates in match order per competition. The input ``*_before`` columns hold the initial ratings."""

    def rate_competition(matches: pd.DataFrame) -> pd.DataFrame:
        matches = matches.sort_values(["match_date", "match_id"])
        ratings = {
            team: rating
            for side in _TEAM_COLUMNS
            for team, rating in zip(matches[side], matches[f"{side}_before"])
        }
        history = np.empty((len(matches), len(_RATING_COLUMNS)))
        for i, (team1, team2, result) in enumerate(
            zip(matches["team1"], matches["team2"], matches["result"])
        ):
            before = ratings[team1], ratings[team2]
            expected = 1 / (1 + 10 ** ((before[1] - before[0]) / SCALE))
            ratings[team1] += K_FACTOR * (result - expected)
            ratings[team2] -= K_FACTOR * (result - expected)
            history[i] = *before, expected, ratings[team1], ratings[team2]
        matches[_RATING_COLUMNS] = history
        return matches

    return games.groupBy("competition").applyInPandas(rate_competition, games.schema)
