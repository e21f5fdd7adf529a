"""Compute the state of a run chase before each ball."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import RECORD_KEY, BallFeed, is_regular
from longstop.functions.cricket import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    WICKETS_PER_INNINGS,
)
from longstop.functions.text import is_blank
from longstop.operators.ordered import (
    OrderedGroups,
    WindowStep,
    group_aggregate,
    trailing_sum,
)

RECENT_BALLS = 12


def runs_needed() -> Column:
    """Return the runs still required for a ``BallFeed.states`` row with a ``target`` column."""
    return F.col("target") - F.col("runs_before")


def balls_left() -> Column:
    """Return the legal balls remaining for a ``BallFeed.states`` row. Invalid records can make this negative."""
    return (BALLS_PER_INNINGS - F.col("balls_before")).cast("int")


def wickets_left() -> Column:
    """Return the wickets remaining for a ``BallFeed.states`` row. Invalid records can make this negative."""
    return (WICKETS_PER_INNINGS - F.col("wickets_before")).cast("int")


def chaser_won() -> Column:
    """Return whether ``chaser`` won, or null if neither team won. Requires the match sheet columns."""
    winner = F.col("winner")
    return F.when(
        (winner == F.col("team1")) | (winner == F.col("team2")),
        winner == F.col("chaser"),
    )


def build_match_states(
    feed: BallFeed, *columns: str, **window_steps: WindowStep
) -> DataFrame:
    """Return ``BallFeed.states`` for both innings with ``target`` and ``chaser``, using one scan and one shuffle.

    ``target`` is null if there is no first innings. ``chaser`` is null if no second-innings ball has a batting team.
    """
    innings = F.col("innings")
    chaser_candidate = F.when(
        (innings == 2) & F.col("batting_team").isNotNull(),
        F.struct("ball_seq", "batting_team"),
    )
    states = OrderedGroups(
        ["match_id"], ["innings", "ball_seq"], feed.outsize_matches
    ).annotate(
        feed.states("batting_team", *columns, where=is_regular(), **window_steps),
        target=group_aggregate(F.sum, F.when(innings == 1, F.col("runs"))),
        chaser=group_aggregate(F.min, chaser_candidate),
    )
    return states.withColumns(
        {"target": F.col("target") + 1, "chaser": F.col("chaser.batting_team")}
    )


def chase_states(feed: BallFeed, sheets: DataFrame, *sheet_columns: str) -> DataFrame:
    """Return the chase state before each ball, labelled with the outcome. Excludes rain-affected matches."""
    states = build_match_states(feed, recent_runs=trailing_sum(RECENT_BALLS, "runs"))
    second_innings = states.filter(
        (F.col("innings") == 2) & F.col("target").isNotNull()
    )
    return feed.join_matches(second_innings, sheets.filter(is_blank("method"))).select(
        *RECORD_KEY,
        "target",
        runs_needed().alias("runs_needed"),
        balls_left().alias("balls_left"),
        wickets_left().alias("wickets_left"),
        "recent_runs",
        F.when(balls_left() > 0, BALLS_PER_OVER * runs_needed() / balls_left()).alias(
            "required_rate"
        ),
        chaser_won().alias("chaser_won"),
        *sheet_columns,
    )
