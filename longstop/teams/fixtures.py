"""Derive two-team fixtures and per-team rows from match sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import BallFeed, ball_runs, is_regular, is_wicket

SIDE_TOTALS = [
    "runs_for",
    "balls_for",
    "wickets_for",
    "runs_against",
    "balls_against",
    "wickets_against",
]


def fixtures(sheets: DataFrame) -> DataFrame:
    """Return the match sheets with two distinct teams, adding ``team1_won`` (null if neither is the winner)."""
    winner = F.col("winner")
    team1_won = F.when(winner == F.col("team1"), True).when(
        winner == F.col("team2"), False
    )
    return sheets.filter(F.col("team1") != F.col("team2")).withColumn(
        "team1_won", team1_won
    )


def filter_decided_fixtures(sheets: DataFrame) -> DataFrame:
    """Return the fixtures won by one of their two teams."""
    return fixtures(sheets).filter(F.col("team1_won").isNotNull())


def filter_dated_sheets(sheets: DataFrame) -> DataFrame:
    """Return the match sheets with a non-null match date."""
    return sheets.filter(F.col("match_date").isNotNull())


def explode_sides(fixtures_df: DataFrame) -> DataFrame:
    """Explode each fixture into one row per ``team``, with its ``opponent`` and a ``won`` flag."""
    team1_side = F.struct(
        F.col("team1").alias("team"),
        F.col("team2").alias("opponent"),
        F.col("team1_won").alias("won"),
    )
    team2_side = F.struct(
        F.col("team2").alias("team"),
        F.col("team1").alias("opponent"),
        (~F.col("team1_won")).alias("won"),
    )
    return fixtures_df.select("*", F.inline(F.array(team1_side, team2_side)))


def explode_sides_with_totals(fixtures_df: DataFrame, feed: BallFeed) -> DataFrame:
    """Like ``explode_sides``, adding ``SIDE_TOTALS``: team (for) and opponent (against) batting, excluding super overs."""
    batting_totals = (
        feed.unordered(
            "batting_team", where=is_regular(), runs=ball_runs(), wicket=is_wicket()
        )
        .groupBy("match_id", "batting_team")
        .agg(
            F.sum("runs").alias("runs"),
            F.count("*").alias("balls"),
            F.count_if("wicket").alias("wickets"),
        )
    )
    agg_exprs = (
        F.sum(
            F.when(
                F.col("batting_team") == F.col(team_column), F.col(measure)
            ).otherwise(0)
        ).alias(f"{measure}_{suffix}")
        for suffix, team_column in (("for", "team"), ("against", "opponent"))
        for measure in ("runs", "balls", "wickets")
    )
    sides_df = explode_sides(fixtures_df.join(batting_totals, "match_id", "left"))
    return sides_df.groupBy(*fixtures_df.columns, "team", "opponent", "won").agg(
        *agg_exprs
    )
