"""Match result aggregations: standings, head-to-head records, toss advantage and streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import BallFeed
from longstop.functions.cricket import NO_RESULT, TIE, six_ball_rate
from longstop.functions.text import has_text
from longstop.operators.ordered import OrderedGroups, place
from longstop.teams.fixtures import (
    filter_dated_sheets,
    filter_decided_fixtures,
    fixtures,
    explode_sides_with_totals,
    explode_sides,
)
from longstop.teams.names import apply_name_map

POINTS_FOR_WIN, POINTS_IF_UNDECIDED = 2, 1
LEAGUE_KEY = ["competition", "season"]
TOSS_DECISIONS = ("bat", "field")
# Z-score for a 95% confidence interval.
Z_95 = 1.96


def counts_for_points() -> Column:
    """Return a predicate for fixtures that award points: a win, a tie or no result."""
    return F.col("team1_won").isNotNull() | F.col("outcome").isin(TIE, NO_RESULT)


def league_standings(feed: BallFeed, sheets: DataFrame) -> DataFrame:
    """Compute the points table for each competition and season, breaking ties by net run rate."""
    won, outcome = F.col("won"), F.col("outcome")
    league_matches = (
        fixtures(sheets).dropna(subset=LEAGUE_KEY).filter(counts_for_points())
    )
    is_no_result = won.isNull() & (outcome == NO_RESULT)

    def compute_run_rate(suffix: str) -> Column:
        return six_ball_rate(
            *(
                F.sum(F.when(~is_no_result, F.col(f"{name}_{suffix}")))
                for name in ("runs", "balls")
            )
        )

    standings = (
        explode_sides_with_totals(
            league_matches.select(
                "match_id", *LEAGUE_KEY, "team1", "team2", "team1_won", "outcome"
            ),
            feed,
        )
        .groupBy(*LEAGUE_KEY, "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(won).alias("won"),
            F.count_if(~won).alias("lost"),
            F.count_if(won.isNull() & (outcome == TIE)).alias("tied"),
            F.count_if(is_no_result).alias("no_result"),
            (
                POINTS_FOR_WIN * F.count_if(won)
                + POINTS_IF_UNDECIDED * F.count_if(won.isNull())
            ).alias("points"),
            (compute_run_rate("for") - compute_run_rate("against")).alias(
                "net_run_rate"
            ),
        )
    )
    ranking = OrderedGroups.measured(
        explode_sides(league_matches),
        LEAGUE_KEY,
        [F.desc("points"), F.desc("net_run_rate"), "team"],
    )
    return ranking.annotate(standings, place=place()).withColumn(
        "place", F.col("place").cast("int")
    )


def head_to_head(sheets: DataFrame, name_map: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of teams that share a fixture, using canonical names."""
    winner = F.col("winner")
    team_a = F.least("team1", "team2")
    team_b = F.greatest("team1", "team2")
    is_dated_win = F.col("team1_won").isNotNull() & F.col("match_date").isNotNull()
    last_win = F.max(F.when(is_dated_win, F.struct("match_date", "match_id", "winner")))
    return (
        fixtures(apply_name_map(sheets, name_map, "team1", "team2", "winner"))
        .groupBy(team_a.alias("team_a"), team_b.alias("team_b"))
        .agg(
            F.count("*").alias("fixtures"),
            F.count_if(winner == team_a).alias("wins_a"),
            F.count_if(winner == team_b).alias("wins_b"),
            F.count_if(F.col("team1_won").isNull()).alias("undecided"),
            last_win["winner"].alias("last_winner"),
            last_win["match_date"].alias("last_win_date"),
        )
    )


def toss_advantage(sheets: DataFrame) -> DataFrame:
    """Compute the toss winner's win rate by venue and toss decision, with a 95% Wilson score interval."""
    toss_winner = F.col("toss_winner")
    match_count = F.col("match_count")
    wins = F.col("toss_winner_wins")
    centre = (wins + Z_95**2 / 2) / (match_count + Z_95**2)
    half_width = (
        Z_95
        * F.sqrt(wins / match_count * (match_count - wins) + Z_95**2 / 4)
        / (match_count + Z_95**2)
    )
    return (
        filter_decided_fixtures(sheets)
        .filter(has_text("venue") & F.col("toss_decision").isin(*TOSS_DECISIONS))
        .filter((toss_winner == F.col("team1")) | (toss_winner == F.col("team2")))
        .groupBy("venue", "toss_decision")
        .agg(
            F.count("*").alias("match_count"),
            F.count_if(toss_winner == F.col("winner")).alias("toss_winner_wins"),
        )
        .withColumns(
            {
                "win_share": wins / match_count,
                "share_low": F.when(wins == 0, 0.0).otherwise(centre - half_width),
                "share_high": F.when(wins == match_count, 1.0).otherwise(
                    centre + half_width
                ),
            }
        )
    )


def win_streaks(sheets: DataFrame) -> DataFrame:
    """Compute each team's longest winning and losing streaks and its current streak (negative for losses)."""
    won, length = F.col("won"), F.col("length")
    team_results = explode_sides(
        filter_dated_sheets(filter_decided_fixtures(sheets))
    ).select("team", "match_date", "match_id", "won")
    streaks = (
        OrderedGroups.measured(team_results, ["team"], ["match_date", "match_id"])
        .number_stretches(team_results, "won", "streak")
        .groupBy("team", "streak", "won")
        .agg(F.count("*").alias("length"), F.min("match_date").alias("began"))
    )
    return streaks.groupBy("team").agg(
        F.sum(length).alias("decided"),
        F.max(F.when(won, length).otherwise(0)).alias("longest_wins"),
        F.min(F.when(won, F.struct(-length, "began")))["began"].alias(
            "longest_wins_from"
        ),
        F.max(F.when(~won, length).otherwise(0)).alias("longest_losses"),
        F.max_by(F.when(won, length).otherwise(-length), "streak").alias(
            "current_streak"
        ),
    )
