"""Rating queries over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.feed.balls import load_feed
from longstop.ratings import adjusted, duels, elo, strengths, titles
from longstop.sources.tables import load, load_deliveries


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Elo ratings and the expected result for every match, computed per competition."""
    return elo.elo_ratings(load(spark, data_dir, "match_sheets"))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one strength per team, fitted jointly to all results and comparable across leagues."""
    return strengths.fit_team_strengths(load(spark, data_dir, "match_sheets"))


def season_title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's expected points and probability of finishing first, given the remaining fixtures."""
    sheets = load(spark, data_dir, "match_sheets")
    return titles.compute_title_odds(sheets, strengths.fit_team_strengths(sheets))


def player_duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank score over batter-bowler duels."""
    return duels.compute_duel_pagerank(load_feed(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's and bowler's runs per ball against an average opponent, regularized for small samples."""
    return adjusted.compute_opponent_adjusted_ratings(load_deliveries(spark, data_dir))
