"""Player features: season leaderboards, batter-bowler matchups and recent form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longstop.features.core import (
    PLAYER_TOTAL_COLUMNS,
    SCORING_COLUMNS,
    explode_by_role,
    filter_in_play_deliveries,
    drop_blank_players,
    scoring_aggregates,
    sum_columns,
)
from longstop.functions.coerce import WIDE_DECIMAL, narrow_to_long, safe_long_sum
from longstop.functions.cricket import strike_rate
from longstop.functions.text import has_text
from longstop.operators.ordered import OrderedGroups, previous, trailing_sum


def season_leaderboards(deliveries: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each year's top run scorers and wicket takers. Tied totals share a rank."""
    dated_deliveries = filter_in_play_deliveries(deliveries).filter(
        F.col("date").isNotNull()
    )

    def aggregate_season_totals(
        board_name: str, player_column: str, metric_column: str
    ) -> DataFrame:
        group_keys = (
            F.year("date").alias("match_year"),
            F.lit(board_name).alias("board"),
            F.col(player_column).alias("player"),
        )
        return dated_deliveries.groupBy(*group_keys).agg(
            safe_long_sum(metric_column).alias("total"), F.count("*").alias("balls")
        )

    season_totals = drop_blank_players(
        aggregate_season_totals("runs", "batsman", "runs").unionByName(
            aggregate_season_totals("wickets", "bowler", "wicket")
        )
    )
    # Spark applies the rank limit in each task before the shuffle, which avoids shuffling entire leaderboards.
    rank = F.rank().over(
        Window.partitionBy("match_year", "board").orderBy(F.desc("total"))
    )
    ranked = season_totals.select(
        "match_year", "board", "player", rank.alias("place"), "total", "balls"
    )
    return ranked.filter(F.col("place") <= top_n)


def duels(deliveries: DataFrame) -> DataFrame:
    """Return in-play deliveries where both the batter and bowler names are non-blank."""
    return filter_in_play_deliveries(deliveries).filter(
        has_text("batsman") & has_text("bowler")
    )


def aggregate_matchups(deliveries: DataFrame) -> DataFrame:
    """Aggregate head-to-head statistics for each batter against every bowler they have faced."""
    per_match = (
        duels(deliveries)
        .groupBy("batsman", "bowler", "match_id")
        .agg(
            *scoring_aggregates(),
            F.count_if(F.col("runs") == 0).alias("dots"),
            F.max("date").alias("last_met"),
        )
    )
    return (
        per_match.groupBy("batsman", "bowler")
        .agg(
            F.count("*").alias("match_count"),
            *sum_columns([*SCORING_COLUMNS, "dots"]),
            F.max("last_met").alias("last_met"),
        )
        .withColumn("strike_rate", strike_rate(F.col("runs"), F.col("balls")))
        .select(
            "batsman",
            "bowler",
            "match_count",
            "balls",
            "runs",
            "wickets",
            "dots",
            "strike_rate",
            "last_met",
        )
    )


def compute_recent_form(
    matches: DataFrame, deliveries: DataFrame, span: int = 5
) -> DataFrame:
    """Compute each player's rolling totals over their previous ``span`` dated matches, excluding the current match."""
    match_dates = matches.select("match_id", "date").dropna()
    player_match_totals = (
        explode_by_role(filter_in_play_deliveries(deliveries), "match_id")
        .groupBy("player", "match_id")
        .agg(*sum_columns(PLAYER_TOTAL_COLUMNS))
    )
    appearances = (
        drop_blank_players(player_match_totals)
        .join(match_dates, "match_id")
        .select("player", "match_id", "date", *PLAYER_TOTAL_COLUMNS)
    )
    rolling_totals = OrderedGroups.measured(
        appearances, ["player"], ["date", "match_id"], at_most=matches.count()
    ).annotate(
        appearances,
        form_matches=trailing_sum(span, F.lit(1)),
        form_runs=trailing_sum(span, "runs_scored", WIDE_DECIMAL),
        form_balls_faced=trailing_sum(span, "balls_faced"),
        form_wickets=trailing_sum(span, "wickets_taken", WIDE_DECIMAL),
        form_balls_bowled=trailing_sum(span, "balls_bowled"),
        last_played=previous("date"),
    )
    return rolling_totals.withColumns(
        {
            "form_matches": F.col("form_matches").cast("int"),
            "form_runs": narrow_to_long(F.col("form_runs")),
            "form_wickets": narrow_to_long(F.col("form_wickets")),
            "rest_days": F.datediff("date", "last_played"),
        }
    ).drop("last_played", *PLAYER_TOTAL_COLUMNS)
