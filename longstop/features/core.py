"""Match, innings and player feature tables.

These tables aggregate the deliveries as stored, which differs from scorecard conventions:

* every row counts as a ball, including wides and no-balls, and super overs count toward all totals;
* ``overs`` is a true fraction, so 31 balls are 5.1667 overs and not "5.1";
* a batter is credited with the extras on the balls faced, and a bowler with every wicket,
  including run-outs;
* a total that overflows 64 bits becomes 0, so that one bad file doesn't fail the whole job.

See ``longstop.feed.scorecards`` for figures that follow standard scoring rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from longstop import schemas
from longstop.functions.coerce import safe_long_sum
from longstop.functions.cricket import overs, run_rate
from longstop.functions.text import has_text
from longstop.ingest.deliveries import cast_to_delivery_schema

SCORING_COLUMNS = ["runs", "wickets", "balls"]
PLAYER_TOTAL_COLUMNS = schemas.PLAYER_FEATURES.names[1:]


def filter_in_play_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep deliveries with a known innings, excluding placeholder rows."""
    # Casting the column blocks Parquet predicate pushdown, so skip the cast for tables that are already typed.
    is_typed = isinstance(deliveries.schema["innings"].dataType, IntegralType)
    return (deliveries if is_typed else cast_to_delivery_schema(deliveries)).filter(
        F.col("innings") > 0
    )


def scoring_aggregates() -> list[Column]:
    """Return the ``runs``, ``wickets`` and ``balls`` aggregate expressions for deliveries."""
    return [
        safe_long_sum("runs").alias("runs"),
        F.sum("wicket").alias("wickets"),
        F.count("*").alias("balls"),
    ]


def sum_columns(column_names: list[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [safe_long_sum(name).alias(name) for name in column_names]


def with_overs_and_run_rate(totals: DataFrame) -> DataFrame:
    """Add ``overs`` and ``run_rate`` columns derived from ``runs`` and ``balls``."""
    return totals.withColumns(
        {
            "overs": overs(F.col("balls")),
            "run_rate": run_rate(F.col("runs"), F.col("balls")),
        }
    )


def aggregate_match_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate runs, wickets and balls for each match with in-play deliveries."""
    return (
        filter_in_play_deliveries(deliveries)
        .groupBy("match_id")
        .agg(*scoring_aggregates())
    )


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate runs, wickets and balls per innings."""
    return (
        filter_in_play_deliveries(deliveries)
        .groupBy("match_id", "innings")
        .agg(*scoring_aggregates())
    )


def aggregate_batting_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate runs scored and balls faced by batter name."""
    by_batter = filter_in_play_deliveries(deliveries).groupBy(
        F.col("batsman").alias("player")
    )
    return by_batter.agg(
        safe_long_sum("runs").alias("runs_scored"), F.count("*").alias("balls_faced")
    )


def aggregate_bowling_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate wickets taken and balls bowled by bowler name."""
    by_bowler = filter_in_play_deliveries(deliveries).groupBy(
        F.col("bowler").alias("player")
    )
    return by_bowler.agg(
        F.sum("wicket").alias("wickets_taken"), F.count("*").alias("balls_bowled")
    )


def aggregate_player_totals(deliveries: DataFrame) -> DataFrame:
    """Join each player's batting and bowling totals, filling in zeros if they never batted or never bowled."""
    return (
        aggregate_batting_totals(deliveries)
        .join(aggregate_bowling_totals(deliveries), "player", "full")
        .fillna(0, PLAYER_TOTAL_COLUMNS)
    )


def drop_blank_players(players: DataFrame) -> DataFrame:
    """Drop rows with a blank ``player``. The remaining names keep their whitespace and case."""
    return players.filter(has_text("player"))


def join_matches_with_totals(matches: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join matches to their totals to build the match feature table. Totals for unknown matches are dropped."""
    joined = matches.join(totals, "match_id", "left").fillna(0, SCORING_COLUMNS)
    renamed = with_overs_and_run_rate(joined).withColumnsRenamed(
        {"runs": "total_runs", "wickets": "total_wickets"}
    )
    return renamed.select(*schemas.MATCH_FEATURES.names)


def match_features(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute totals and run rate per match. Matches without deliveries get zeros."""
    return join_matches_with_totals(matches, aggregate_match_totals(deliveries))


def innings_features(deliveries: DataFrame) -> DataFrame:
    """Compute totals and run rate per innings, including super overs."""
    return with_overs_and_run_rate(innings_totals(deliveries))


def player_features(deliveries: DataFrame) -> DataFrame:
    """Compute career totals for every named batter and bowler, sorted by name."""
    return drop_blank_players(aggregate_player_totals(deliveries)).orderBy("player")


def build_feature_tables(
    matches: DataFrame, deliveries: DataFrame
) -> dict[str, DataFrame]:
    """Return the three feature tables keyed by name, without writing them."""
    return {
        "match_features": match_features(matches, deliveries),
        "innings_features": innings_features(deliveries),
        "player_features": player_features(deliveries),
    }


def explode_by_role(balls: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each ball into a batter row and a bowler row with the player feature columns.

    Summing these rows gives the same totals as ``aggregate_player_totals`` in a single pass, which
    is useful when the input is expensive to scan twice.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def build_player_struct(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, schemas.PLAYER_FEATURES.names)
            )
        )

    batting = build_player_struct(F.col("batsman"), F.col("runs"), one, zero, zero)
    bowling = build_player_struct(F.col("bowler"), zero, zero, F.col("wicket"), one)
    return balls.select(*passthrough_columns, F.inline(F.array(batting, bowling)))
