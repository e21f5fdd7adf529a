"""Team and squad reports built from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.feed.balls import load_feed, load_feed_and_sheets
from longstop.sources.storage import new_temp_path
from longstop.sources.tables import load, save
from longstop.teams import facts, form, names, people, results


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points table for each competition and season."""
    return results.league_standings(*load_feed_and_sheets(spark, data_dir))


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of teams, using canonical names."""
    return results.head_to_head(
        load(spark, data_dir, "match_sheets"), load(spark, data_dir, "team_name_map")
    )


def toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's win rate by venue and toss decision (bat or field)."""
    return results.toss_advantage(load(spark, data_dir, "match_sheets"))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning and losing streaks and its current streak."""
    return results.win_streaks(load(spark, data_dir, "match_sheets"))


def prematch_team_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write match prediction features using only data from before the match date."""
    return save(
        form.prematch_features(*load_feed_and_sheets(spark, data_dir)),
        output_dir,
        "prematch_features",
    )


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball with its batting team's scoring over the previous 600 balls, across matches."""
    return form.with_rolling_form(load_feed(spark, data_dir))


def lineup_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return experience and player retention metrics for each line-up."""
    return people.lineup_experience(
        load(spark, data_dir, "squad_records"), load(spark, data_dir, "match_sheets")
    )


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's transfer history, with one dated row per spell at a team."""
    return people.team_spells(
        *(
            load(spark, data_dir, name)
            for name in ("squad_records", "match_sheets", "team_name_map")
        )
    )


def resolve_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve registry ids that belong to the same player to a single identity."""
    return people.resolve_identities(load(spark, data_dir, "squad_records"))


def resolve_team_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team's historical names to a single canonical name."""
    return names.resolve_team_names(
        load(spark, data_dir, "team_name_map"), load(spark, data_dir, "match_sheets")
    )


def publish_ball_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed as a ball fact table with player, team and match dimensions, and return the fact table."""
    squads, name_map = (
        load(spark, data_dir, name) for name in ("squad_records", "team_name_map")
    )
    output_dir = output_dir or new_temp_path(spark, "facts")
    return facts.publish_facts(
        *load_feed_and_sheets(spark, data_dir), squads, name_map, output_dir
    )
