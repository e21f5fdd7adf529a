"""Feature and summary queries on the archive: a data directory's ``stored_matches`` and ``stored_deliveries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.features import core, innings, players, sampling, sketches, venues
from longstop.sources.storage import new_temp_path, materialize, require_distinct_paths
from longstop.sources.tables import load_base_tables, load_deliveries, save


def build_match_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the match feature table: runs, wickets, balls, overs and run rate per match."""
    return save(
        core.match_features(*load_base_tables(spark, data_dir)),
        output_dir,
        "match_features",
    )


def build_innings_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the innings feature table: runs, wickets, balls, overs and run rate per innings."""
    return save(
        core.innings_features(load_deliveries(spark, data_dir)),
        output_dir,
        "innings_features",
    )


def build_player_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the player feature table: career batting and bowling totals, sorted by name."""
    return save(
        core.player_features(load_deliveries(spark, data_dir)),
        output_dir,
        "player_features",
    )


def innings_phase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring in the powerplay, middle and death overs of each innings."""
    return innings.build_phase_features(load_deliveries(spark, data_dir))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative score and rolling run total for each over of every innings."""
    return innings.over_progression(load_deliveries(spark, data_dir))


def similar_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each first innings by scoring curve."""
    return innings.find_similar_innings(load_deliveries(spark, data_dir))


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten run scorers and wicket takers for each year."""
    return players.season_leaderboards(load_deliveries(spark, data_dir))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate head-to-head statistics for each batter against every bowler they have faced."""
    return players.aggregate_matchups(load_deliveries(spark, data_dir))


def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's pre-match form from their previous five matches."""
    return players.compute_recent_form(*load_base_tables(spark, data_dir))


def venue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each venue: match count, rain-affected matches, run rate and median first-innings total."""
    return venues.venue_features(*load_base_tables(spark, data_dir))


def venue_par_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the venue's par score for each match from the preceding two years."""
    return venues.compute_par_before_match(*load_base_tables(spark, data_dir))


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring cube by year, venue and rain rule, with all subtotals, for dashboards."""
    return venues.scoring_cube(load_deliveries(spark, data_dir))


def approx_distinct_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches of each venue's players and matchups, and estimate their distinct counts."""
    saved_sketches = save(
        sketches.player_sketches(load_deliveries(spark, data_dir)),
        output_dir,
        "player_sketches",
    )
    return sketches.estimate_distinct_players(saved_sketches)


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of innings totals, per venue and overall."""
    return sketches.estimate_innings_quantiles(*load_base_tables(spark, data_dir))


def approx_busiest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent batters and bowlers, who account for a large share of all deliveries."""
    return sketches.estimate_frequent_players(load_deliveries(spark, data_dir))


def sample_matches_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic, stratified 10% sample of the archive as base tables and return the sampled matches."""
    output_dir = output_dir or new_temp_path(spark, "sample")
    require_distinct_paths(spark, data_dir, output_dir)
    matches, deliveries = load_base_tables(spark, data_dir)
    sampled_matches = materialize(sampling.sample_matches_stratified(matches), "chosen")
    save(sampled_matches, output_dir, "matches")
    sampled_deliveries = save(
        deliveries.join(sampled_matches, "match_id", "left_semi"),
        output_dir,
        "deliveries",
    )
    totals = sampled_deliveries.groupBy("match_id").agg(
        F.count("*").alias("delivery_rows"), F.try_sum("runs").alias("runs")
    )
    return (
        sampled_matches.select("match_id", *sampling.STRATIFY_COLUMNS, "stratum_size")
        .join(totals, "match_id", "left")
        .fillna(0)
    )
