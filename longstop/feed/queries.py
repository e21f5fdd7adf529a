"""Queries over the ``ball_records``, ``match_sheets`` and ``squad_records`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.feed import (
    as_files,
    chases,
    checks,
    deliveries,
    pitches,
    resources,
    scorecards,
)
from longstop.feed.balls import RECORD_KEY, load_feed, load_feed_and_sheets
from longstop.ingest.records import scan_records
from longstop.operators.actions import run_concurrently
from longstop.sources.match_files import ensure_min_partitions, with_match_id
from longstop.sources.storage import new_temp_path
from longstop.sources.tables import load, save


def normalize_ball_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed in the deliveries schema so the feature job can read it."""
    return save(
        deliveries.convert_to_deliveries(*load_feed_and_sheets(spark, data_dir)),
        output_dir,
        "feed_deliveries",
    )


def quarantine_ball_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into clean and quarantine tables, and return each quarantined record's key and reasons."""
    output_dir = output_dir or new_temp_path(spark, "quarantine")
    valid_records, invalid_records = checks.split_valid_and_quarantined(
        *load_feed_and_sheets(spark, data_dir)
    )
    _, quarantined = run_concurrently(
        spark,
        lambda: save(valid_records, output_dir, "clean_ball_records"),
        lambda: save(invalid_records, output_dir, "quarantined_ball_records"),
    )
    return quarantined.select(*RECORD_KEY, "reasons")


def export_feed_as_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed as a table of raw match files, and return their records as the ingest job would parse them."""
    files = as_files.match_files(
        *load_feed_and_sheets(spark, data_dir), load(spark, data_dir, "squad_records")
    )
    return scan_records(
        ensure_min_partitions(
            with_match_id(save(files, output_dir, "feed_match_files"))
        )
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing records so they can be requested again."""
    return checks.find_sequence_gaps(load_feed(spark, data_dir))


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each declared winner against the ball records before it is used as a label."""
    return checks.check_results(*load_feed_and_sheets(spark, data_dir))


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard for each innings."""
    return scorecards.build_batting_scorecards(load_feed(spark, data_dir))


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling figures for each innings."""
    return scorecards.bowling_figures(load_feed(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batting partnership with the score when it ended."""
    return scorecards.partnerships(load_feed(spark, data_dir))


def career_batting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate career batting records by registry id rather than player name."""
    return scorecards.aggregate_career_batting(
        load_feed(spark, data_dir), load(spark, data_dir, "squad_records")
    )


def wicket_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of wickets on consecutive balls, including hat-tricks."""
    return scorecards.wicket_streaks(load_feed(spark, data_dir))


def super_over_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' runs and the winner for each super over."""
    return scorecards.compute_super_over_results(load_feed(spark, data_dir))


def pitch_type_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring and dismissal types by pitch type."""
    return pitches.aggregate_scoring_by_pitch(
        *load_feed_and_sheets(spark, data_dir), load(spark, data_dir, "pitch_types")
    )


def chase_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each run chase before every ball, labelled with the outcome."""
    return chases.chase_states(*load_feed_and_sheets(spark, data_dir))


def expected_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected remaining first-innings runs by balls bowled and wickets lost."""
    return resources.expected_runs(load_feed(spark, data_dir))
