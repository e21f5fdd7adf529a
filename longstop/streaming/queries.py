"""Streaming job entry points. Each processes all available input in a data directory and returns its output table.

When rerun with the same ``output_dir``, a job processes only the files added since its last run.
If ``every`` is set to a trigger interval, such as ``"30 seconds"``, the job runs until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop import schemas
from longstop.functions.coerce import safe_long_sum
from longstop.sources.match_files import resolve_match_source
from longstop.sources.storage import new_temp_path
from longstop.sources.tables import load, table_path
from longstop.streaming import files, live
from longstop.streaming.runtime import stream_table


def stream_ingest_match_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest match files as they land, and return each match with the totals of its stored deliveries."""
    output_dir = output_dir or new_temp_path(spark, "stream")
    files.ingest_arrivals(
        spark, resolve_match_source(spark, data_dir), output_dir, every
    )
    matches, deliveries = files.read_ingested(spark, output_dir)
    agg_exprs = (
        F.count("*").alias("delivery_rows"),
        safe_long_sum("runs").alias("runs"),
        F.sum("wicket").alias("wickets"),
    )
    return matches.join(deliveries.groupBy("match_id").agg(*agg_exprs), "match_id")


def stream_upsert_match_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert or delete match features as new, corrected and withdrawn files arrive out of order."""
    output_dir = output_dir or new_temp_path(spark, "stream")
    files.start_match_features(
        _read_input_stream(spark, data_dir, "match_file_drops"), output_dir, every
    ).awaitTermination()
    return files.read_match_features(spark, output_dir)


def stream_live_scoreboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the live score of every innings."""
    return _run_live_table(
        live.build_scoreboard_table(load(spark, data_dir, "match_sheets")),
        spark,
        data_dir,
        output_dir,
        every,
    )


def stream_player_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the player feature table from the ball feed."""
    return _run_live_table(live.player_features(), spark, data_dir, output_dir, every)


def stream_scoring_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each team's scoring over sliding 30-minute event-time windows."""
    return _run_live_table(live.scoring_windows(), spark, data_dir, output_dir, every)


def stream_play_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect each match's sessions of continuous play and the breaks between them."""
    return _run_live_table(live.play_sessions(), spark, data_dir, output_dir, every)


def stream_batting_milestones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect each fifty and hundred, updating or retracting milestones when late records change them."""
    return _run_live_table(
        live.batting_milestones(), spark, data_dir, output_dir, every
    )


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track daily feed metrics: volume, duplicates, late records and timestamp errors."""
    return _run_live_table(live.feed_lateness(), spark, data_dir, output_dir, every)


def _run_live_table(
    table: live.LiveTable,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    every: str | None,
) -> DataFrame:
    output_dir = output_dir or new_temp_path(spark, "stream")
    table.start(
        _read_input_stream(spark, data_dir, "ball_records"), output_dir, every
    ).awaitTermination()
    return table.read(spark, output_dir)


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), schemas.TABLES[name])
