"""Scoring and dismissal statistics by pitch type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.features.core import sum_columns
from longstop.feed.balls import BallFeed, ball_runs, is_regular, is_wicket
from longstop.functions.cricket import run_rate
from longstop.functions.text import fold

UNKNOWN_PITCH = "unknown"

_DISMISSAL_COLUMNS = ["wickets", "bowled_or_lbw", "stumpings"]


def aggregate_scoring_by_pitch(
    feed: BallFeed, sheets: DataFrame, pitch_types: DataFrame
) -> DataFrame:
    """Aggregate scoring and dismissals for each type in ``pitch_types``, grouping other matches as ``unknown``."""
    dismissal_type = F.col("how")
    per_match = (
        feed.unordered(
            where=is_regular(),
            runs=ball_runs(),
            how=F.when(is_wicket(), fold("wicket_type")),
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("balls"),
            F.sum("runs").alias("runs"),
            F.count(dismissal_type).alias("wickets"),
            F.count_if(dismissal_type.isin("bowled", "lbw")).alias("bowled_or_lbw"),
            F.count_if(dismissal_type == "stumped").alias("stumpings"),
        )
    )
    sum_exprs = sum_columns(["balls", "runs", *_DISMISSAL_COLUMNS])
    pitch_labels = sheets.filter(F.col("pitch_type").isNotNull()).select(
        "match_id", fold("pitch_type").alias("label")
    )
    # Labels have low cardinality, so aggregate by label before joining the lookup table.
    per_label = (
        per_match.join(pitch_labels, "match_id", "left")
        .groupBy("label")
        .agg(F.count("*").alias("match_count"), *sum_exprs)
    )
    per_type = (
        per_label.join(pitch_types, F.col("label") == F.col("pitch_type"), "left")
        .groupBy(F.coalesce("pitch_type", F.lit(UNKNOWN_PITCH)).alias("pitch_type"))
        .agg(*sum_columns(["match_count"]), *sum_exprs)
    )
    run_rate_col = run_rate(F.col("runs"), F.col("balls")).alias("run_rate")
    with_descriptions = per_type.join(pitch_types, "pitch_type", "full").fillna(0)
    return with_descriptions.select(
        "pitch_type",
        "description",
        "match_count",
        "balls",
        "runs",
        run_rate_col,
        *_DISMISSAL_COLUMNS,
    )
