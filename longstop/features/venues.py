"""Venue statistics and par scores.

Totals that overflow 64 bits become 0, as in the feature tables. A first-innings total that overflows is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longstop.features.core import (
    SCORING_COLUMNS,
    filter_in_play_deliveries,
    scoring_aggregates,
    sum_columns,
)
from longstop.functions.coerce import safe_long_sum, zero_if_null
from longstop.functions.cricket import run_rate
from longstop.functions.text import has_text
from longstop.operators.history import lookback_window

_COUNT_COLUMNS = ["match_count", "dls_matches", "abandoned_matches"]


def venue_features(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute match counts, scoring totals and the exact median first-innings score per non-blank venue.

    The median is computed from a score histogram, so memory use does not grow with a venue's match count.
    """
    totals = (
        filter_in_play_deliveries(deliveries)
        .groupBy("match_id")
        .agg(*scoring_aggregates(), _first_innings_runs().alias("score"))
    )
    histogram = (
        matches.filter(has_text("venue"))
        .join(totals, "match_id", "left")
        .fillna(0, SCORING_COLUMNS)
        .groupBy("venue", "score")
        .agg(
            F.count("score").alias("frequency"),
            F.count("*").alias("match_count"),
            F.count_if("is_dls").alias("dls_matches"),
            F.count_if("is_abandoned").alias("abandoned_matches"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *sum_columns(SCORING_COLUMNS),
        )
    )
    venue_window = Window.partitionBy("venue")
    midpoint = F.sum("frequency").over(venue_window) / 2
    cumulative_count = F.sum("frequency").over(venue_window.orderBy("score"))
    is_median_bin = (cumulative_count >= midpoint) & (
        cumulative_count - F.col("frequency") <= midpoint
    )
    return (
        histogram.withColumn("middle_score", F.when(is_median_bin, F.col("score")))
        .groupBy("venue")
        .agg(
            *sum_columns(_COUNT_COLUMNS),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *sum_columns(SCORING_COLUMNS),
            run_rate(safe_long_sum("runs"), F.sum("balls")).alias("run_rate"),
            F.avg("middle_score").alias("median_first_innings"),
        )
    )


def compute_par_before_match(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each match's par score: the venue's mean non-DLS first-innings total over the prior two years."""
    first_innings = deliveries.filter(F.col("innings") == 1)
    scores = first_innings.groupBy("match_id").agg(
        F.try_sum("runs").alias("first_innings_runs")
    )
    matches_with_scores = matches.join(scores, "match_id", "left")
    non_dls_score = F.when(~F.col("is_dls"), F.col("first_innings_runs"))
    daily_totals = (
        matches_with_scores.filter(has_text("venue") & F.col("date").isNotNull())
        .groupBy("venue", "date")
        .agg(
            F.count(non_dls_score).alias("matches"),
            F.try_sum(non_dls_score).alias("runs"),
            F.max(non_dls_score).alias("best"),
        )
    )
    history_window = lookback_window(["venue"], "date")
    par_scores = daily_totals.select(
        "venue",
        "date",
        F.sum("matches").over(history_window).alias("prior_matches"),
        F.try_divide(
            F.try_sum("runs").over(history_window),
            F.sum("matches").over(history_window),
        ).alias("par_score"),
        F.max("best").over(history_window).alias("prior_best"),
    )
    return matches_with_scores.join(par_scores, ["venue", "date"], "left").select(
        "match_id",
        "venue",
        "date",
        "first_innings_runs",
        zero_if_null("prior_matches").alias("prior_matches"),
        "par_score",
        "prior_best",
    )


def scoring_cube(deliveries: DataFrame) -> DataFrame:
    """Build a scoring cube by year, venue and DLS flag, with exact distinct counts of matches and batters.

    ``level`` is a bitmask that distinguishes subtotals from null values: 4 when year is rolled up,
    2 for venue and 1 for the DLS flag. Deliveries are pre-aggregated by match and by batter, so the
    cube's eightfold expansion applies to aggregates instead of individual deliveries.
    """
    dimensions = ["match_year", "venue", "is_dls"]
    balls = filter_in_play_deliveries(deliveries).withColumn(
        "match_year", F.year("date")
    )
    # Each pre-aggregated row is keyed by either a match or a batter; the other key is null.
    grouped = balls.groupingSets(
        [[*dimensions, "match_id"], [*dimensions, "batsman"]],
        *dimensions,
        "match_id",
        "batsman",
    )
    pre_aggregated = grouped.agg(*scoring_aggregates())
    dimension_subsets = [
        [name for bit, name in zip((4, 2, 1), dimensions) if not level & bit]
        for level in range(8)
    ]
    per_level = (
        pre_aggregated.filter(F.col("match_id").isNotNull() | has_text("batsman"))
        .groupingSets(
            [["match_id", "batsman", *subset] for subset in dimension_subsets],
            "match_id",
            "batsman",
            *dimensions,
        )
        .agg(F.grouping_id().cast("int").alias("level"), *sum_columns(SCORING_COLUMNS))
    )
    # Each ball appears in both a match row and a batter row, so sum only match rows to avoid double counting.
    match_row_sums = (
        safe_long_sum(F.when(F.col("match_id").isNotNull(), F.col(name))).alias(name)
        for name in SCORING_COLUMNS
    )
    return (
        per_level.groupBy("level", *dimensions)
        .agg(
            F.count("match_id").alias("match_count"),
            F.count("batsman").alias("batters"),
            *match_row_sums,
        )
        .withColumn("run_rate", run_rate(F.col("runs"), F.col("balls")))
    )


def _first_innings_runs() -> Column:
    return F.try_sum(F.when(F.col("innings") == 1, F.col("runs")))
