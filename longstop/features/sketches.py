"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every player name."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.features.core import filter_in_play_deliveries, innings_totals
from longstop.functions.cricket import REGULAR_INNINGS
from longstop.functions.text import has_text

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch of this size has a count error of at most 0.022% of the rows.
MAX_TRACKED_NAMES = 10_000
# Global sketches are merged in two stages, so the final task receives at most this many.
MERGE_FAN_IN = 256


def player_sketches(deliveries: DataFrame) -> DataFrame:
    """Return each venue's ball count and HyperLogLog sketches of its players and batter-bowler pairs.

    Deliveries with a blank venue are grouped under the empty string so they still count toward overall totals.
    """
    batsman = _null_if_blank("batsman")
    bowler = _null_if_blank("bowler")
    normalized = filter_in_play_deliveries(deliveries).select(
        "venue", batsman.alias("batsman"), bowler.alias("bowler")
    )
    pair_hash = F.when(
        F.col("batsman").isNotNull() & F.col("bowler").isNotNull(),
        F.xxhash64("batsman", "bowler"),
    )
    return normalized.groupBy(
        F.coalesce(_null_if_blank("venue"), F.lit("")).alias("venue")
    ).agg(
        F.count("*").alias("balls"),
        F.hll_union(
            *(F.hll_sketch_agg(role, HLL_PRECISION) for role in ("batsman", "bowler"))
        ).alias("players"),
        F.hll_sketch_agg(pair_hash, HLL_PRECISION).alias("pairings"),
    )


def merge_player_sketches(
    existing_sketches: DataFrame, new_sketches: DataFrame
) -> DataFrame:
    """Merge the sketches of two batches, equivalent to sketching both batches together."""
    return (
        existing_sketches.unionByName(new_sketches)
        .groupBy("venue")
        .agg(*_sketch_merge_aggregates())
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts of players and batter-bowler pairs, per non-blank venue and overall."""
    partial_sketches = sketches.groupBy(
        F.pmod(F.xxhash64("venue"), F.lit(MERGE_FAN_IN))
    ).agg(*_sketch_merge_aggregates())
    overall = partial_sketches.groupBy(
        F.lit("all").alias("scope"), F.lit("").alias("venue")
    ).agg(*_sketch_merge_aggregates())
    per_venue = sketches.filter(F.col("venue") != "").withColumn(
        "scope", F.lit("venue")
    )
    return overall.unionByName(per_venue).withColumns(
        {name: F.hll_sketch_estimate(name) for name in ("players", "pairings")}
    )


def estimate_innings_quantiles(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of first- and second-innings totals, per non-blank venue and overall."""
    totals = (
        innings_totals(deliveries.filter(F.col("innings") <= REGULAR_INNINGS))
        .join(matches.filter(has_text("venue")), "match_id", "left")
        .select("venue", "innings", "runs")
    )
    venue_keys = F.when(F.col("venue").isNull(), F.array(F.lit(""))).otherwise(
        F.array(F.lit(""), "venue")
    )
    quantiles = F.percentile_approx("runs", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        totals.withColumn("venue", F.explode(venue_keys))
        .groupBy(
            F.when(F.col("venue") == "", "all").otherwise("venue").alias("scope"),
            "venue",
            "innings",
        )
        .agg(
            F.count("*").alias("innings_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_frequent_players(
    deliveries: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the batters and bowlers estimated to account for at least ``min_share`` of all balls."""
    role_columns = {"bat": "batsman", "bowl": "bowler"}
    partial_sketches = (
        filter_in_play_deliveries(deliveries)
        .groupBy(F.spark_partition_id() % MERGE_FAN_IN)
        .agg(
            F.count("*").alias("balls"),
            *(
                F.expr(f"approx_top_k_accumulate({name}, {MAX_TRACKED_NAMES})").alias(
                    role
                )
                for role, name in role_columns.items()
            ),
        )
    )
    merged_sketches = (
        partial_sketches.unpivot("balls", list(role_columns), "role", "summary")
        .groupBy("role")
        .agg(
            F.sum("balls").alias("total_balls"),
            F.expr(f"approx_top_k_combine(summary, {MAX_TRACKED_NAMES})").alias(
                "summary"
            ),
        )
    )
    # k is an upper bound on the number of players that can each reach min_share.
    top_k = F.expr(
        f"approx_top_k_estimate(summary, {min(ceil(2 / min_share), MAX_TRACKED_NAMES)})"
    )
    estimates = merged_sketches.select(
        "role", F.inline(top_k).alias("player", "estimated_balls"), "total_balls"
    )
    return estimates.filter(
        has_text("player")
        & (F.col("estimated_balls") >= min_share * F.col("total_balls"))
    )


def _null_if_blank(name: str) -> Column:
    return F.when(has_text(name), F.col(name))


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("balls").alias("balls"),
        *(F.hll_union_agg(name).alias(name) for name in ("players", "pairings")),
    ]
