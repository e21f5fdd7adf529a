"""Season projections: expected points and the probability of finishing first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from longstop.operators.joins import salted_join
from longstop.sources.storage import materialize
from longstop.teams.fixtures import fixtures, explode_sides
from longstop.teams.results import (
    LEAGUE_KEY,
    POINTS_FOR_WIN,
    POINTS_IF_UNDECIDED,
    counts_for_points,
)

# A probability estimated from this many trials has a standard error of at most 0.005.
NUM_TRIALS = 10_000

_TEAM_KEYS = [*LEAGUE_KEY, "team"]


def compute_title_odds(
    sheets: DataFrame, strengths: DataFrame, num_trials: int = NUM_TRIALS
) -> DataFrame:
    """Compute current points, ``remaining`` fixtures, ``expected_points`` and ``title_chance`` per team and season.

    A team's win probability is its share of the two teams' ``strengths``; a missing strength defaults to 1.
    Expected points are exact. Title probabilities come from ``num_trials`` Monte Carlo simulations of the
    pending fixtures, with teams tied for first sharing the title. A completed season needs only one trial.
    Results are sampled by hashing the match id and trial, so reruns and task retries are deterministic.
    """
    is_pending = F.col("winner").isNull() & F.col("outcome").isNull()
    scheduled = fixtures(sheets).dropna(subset=LEAGUE_KEY)
    pending = materialize(
        _with_win_probabilities(scheduled.filter(is_pending), strengths), "pending"
    )

    won = F.col("won")
    is_team1 = F.col("team") == F.col("team1")
    points = F.when(won, POINTS_FOR_WIN).when(won.isNull(), POINTS_IF_UNDECIDED)
    expected_points = POINTS_FOR_WIN * F.when(
        is_team1, F.col("team1_chance")
    ).otherwise(1 - F.col("team1_chance"))
    match_points = (
        explode_sides(scheduled.filter(counts_for_points()))
        .select(*_TEAM_KEYS, points.alias("points"))
        .unionByName(
            explode_sides(pending).select(
                *_TEAM_KEYS, expected_points.alias("to_come")
            ),
            allowMissingColumns=True,
        )
    )
    agg_exprs = (
        F.sum("points").alias("points"),
        F.count("to_come").alias("remaining"),
        F.sum("to_come").alias("to_come"),
    )
    standings = materialize(
        match_points.groupBy(*_TEAM_KEYS).agg(*agg_exprs).fillna(0), "points"
    )

    return standings.join(
        _simulate_title_probabilities(standings, pending, num_trials),
        _TEAM_KEYS,
        "left",
    ).select(
        *_TEAM_KEYS,
        "points",
        "remaining",
        F.round(F.col("points") + F.col("to_come"), 9).alias("expected_points"),
        F.coalesce(F.round("title_chance", 12), F.lit(0.0)).alias("title_chance"),
    )


def _with_win_probabilities(pending: DataFrame, strengths: DataFrame) -> DataFrame:
    for side in ("team1", "team2"):
        pending = pending.join(
            strengths.select("team", "strength").toDF(side, f"{side}_strength"),
            side,
            "left",
        )
    team1_strength, team2_strength = (
        F.coalesce(f"{side}_strength", F.lit(1.0)) for side in ("team1", "team2")
    )
    win_prob = (team1_strength / (team1_strength + team2_strength)).alias(
        "team1_chance"
    )
    return pending.select(
        "match_id", *LEAGUE_KEY, "team1", "team2", "team1_won", win_prob
    )


def _simulate_title_probabilities(
    standings: DataFrame, pending: DataFrame, num_trials: int
) -> DataFrame:
    """Estimate title probabilities, partitioning by season and trial so that a very large season causes no skew."""
    trial_keys = [*LEAGUE_KEY, "trial"]
    seasons = standings.groupBy(*LEAGUE_KEY).agg(
        F.max("points").alias("lead"),
        F.when(F.max("remaining") > 0, num_trials).otherwise(1).alias("trials"),
    )
    contenders = salted_join(standings, seasons, LEAGUE_KEY).filter(
        F.col("points") + POINTS_FOR_WIN * F.col("remaining") >= F.col("lead")
    )
    base_points = contenders.select(
        *_TEAM_KEYS,
        "points",
        "trials",
        F.explode(F.sequence(F.lit(1), "trials")).alias("trial"),
    )

    uniform_sample = F.shiftrightunsigned(F.xxhash64("match_id", "trial"), 11) / float(
        1 << 53
    )
    winner = F.when(uniform_sample < F.col("team1_chance"), F.col("team1")).otherwise(
        F.col("team2")
    )
    # Each fixture is a few bytes but explodes into thousands of rows, so fix the partition count to prevent coalescing.
    repartitioned = pending.repartition(
        int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions")), "match_id"
    )
    simulated_wins = repartitioned.withColumn(
        "trial", F.explode(F.sequence(F.lit(1), F.lit(num_trials)))
    ).select(*trial_keys, winner.alias("team"), F.lit(POINTS_FOR_WIN).alias("points"))
    final_points = (
        base_points.unionByName(simulated_wins, allowMissingColumns=True)
        .groupBy(*trial_keys, "team")
        .agg(F.sum("points").alias("points"), F.max("trials").alias("trials"))
        .dropna(subset="trials")
    )
    ranked = final_points.withColumn(
        "place",
        F.rank().over(Window.partitionBy(*trial_keys).orderBy(F.desc("points"))),
    )
    share = 1 / F.count("*").over(Window.partitionBy(*trial_keys)) / F.col("trials")
    champions = ranked.filter("place = 1").withColumn("share", share)
    return champions.groupBy(*_TEAM_KEYS).agg(F.sum("share").alias("title_chance"))
