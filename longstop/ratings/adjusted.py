"""Opponent-adjusted runs per ball, using a ridge regression with one effect per batter and per bowler."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.features.core import sum_columns
from longstop.features.players import duels
from longstop.operators.fixed_point import solve
from longstop.operators.tiles import TiledEdges, tiled
from longstop.sources.storage import Checkpoints

# Regularization strength: effects are shrunk as if each player had this many extra balls at the global mean.
PRIOR_BALLS = 120


def compute_opponent_adjusted_ratings(
    deliveries: DataFrame, tolerance: float = 0.0005
) -> DataFrame:
    """Compute each player's opponent-adjusted runs per ball as batter and bowler, within ``tolerance`` runs.

    Given one role's effects, the other's have a closed-form solution. The solver therefore tracks only
    bowler effects, and each iteration fits the batters and then refits the bowlers (alternating least squares).
    """
    matchups = (
        duels(deliveries)
        .groupBy("batsman", "bowler")
        .agg(F.count("*").alias("balls"), F.sum("runs").alias("runs"))
    )
    mean = F.sum("runs") / F.sum("balls")
    matchups, metrics = Checkpoints(deliveries.sparkSession, "duels").save_and_measure(
        matchups, mean=mean
    )
    mean = F.lit(metrics["mean"]).cast("double")

    def fit_effects(
        edges: TiledEdges | DataFrame, role: str, opponents: DataFrame
    ) -> DataFrame:
        """Fit the ``effect`` of each player in ``role``, given ``opponents`` as ``(name, effect)``."""
        residual_sum = F.sum(F.col("runs") - F.col("balls") * (mean + F.col("effect")))
        by_player = edges.join(opponents, opponents.columns[0]).groupBy(role)
        return by_player.agg(
            *sum_columns(["balls", "runs"]),
            (residual_sum / (F.sum("balls") + PRIOR_BALLS)).alias("effect"),
        )

    def fit_batter_effects(
        edges: TiledEdges | DataFrame, bowlers: DataFrame
    ) -> DataFrame:
        return fit_effects(
            edges, "batsman", bowlers.select("bowler", F.col("value").alias("effect"))
        )

    def update_bowler_effects(edges: TiledEdges, bowlers: DataFrame) -> DataFrame:
        refitted = fit_effects(
            edges,
            "bowler",
            fit_batter_effects(edges, bowlers).select("batsman", "effect"),
        )
        # The gradient of the loss divided by its minimum curvature bounds the distance to the optimum.
        error = (
            F.abs(F.col("proposal") - F.col("value"))
            * (F.col("balls") + PRIOR_BALLS)
            / PRIOR_BALLS
        )
        proposals = refitted.select("bowler", F.col("effect").alias("proposal"))
        return bowlers.join(proposals, "bowler").withColumn("error", error)

    def select_ratings(
        players: DataFrame, player_col: str, role: str, effect_col: str
    ) -> DataFrame:
        rating = (mean + F.col(effect_col)).alias("adjusted_runs_per_ball")
        return players.select(
            F.col(player_col).alias("player"),
            F.lit(role).alias("role"),
            "balls",
            "runs",
            rating,
        )

    initial_state = matchups.groupBy("bowler").agg(
        *sum_columns(["balls", "runs"]), F.lit(0.0).alias("value")
    )
    with tiled(matchups, "bowler", "batsman") as edges:
        bowlers = solve(initial_state, partial(update_bowler_effects, edges), tolerance)
    return select_ratings(
        fit_batter_effects(matchups, bowlers), "batsman", "bat", "effect"
    ).unionByName(select_ratings(bowlers, "bowler", "bowl", "value"))
