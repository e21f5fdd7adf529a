"""Team strengths, fitted jointly to all results with the Bradley-Terry model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.operators.fixed_point import solve
from longstop.sources.storage import materialize
from longstop.teams.fixtures import filter_decided_fixtures, explode_sides

# The prior gives every team this many wins and as many losses against a team of strength 1. This keeps
# an unbeaten team's strength finite and puts disconnected leagues on a common scale.
PRIOR_RESULTS = 5
# Damp the updates: with a full step, two teams that only play each other would oscillate.
_STEP_SIZE = 0.85


def fit_team_strengths(sheets: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fit strengths, each within ``tolerance``, such that team i beats team j with probability s_i / (s_i + s_j).

    Each iteration uses the ratio of a team's wins to its losses, each weighted by how unlikely it
    was, as in Newman, "Efficient Computation of Rankings from Pairwise Comparisons" (2023).
    The solver operates on log-strengths.
    """
    head_to_head = explode_sides(filter_decided_fixtures(sheets)).groupBy(
        "team", "opponent"
    )
    head_to_head = materialize(
        head_to_head.agg(
            F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")
        ),
        "records",
    )

    win_prob = 1 / (1 + F.exp(F.col("rival") - F.col("value")))
    prior_win_prob = 1 / (1 + F.exp(-F.col("value")))
    agg_exprs = F.sum(F.col("wins") * (1 - win_prob)).alias("upward"), F.sum(
        F.col("losses") * win_prob
    ).alias("downward")
    weighted_wins = F.col("upward") + PRIOR_RESULTS * (1 - prior_win_prob)
    weighted_losses = F.col("downward") + PRIOR_RESULTS * prior_win_prob
    proposal = F.col("value") + _STEP_SIZE * F.log(weighted_wins / weighted_losses)
    # The prior alone gives the log-likelihood this much curvature, which bounds the distance to the optimum.
    min_curvature = 2 * PRIOR_RESULTS * prior_win_prob * (1 - prior_win_prob)
    error = F.abs(weighted_wins - weighted_losses) / min_curvature

    def update_strengths(teams: DataFrame) -> DataFrame:
        log_strengths = teams.select("team", "value")
        matchups = head_to_head.join(
            log_strengths.toDF("opponent", "rival"), "opponent"
        ).join(log_strengths, "team")
        team_totals = teams.join(matchups.groupBy("team").agg(*agg_exprs), "team")
        return team_totals.withColumns({"proposal": proposal, "error": error})

    initial_state = head_to_head.groupBy("team").agg(
        F.sum(F.col("wins") + F.col("losses")).alias("played"),
        F.sum("wins").alias("won"),
        F.lit(0.0).alias("value"),
    )
    return solve(initial_state, update_strengths, tolerance).select(
        "team", "played", "won", F.exp("value").alias("strength")
    )
