"""Revised targets and par scores for rain-shortened chases.

Implements the method of Duckworth and Lewis (1998). A team has two resources: balls and wickets. The
marginal value of a ball decays exponentially, at a rate that increases with wickets lost. The target
is the first-innings score scaled by the ratio of the teams' available resources. Par is that score
scaled by the resources the chasing team has used.

Targets depend only on the overs allotted by the umpires, never on the outcome of the chase.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import BallFeed, is_regular, pair_innings_scores
from longstop.functions.cricket import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    TIE,
    WICKETS_PER_INNINGS,
)
from longstop.functions.text import has_text, is_blank
from longstop.operators.ordered import group_aggregate
from longstop.sources.storage import materialize

# Per-ball decay rate at which ten overs hold 57% of the resources of twenty, as in the standard Duckworth-Lewis table.
STANDARD_DECAY = 0.0045
# Fallback when there is no training data: all wickets are weighted equally.
LINEAR_DEPTHS = tuple(
    1 - wickets_lost / WICKETS_PER_INNINGS
    for wickets_lost in range(WICKETS_PER_INNINGS)
)
NUM_FOLDS = 5

_DECAY_GRID = [step / 10_000 for step in range(1, 151)]
_DEPTH_GRID = np.linspace(0.01, 1, 100)


@dataclass(frozen=True)
class ResourceModel:
    """Batting resources as a function of balls remaining and wickets lost.

    ``depths[w]`` is the fraction of its runs that a team with ``w`` wickets down could still score
    given unlimited balls. ``decays`` holds one decay rate per fold, and each match uses its fold's rate.
    """

    decays: Sequence[float] = (STANDARD_DECAY,)
    depths: Sequence[float] = LINEAR_DEPTHS

    def worth(self, balls_left: Column, wickets_lost: Column) -> Column:
        """Return the resources remaining in the given state. Requires a ``match_id`` column."""
        decay = F.lit(list(self.decays))[_fold_id(len(self.decays))]
        depth = F.get(F.lit(list(self.depths)), wickets_lost.cast("int"))
        is_complete = (wickets_lost >= WICKETS_PER_INNINGS) | (balls_left <= 0)
        return F.when(is_complete, 0.0).otherwise(
            -depth * F.expm1(-decay * balls_left / depth)
        )


def rain_chases(feed: BallFeed, sheets: DataFrame, allotments: DataFrame) -> DataFrame:
    """Return the scores and allotted balls of both innings for each match decided by the rain rule.

    Unknown allotments are null, unless the first innings reached the last possible over, which implies a full one.
    """
    rain_matches = sheets.filter(has_text("method")).select(
        "match_id", "match_date", "winner", "outcome"
    )
    scores = pair_innings_scores(
        feed.joined(rain_matches, "left_semi").innings_scores(is_regular())
    )
    inferred_allotment = F.when(
        _balls_in_started_overs("first") == BALLS_PER_INNINGS, BALLS_PER_INNINGS
    )
    return (
        scores.dropna(subset=["first_runs", "second_runs"])
        .join(rain_matches, "match_id")
        .join(allotments, "match_id", "left")
        .withColumn(
            "first_allotted",
            F.coalesce(_balls_allotted("first_overs"), inferred_allotment),
        )
        .withColumn("balls_allotted", _balls_allotted("second_overs"))
    )


def fit_depths(feed: BallFeed, sheets: DataFrame) -> Sequence[float]:
    """Fit ``depths`` by least squares to the remaining runs in completed first innings unaffected by rain.

    Deliveries are first averaged by balls remaining and wickets lost, so at most 1,200 rows are collected.
    """
    no_rain_feed = feed.joined(sheets.filter(is_blank("method")), "left_semi")
    totals = {
        f"all_{name}": group_aggregate(F.sum, F.col(name).cast("long"))
        for name in ("runs", "is_legal", "is_wicket")
    }
    balls_left = BALLS_PER_INNINGS - F.col("balls_before")
    reached_last_over = F.col("all_is_legal") > BALLS_PER_INNINGS - BALLS_PER_OVER
    states = (
        no_rain_feed.states(where=F.col("innings") == 1, **totals)
        .filter(reached_last_over | (F.col("all_is_wicket") >= WICKETS_PER_INNINGS))
        .filter((balls_left > 0) & (F.col("wickets_before") < WICKETS_PER_INNINGS))
        .groupBy(balls_left, "wickets_before")
        .agg(F.count("*"), F.avg(F.col("all_runs") - F.col("runs_before")))
        .collect()
    )
    if not states:
        return LINEAR_DEPTHS
    columns = np.array(states).T
    _, depths = min(_fit_depths_for_decay(decay, *columns) for decay in _DECAY_GRID)
    return depths


def calibrate_decays(chases: DataFrame, num_folds: int = NUM_FOLDS) -> list[float]:
    """For each fold, grid search for the decay rate that reproduces the most declared results in the other folds.

    This approximates the official resource table without leaking a match's result into its own
    target. Chases with an unknown allotment are ignored. If rates tie or there are no matches, the
    rate closest to ``STANDARD_DECAY`` is chosen.
    """
    decay = F.col("decay")
    resource_ratio = F.expm1(-decay * F.col("balls_allotted")) / F.expm1(
        -decay * F.col("first_allotted")
    )
    matches_result = _matches_declared_result(
        F.floor(F.col("first_runs") * resource_ratio)
    )
    trials = chases.withColumn("decay", F.explode(F.lit(_DECAY_GRID)))
    fold_counts = trials.groupBy(_fold_id(num_folds), decay).agg(
        F.count_if(matches_result)
    )
    correct_counts = {
        (fold, decay): count for fold, decay, count in fold_counts.collect()
    }

    def score_decay(decay: float, holdout_fold: int) -> tuple[int, float]:
        num_correct = sum(
            correct_counts.get((fold, decay), 0)
            for fold in range(num_folds)
            if fold != holdout_fold
        )
        return num_correct, -abs(decay - STANDARD_DECAY)

    return [
        max(_DECAY_GRID, key=lambda decay: score_decay(decay, fold))
        for fold in range(num_folds)
    ]


def compute_revised_targets(
    chases: DataFrame, resource_model: ResourceModel = ResourceModel()
) -> DataFrame:
    """Compute the revised target, final par score and team ahead of par for each row of ``rain_chases``.

    These are null if an allotment is unknown. In that case ``target_at_least`` and ``target_at_most``
    bound the target, based on the overs started and the maximum possible overs.
    """

    def initial_resources(balls: Column) -> Column:
        return resource_model.worth(balls, F.lit(0))

    def scale_score(chase_resources: Column, first_allotted: Column) -> Column:
        return F.floor(
            F.col("first_runs") * (chase_resources / initial_resources(first_allotted))
        )

    first_balls = F.col("first_allotted")
    second_balls = F.col("balls_allotted")
    max_balls = F.lit(BALLS_PER_INNINGS)
    unused_resources = resource_model.worth(
        second_balls - F.col("second_legal_balls"), F.col("second_wickets")
    )
    target_bounds = (
        scale_score(
            initial_resources(
                F.coalesce(second_balls, _balls_in_started_overs("second"))
            ),
            F.coalesce(first_balls, max_balls),
        )
        + 1,
        scale_score(
            initial_resources(F.coalesce(second_balls, max_balls)),
            F.coalesce(first_balls, _balls_in_started_overs("first")),
        )
        + 1,
    )
    scored = chases.withColumns(
        {
            "to_tie": scale_score(initial_resources(second_balls), first_balls),
            "par_score": scale_score(
                initial_resources(second_balls) - unused_resources, first_balls
            ),
        }
    )
    return scored.select(
        "match_id",
        "first_runs",
        "second_runs",
        "second_wickets",
        "first_allotted",
        "balls_allotted",
        F.col("to_tie").isNotNull().alias("allotment_is_certain"),
        (initial_resources(second_balls) / initial_resources(first_balls)).alias(
            "resource_share"
        ),
        (F.col("to_tie") + 1).alias("revised_target"),
        F.least(*target_bounds).alias("target_at_least"),
        F.greatest(*target_bounds).alias("target_at_most"),
        "par_score",
        _team_ahead_of_par(F.col("par_score")).alias("par_winner"),
        _matches_declared_result(F.col("to_tie")).alias("agrees_with_sheet"),
    )


def compute_calibrated_targets(
    feed: BallFeed,
    sheets: DataFrame,
    allotments: DataFrame,
    depths: Sequence[float] = LINEAR_DEPTHS,
) -> DataFrame:
    """Run ``compute_revised_targets`` on a feed with out-of-fold decay rates. ``depths`` only affects par scores."""
    chases = materialize(rain_chases(feed, sheets, allotments), "rain-chases")
    return compute_revised_targets(
        chases, ResourceModel(calibrate_decays(chases), depths)
    )


def _fit_depths_for_decay(
    decay: float,
    balls_left: np.ndarray,
    wickets: np.ndarray,
    counts: np.ndarray,
    runs: np.ndarray,
) -> tuple[float, list[float]]:
    """Return the squared error and best-fit depths for one decay rate. Depths strictly decrease with wickets lost."""
    resources = -_DEPTH_GRID[:, None] * np.expm1(
        -decay * balls_left / _DEPTH_GRID[:, None]
    )
    baseline_weights = counts * (wickets == wickets.min()) * resources[-1]
    scale = (baseline_weights * runs).sum() / (baseline_weights * resources[-1]).sum()
    squared_errors = counts * (scale * resources - runs) ** 2
    total_error = squared_errors[-1, wickets == 0].sum()
    depths = [1.0]
    for wickets_lost in range(1, WICKETS_PER_INNINGS):
        error_by_depth = squared_errors[:, wickets == wickets_lost].sum(axis=1)
        total_error += error_by_depth.min()
        depths.append(
            min(_DEPTH_GRID[error_by_depth.argmin()].item(), 0.99 * depths[-1])
        )
    return total_error, depths


def _fold_id(num_folds: int) -> Column:
    return F.pmod(F.xxhash64("match_id"), F.lit(num_folds)).cast("int")


def _balls_allotted(overs_col: str) -> Column:
    """Convert allotted overs to balls, accepting values that scorers entered as balls. Other invalid values become null."""
    value = F.col(overs_col)
    is_in_balls = value.between(OVERS_PER_INNINGS + 1, BALLS_PER_INNINGS) & (
        value % BALLS_PER_OVER == 0
    )
    return F.when(value.between(1, OVERS_PER_INNINGS), value * BALLS_PER_OVER).when(
        is_in_balls, value
    )


def _balls_in_started_overs(innings_prefix: str) -> Column:
    overs_started = F.greatest(
        F.ceil(F.col(f"{innings_prefix}_legal_balls") / BALLS_PER_OVER), F.lit(1)
    )
    return F.least(overs_started * BALLS_PER_OVER, F.lit(BALLS_PER_INNINGS)).cast("int")


def _team_ahead_of_par(runs_to_tie: Column) -> Column:
    margin = F.col("second_runs") - runs_to_tie
    return F.when(margin > 0, F.col("second_team")).when(
        margin < 0, F.col("first_team")
    )


def _matches_declared_result(runs_to_tie: Column) -> Column:
    is_tied = F.col("second_runs") == runs_to_tie
    matches_result = F.when(is_tied, F.col("outcome") == TIE).otherwise(
        _team_ahead_of_par(runs_to_tie) == F.col("winner")
    )
    return F.when(runs_to_tie.isNotNull(), F.coalesce(matches_result, F.lit(False)))
