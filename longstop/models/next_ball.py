"""Predict next-ball outcome probabilities from player history and match state."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import RECORD_KEY, BallFeed, is_regular
from longstop.functions.coerce import zero_if_null
from longstop.functions.cricket import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    FIRST_DEATH_OVER,
    LAST_POWERPLAY_OVER,
    WICKETS_PER_INNINGS,
    is_boundary,
)
from longstop.functions.text import fold, has_text
from longstop.models.learning import HOLDOUT_FROM, PredictionTask, clamp, fit_and_save
from longstop.operators.history import lookback_window
from longstop.operators.sizing import shuffle_partitions_for
from longstop.sources.storage import materialize
from longstop.teams.fixtures import filter_dated_sheets

# Prior probability of each outcome, in class index order. Small samples are smoothed toward
# these priors with a pseudo-count of _PRIOR_BALLS.
OUTCOME_PRIORS = {"wicket": 0.05, "boundary": 0.16, "dot": 0.31, "other": 0.48}
_PRIOR_BALLS = 150

_ENTITIES = ("striker", "bowler", "pitch")
_TRACKED_OUTCOMES = ("wicket", "boundary", "dot")
_MATCH_STATE_FEATURES = (
    "is_chase",
    "is_powerplay",
    "is_death",
    "progress",
    "wickets_down",
)

NEXT_BALL_TASK = PredictionTask(
    "next_ball_outcome",
    features=(
        *_MATCH_STATE_FEATURES,
        *(
            f"{entity}_{outcome}"
            for entity in _ENTITIES
            for outcome in _TRACKED_OUTCOMES
        ),
    ),
    label="outcome",
    classes=len(OUTCOME_PRIORS),
)


def build_next_ball_features(feed: BallFeed, sheets: DataFrame) -> DataFrame:
    """Build the ``outcome`` label and pre-delivery features for each ball in matches with a known date."""
    is_four_or_six = is_boundary(F.col("runs_off_bat"))
    is_dot = F.col("runs") == 0
    outcome = (
        F.when(F.col("is_wicket"), 0)
        .when(is_four_or_six, 1)
        .when(is_dot, 2)
        .otherwise(3)
    )
    over = F.coalesce("over", F.floor(F.col("balls_before") / BALLS_PER_OVER))
    state_exprs = (
        F.col("innings") == 2,
        over <= LAST_POWERPLAY_OVER,
        over >= FIRST_DEATH_OVER,
        clamp(F.col("balls_before") / BALLS_PER_INNINGS, 0, 1),
        clamp(F.col("wickets_before") / WICKETS_PER_INNINGS, 0, 1),
    )
    match_info = filter_dated_sheets(sheets).select(
        "match_id", "match_date", fold("pitch_type").alias("pitch")
    )
    states = feed.join_matches(
        feed.states("over", "striker", "bowler", "runs_off_bat", where=is_regular()),
        match_info,
    )
    state_cols = (
        expr.cast("double").alias(name)
        for name, expr in zip(_MATCH_STATE_FEATURES, state_exprs)
    )
    balls = materialize(
        states.select(
            *RECORD_KEY, "match_date", *_ENTITIES, outcome.alias("outcome"), *state_cols
        ),
        "balls",
    )
    features = balls
    for entity in _ENTITIES:
        features = features.join(
            _compute_outcome_log_ratios(balls, entity), [entity, "match_date"], "left"
        )
    return features.fillna(0.0, list(NEXT_BALL_TASK.features)).drop(*_ENTITIES)


def predict_next_ball_probabilities(
    feed: BallFeed,
    sheets: DataFrame,
    models_dir: str,
    holdout_from: datetime.date = HOLDOUT_FROM,
) -> DataFrame:
    """Train and save the model, then return predicted probabilities and actual outcomes for the holdout set."""
    with shuffle_partitions_for(sheets.sparkSession, feed.size):
        features = build_next_ball_features(feed, sheets)
        model, holdout = fit_and_save(
            NEXT_BALL_TASK, features, "match_date", models_dir, holdout_from
        )
    probability_cols = (
        prob.alias(f"p_{outcome}")
        for outcome, prob in zip(OUTCOME_PRIORS, model.chances())
    )
    return holdout.select(
        *RECORD_KEY,
        F.get(F.lit(list(OUTCOME_PRIORS)), "outcome").alias("actual"),
        *probability_cols,
    )


def _compute_outcome_log_ratios(balls: DataFrame, entity: str) -> DataFrame:
    """Compute the log ratio of smoothed historical outcome rates to their priors, per entity and match date."""
    counts = (
        F.count_if(F.col("outcome") == index).alias(outcome)
        for index, outcome in enumerate(_TRACKED_OUTCOMES)
    )
    daily_counts = (
        balls.groupBy(entity, "match_date")
        .agg(F.count("*").alias("balls"), *counts)
        .filter(has_text(entity))
    )
    window = lookback_window([entity], "match_date", None)
    past_counts = {
        name: zero_if_null(F.sum(name).over(window))
        for name in ("balls", *_TRACKED_OUTCOMES)
    }

    def log_ratio(outcome: str) -> Column:
        return F.log(
            (past_counts[outcome] / OUTCOME_PRIORS[outcome] + _PRIOR_BALLS)
            / (past_counts["balls"] + _PRIOR_BALLS)
        )

    return daily_counts.select(
        entity,
        "match_date",
        *(
            log_ratio(outcome).alias(f"{entity}_{outcome}")
            for outcome in _TRACKED_OUTCOMES
        ),
    )
