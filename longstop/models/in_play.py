"""Ball-by-ball win probability and win probability added per player."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import RECORD_KEY, BallFeed
from longstop.feed.chases import chase_states, chaser_won, build_match_states
from longstop.functions.cricket import (
    BALLS_PER_INNINGS,
    TIE,
    TYPICAL_RUNS_PER_BALL,
    WICKETS_PER_INNINGS,
)
from longstop.functions.text import has_text, is_blank
from longstop.models.learning import (
    HOLDOUT_FROM,
    PredictionTask,
    clamp,
    fit,
    fit_and_save,
    save_model,
    materialize_training_data,
)
from longstop.operators.ordered import OrderedGroups, lead
from longstop.teams.fixtures import filter_dated_sheets

_CHASE_FEATURES = (
    "log_required_rate",
    "runs_to_get",
    "time_to_bat",
    "depth",
    "log_wickets",
    "conditions",
)
_FIRST_INNINGS_FEATURES = ("is_setting", "runs_ahead", "balls_in_hand", "depth_lost")

CHASE_TASK = PredictionTask(
    "chase_win", _CHASE_FEATURES, label="chaser_won", classes=2, discrete=True
)
WHOLE_MATCH_TASK = PredictionTask(
    "in_play_win",
    _CHASE_FEATURES + _FIRST_INNINGS_FEATURES,
    label="chaser_won",
    classes=2,
    discrete=True,
)

# Scores above this cap come from invalid records and add no information.
_MAX_RUNS = 400
_TYPICAL_TARGET = round(BALLS_PER_INNINGS * TYPICAL_RUNS_PER_BALL) + 1
# Maps each pre-ball innings total to the column holding that ball's increment.
_RUNNING_TOTAL_COLUMNS = {
    "runs_before": "runs",
    "balls_before": "is_legal",
    "wickets_before": "is_wicket",
}


def chase_win_probability(
    feed: BallFeed,
    sheets: DataFrame,
    models_dir: str,
    holdout_from: datetime.date = HOLDOUT_FROM,
) -> DataFrame:
    """Fit and save a model on earlier chases, and return the chasing team's win probability before each holdout ball."""
    states = chase_states(feed, filter_dated_sheets(sheets), "match_date").filter(
        F.col("chaser_won").isNotNull()
    )
    output_cols = [
        *RECORD_KEY,
        "runs_needed",
        "balls_left",
        "wickets_left",
        "chaser_won",
    ]
    features_df = states.withColumns(_chase_features()).select(
        *output_cols, "match_date", *CHASE_TASK.features
    )
    model, holdout_df = fit_and_save(
        CHASE_TASK, features_df, "match_date", models_dir, holdout_from
    )
    return holdout_df.select(*output_cols, model.chances()[1].alias("win_probability"))


def compute_ball_swings(
    feed: BallFeed, sheets: DataFrame, rain_targets: DataFrame, models_dir: str
) -> DataFrame:
    """Return every ball of innings 1 and 2 with its ``swing``, the change in the batting team's win probability.

    The probability after a ball is the probability before the next. After the last ball it is the match
    result (0.5 for a tie), or the prediction for the final state if the result is unknown. From one team's
    perspective, a match's swings therefore sum to the final probability minus the initial one.

    The model is descriptive rather than predictive, so it is trained on all decided matches unaffected by rain.
    A rain-affected chase is scored against its row from ``rain.compute_revised_targets``, or as a full chase if
    that row has no target. A chase with a missing first innings is scored against a typical total.
    """
    revised_targets = rain_targets.filter("allotment_is_certain").select(
        "match_id", "revised_target", "first_allotted", "balls_allotted"
    )
    match_details = sheets.join(revised_targets, "match_id", "left")
    states = feed.join_matches(
        build_match_states(feed, "striker", "bowler"), match_details, "left"
    )
    is_chase = F.col("innings") == 2
    allotted_balls = F.when(is_chase, F.col("balls_allotted")).otherwise(
        F.col("first_allotted")
    )
    output_cols = [*RECORD_KEY, "innings", "season", "striker", "bowler"]
    balls = materialize_training_data(
        WHOLE_MATCH_TASK,
        states.select(
            *output_cols,
            *_RUNNING_TOTAL_COLUMNS,
            *_RUNNING_TOTAL_COLUMNS.values(),
            F.coalesce("revised_target", "target", F.lit(_TYPICAL_TARGET)).alias(
                "target"
            ),
            F.coalesce(allotted_balls, F.lit(BALLS_PER_INNINGS)).alias("allotted"),
            F.when(F.col("outcome") == TIE, 0.5)
            .otherwise(chaser_won().cast("double"))
            .alias("result"),
            F.when(
                is_blank("method") & F.col("target").isNotNull(), chaser_won()
            ).alias("chaser_won"),
        ),
    )
    pre_ball_df = _with_features(balls)
    train_df = pre_ball_df.filter(F.col("chaser_won").isNotNull())
    model = fit(WHOLE_MATCH_TASK, train_df)
    save_model(
        balls.sparkSession, model, models_dir, {"training": model.metrics(train_df)}
    )

    post_ball_df = pre_ball_df.withColumn("before", model.chances()[1]).withColumns(
        {
            total: F.col(total) + F.col(increment).cast("long")
            for total, increment in _RUNNING_TOTAL_COLUMNS.items()
        }
    )
    scored_df = _with_features(post_ball_df).select(
        *output_cols,
        "before",
        F.coalesce("result", model.chances()[1]).alias("if_last"),
    )
    match_window = OrderedGroups(
        ["match_id"], ["innings", "ball_seq"], feed.outsize_matches
    )
    chaser_delta = F.coalesce("after", "if_last") - F.col("before")
    transitions_df = match_window.annotate(scored_df, after=lead("before"))
    return transitions_df.select(
        *output_cols,
        F.when(is_chase, chaser_delta).otherwise(-chaser_delta).alias("swing"),
    )


def aggregate_win_contributions(swings: DataFrame) -> DataFrame:
    """Sum batting and bowling win probability added by season and player. The striker's gain is the bowler's loss."""
    is_batting = F.col("bats")
    roles = F.stack(
        F.lit(2),
        "striker",
        F.lit(True),
        F.col("swing"),
        "bowler",
        F.lit(False),
        -F.col("swing"),
    )
    return (
        swings.select("season", roles.alias("player", "bats", "credit"))
        .groupBy("season", "player")
        .agg(
            F.count_if(is_batting).alias("balls_faced"),
            F.count_if(~is_batting).alias("balls_bowled"),
            F.sum(F.when(is_batting, F.col("credit")).otherwise(0.0)).alias(
                "batting_contribution"
            ),
            F.sum(F.when(~is_batting, F.col("credit")).otherwise(0.0)).alias(
                "bowling_contribution"
            ),
            F.sum("credit").alias("total_contribution"),
        )
        .filter(has_text("player"))
    )


def _with_features(balls: DataFrame) -> DataFrame:
    """Add feature columns for both innings. Features that don't apply to a ball's innings are set to 0."""
    is_chase = F.col("innings") == 2
    remaining = {
        "runs_needed": F.col("target") - F.col("runs_before"),
        "balls_left": F.col("allotted") - F.col("balls_before"),
        "wickets_left": WICKETS_PER_INNINGS - F.col("wickets_before"),
    }
    return balls.withColumns(remaining).withColumns(
        {
            name: F.when(condition, value).otherwise(0.0)
            for condition, features in (
                (is_chase, _chase_features()),
                (~is_chase, _first_innings_features()),
            )
            for name, value in features.items()
        }
    )


def _chase_features() -> dict[str, Column]:
    """Build chase features. Most are scaled by sqrt(balls left), as the standard deviation of future runs grows with it."""
    runs_needed = clamp(F.col("runs_needed"), 0.5, _MAX_RUNS)
    balls_left = clamp(F.col("balls_left"), 0.5, BALLS_PER_INNINGS)
    scale = F.sqrt(balls_left)
    expected_runs = balls_left * TYPICAL_RUNS_PER_BALL
    log_wickets = F.log(
        clamp(F.col("wickets_left"), 0.5, WICKETS_PER_INNINGS) / WICKETS_PER_INNINGS
    )
    target_rate = clamp(F.col("target"), 0, _MAX_RUNS) / BALLS_PER_INNINGS
    return {
        "log_required_rate": F.log(runs_needed / expected_runs),
        "runs_to_get": (runs_needed - expected_runs) / scale,
        "time_to_bat": scale,
        "depth": scale * log_wickets,
        "log_wickets": log_wickets,
        "conditions": scale * (target_rate - TYPICAL_RUNS_PER_BALL),
    }


def _first_innings_features() -> dict[str, Column]:
    """Build features that compare a first innings with a typical innings at the same stage."""
    balls_left = clamp(F.col("balls_left"), 0, BALLS_PER_INNINGS)
    wickets_left = clamp(F.col("wickets_left"), 0, WICKETS_PER_INNINGS)
    return {
        "is_setting": F.lit(1.0),
        "runs_ahead": clamp(F.col("runs_before"), 0, _MAX_RUNS)
        - (F.col("allotted") - balls_left) * TYPICAL_RUNS_PER_BALL,
        "balls_in_hand": balls_left,
        "depth_lost": balls_left * (1 - F.sqrt(wickets_left / WICKETS_PER_INNINGS)),
    }
