"""Pre-match winner prediction from both teams' performance before the match date."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import BallFeed
from longstop.functions.cricket import TYPICAL_RUNS_PER_BALL, TYPICAL_WICKETS_PER_BALL
from longstop.models.learning import (
    HOLDOUT_FROM,
    Model,
    PredictionTask,
    classification_metrics,
    fit,
    fit_and_save,
    save_model,
)
from longstop.operators.actions import run_concurrently, union_all
from longstop.operators.history import TWO_YEARS_IN_DAYS
from longstop.sources.storage import materialize
from longstop.teams.form import with_team_histories

_LOOKBACK_DAYS = {"recent": TWO_YEARS_IN_DAYS, "all_time": None}
_FORM_METRICS = ("win_odds", "net_runs", "net_wickets")
# Pseudo-counts that smooth small samples toward an average team: _PRIOR_RESULTS wins and as many
# losses, plus _PRIOR_BALLS balls at typical run and wicket rates.
_PRIOR_RESULTS = 4
_PRIOR_BALLS = 600
_TYPICAL_PER_BALL = {"runs": TYPICAL_RUNS_PER_BALL, "wickets": TYPICAL_WICKETS_PER_BALL}

WINNER_TASK = PredictionTask(
    "match_winner",
    features=tuple(
        f"{period}_{metric}_lead"
        for period in _LOOKBACK_DAYS
        for metric in _FORM_METRICS
    ),
    label="team1_won",
    classes=2,
    penalty=0.02,
)


def winner_features(feed: BallFeed, sheets: DataFrame) -> DataFrame:
    """Compute the difference in each form metric (team1 minus team2) for fixtures with a known date."""
    metric_diffs = (
        _compute_form_metric(F.col(f"team1_{period}"), metric)
        - _compute_form_metric(F.col(f"team2_{period}"), metric)
        for period in _LOOKBACK_DAYS
        for metric in _FORM_METRICS
    )
    feature_cols = (
        diff.alias(name) for diff, name in zip(metric_diffs, WINNER_TASK.features)
    )
    return with_team_histories(feed, sheets, _LOOKBACK_DAYS).select(
        "match_id", "match_date", "team1", "team2", "team1_won", *feature_cols
    )


def train_and_evaluate(
    features: DataFrame, models_dir: str, holdout_from: datetime.date = HOLDOUT_FROM
) -> DataFrame:
    """Train and save a model on decided fixtures before ``holdout_from``, then return holdout win probabilities."""
    model, holdout = fit_and_save(
        WINNER_TASK, _filter_decided(features), "match_date", models_dir, holdout_from
    )
    return holdout.select("match_id", "team1_won", _win_probability(model))


def train_on_all_results(features: DataFrame, models_dir: str) -> str:
    """Train a model on all decided fixtures, save it for scoring upcoming ones, and return its path."""
    model = fit(WINNER_TASK, _filter_decided(features))
    return save_model(
        features.sparkSession,
        model,
        models_dir,
        {"training": model.metrics(_filter_decided(features))},
    )


def predict_unplayed(model: Model, features: DataFrame, sheets: DataFrame) -> DataFrame:
    """Predict the win probability and winner of each dated fixture with no recorded winner or outcome."""
    unplayed = sheets.filter(F.col("winner").isNull() & F.col("outcome").isNull())
    predicted_winner = F.when(
        F.col("team1_win_probability") >= 0.5, F.col("team1")
    ).otherwise(F.col("team2"))
    return (
        features.join(unplayed, "match_id", "left_semi")
        .select("match_id", "match_date", "team1", "team2", _win_probability(model))
        .withColumn("predicted_winner", predicted_winner)
    )


def backtest(
    features: DataFrame, years: Iterable[int] = range(2020, 2025)
) -> DataFrame:
    """Score each year's decided fixtures with a model trained on prior years and a historical team1 win rate baseline."""
    decided = materialize(_filter_decided(features), "backtest")

    def backtest_year(year: int) -> DataFrame:
        train_df = decided.filter(F.col("match_date") < datetime.date(year, 1, 1))
        model = fit(WINNER_TASK, train_df)
        baseline = (train_df.filter("team1_won").count() + 1) / (
            model.training_rows + 2
        )
        return decided.filter(F.year("match_date") == year).select(
            "match_id",
            F.lit(year).alias("test_year"),
            F.lit(model.training_rows).cast("long").alias("training_matches"),
            "team1_won",
            F.lit(baseline).alias("baseline_probability"),
            _win_probability(model),
        )

    return union_all(
        run_concurrently(
            features.sparkSession, *(partial(backtest_year, year) for year in years)
        )
    )


def backtest_summary(scored: DataFrame) -> DataFrame:
    """Compute log loss and accuracy per backtest year for the model and the baseline."""

    def build_metrics(probability_col: str) -> list[Column]:
        return classification_metrics(
            F.col("team1_won").cast("int"),
            F.array(1 - F.col(probability_col), probability_col),
        )

    yearly_metrics = scored.groupBy("test_year").agg(
        *build_metrics("team1_win_probability"),
        *build_metrics("baseline_probability")[1:],
    )
    return yearly_metrics.toDF(
        "test_year",
        "fixtures",
        "log_loss",
        "accuracy",
        "baseline_log_loss",
        "baseline_accuracy",
    )


def _compute_form_metric(history: Column, metric: str) -> Column:
    if metric == "win_odds":
        return F.log(
            (history["won"] + _PRIOR_RESULTS)
            / (history["played"] - history["won"] + _PRIOR_RESULTS)
        )
    stat = metric.removeprefix("net_")
    batting_rate, bowling_rate = (
        (history[f"{stat}_{suffix}"] + _PRIOR_BALLS * _TYPICAL_PER_BALL[stat])
        / (history[f"balls_{suffix}"] + _PRIOR_BALLS)
        for suffix in ("for", "against")
    )
    return batting_rate - bowling_rate


def _filter_decided(features: DataFrame) -> DataFrame:
    return features.filter(F.col("team1_won").isNotNull())


def _win_probability(model: Model) -> Column:
    return model.chances()[1].alias("team1_win_probability")
