"""Machine learning jobs that read from a data directory. Models are saved under ``models`` in the output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.feed.balls import load_feed_and_sheets
from longstop.models import in_play, next_ball, projection, rain, styles, winner
from longstop.models.learning import load_model
from longstop.sources import storage
from longstop.sources.tables import (
    load_base_tables,
    load_deliveries,
    load_if_present,
    save,
)


def train_match_winner_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the match winner model, then return win probabilities for the holdout fixtures."""
    features = winner.winner_features(*load_feed_and_sheets(spark, data_dir))
    return winner.train_and_evaluate(features, _models_dir(spark, output_dir))


def predict_unplayed_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the winner model on all results, save and reload it, and write predictions for unplayed fixtures."""
    feed, sheets = load_feed_and_sheets(spark, data_dir)
    features = storage.materialize(
        winner.winner_features(feed, sheets), "winner-features"
    )
    models_dir = _models_dir(spark, output_dir)
    winner.train_on_all_results(features, models_dir)
    model = load_model(spark, winner.WINNER_TASK, models_dir)
    return save(
        winner.predict_unplayed(model, features, sheets), output_dir, "predictions"
    )


def backtest_winner_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest, write the yearly metrics, and return the scored fixtures."""
    scored = winner.backtest(
        winner.winner_features(*load_feed_and_sheets(spark, data_dir))
    )
    save(winner.backtest_summary(scored), output_dir, "backtest_summary")
    return scored


def chase_win_probability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the chasing team's win probability before each ball, using a model trained on earlier chases."""
    return in_play.chase_win_probability(
        *load_feed_and_sheets(spark, data_dir), _models_dir(spark, output_dir)
    )


def player_win_contribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate win probability added for each batter and bowler by season."""
    feed, sheets = load_feed_and_sheets(spark, data_dir)
    targets = rain.compute_calibrated_targets(
        feed, sheets, load_if_present(spark, data_dir, "match_allotments")
    )
    return in_play.aggregate_win_contributions(
        in_play.compute_ball_swings(
            feed, sheets, targets, _models_dir(spark, output_dir)
        )
    )


def first_innings_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project first-innings totals after ten overs, using a model trained on earlier innings."""
    return projection.project_first_innings(
        *load_base_tables(spark, data_dir), _models_dir(spark, output_dir)
    )


def next_ball_outcome_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict wicket, boundary, dot and other-run probabilities per ball, using a model trained on earlier balls."""
    return next_ball.predict_next_ball_probabilities(
        *load_feed_and_sheets(spark, data_dir), _models_dir(spark, output_dir)
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into five batting styles."""
    return styles.cluster_batting_styles(load_deliveries(spark, data_dir))


def rain_revised_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the par score and revised target for each rain-affected chase."""
    feed, sheets = load_feed_and_sheets(spark, data_dir)
    allotments = load_if_present(spark, data_dir, "match_allotments")
    return rain.compute_calibrated_targets(
        feed, sheets, allotments, rain.fit_depths(feed, sheets)
    )


def _models_dir(spark: SparkSession, output_dir: str | None) -> str:
    return storage.join(output_dir or storage.new_temp_path(spark, "learned"), "models")
