"""Cluster batters by batting style."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.features.core import filter_in_play_deliveries, drop_blank_players
from longstop.functions.cricket import FIRST_DEATH_OVER, is_boundary
from longstop.operators.actions import run_concurrently
from longstop.sources.storage import Checkpoints

STYLE_FEATURES = ("runs_per_ball", "dot_share", "boundary_share", "death_share")
# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def build_batting_profiles(deliveries: DataFrame, min_balls: int) -> DataFrame:
    """Compute ``STYLE_FEATURES`` for each named batter who has faced at least ``min_balls`` balls."""
    runs = F.col("runs")
    feature_exprs = (
        runs,
        runs == 0,
        is_boundary(runs),
        F.col("over") >= FIRST_DEATH_OVER,
    )
    means = (
        F.avg(expr.cast("long")).alias(name)
        for name, expr in zip(STYLE_FEATURES, feature_exprs)
    )
    batters = (
        filter_in_play_deliveries(deliveries)
        .groupBy(F.col("batsman").alias("player"))
        .agg(F.count("*").alias("balls"), *means)
    )
    return drop_blank_players(batters.filter(F.col("balls") >= min_balls))


def cluster_batting_styles(
    deliveries: DataFrame, num_clusters: int = 5, min_balls: int = 60
) -> DataFrame:
    """Assign each batting profile a ``cluster`` using k-means on the standardised features."""
    spark = deliveries.sparkSession
    profiles, stats = Checkpoints(spark, "profiles").save_and_measure(
        build_batting_profiles(deliveries, min_balls),
        players=F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in STYLE_FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in STYLE_FEATURES},
    )
    if not stats["players"]:
        return profiles.withColumn("cluster", F.lit(0))
    scaled_cols = (
        (F.col(name) - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1.0)
        for name in STYLE_FEATURES
    )
    features = profiles.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    # The default solver fails when there are fewer distinct points than clusters.
    params = {
        "k": num_clusters,
        "maxIter": 40,
        "tol": 0.01,
        "solver": "row",
        "predictionCol": "cluster",
    }
    estimators = (KMeans(seed=seed, **params) for seed in _SEEDS)
    models = run_concurrently(
        spark, *(partial(estimator.fit, features) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )
