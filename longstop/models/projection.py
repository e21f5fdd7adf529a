"""Project first-innings totals from the first ten overs."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.functions.cricket import (
    LAST_POWERPLAY_OVER,
    OVERS_PER_INNINGS,
    is_boundary,
)
from longstop.models.learning import HOLDOUT_FROM, PredictionTask, clamp, fit_and_save

HALFWAY_OVER = OVERS_PER_INNINGS // 2

PROJECTION_TASK = PredictionTask(
    "first_innings_projection",
    features=(
        "runs_per_ball",
        "late_runs_per_ball",
        "dot_share",
        "boundary_share",
        "wickets_lost",
        "wickets_lost_squared",
    ),
    label="runs_to_come",
    penalty=0.1,
)


def build_halfway_features(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build ten-over features for first innings that went past halfway in non-DLS matches with a known date."""
    over, runs = F.col("over"), F.col("runs")
    is_first_half = over < HALFWAY_OVER

    def avg_first_half(value: Column) -> Column:
        return F.avg(F.when(is_first_half, value.cast("double")))

    # Clamp outliers so that a single data entry error cannot inflate the run rate.
    clamped_runs = clamp(runs, 0, 7)
    # Extras also set the stored wicket flag. Require zero runs to exclude them, as most dismissals score none.
    wickets_lost = F.least(
        F.count_if(is_first_half & (F.col("wicket") == 1) & (runs == 0)), F.lit(10)
    )
    innings = (
        deliveries.filter(F.col("innings") == 1)
        .groupBy("match_id")
        .agg(
            F.sum(F.when(is_first_half, runs)).alias("halfway_runs"),
            F.sum(F.when(~is_first_half, runs)).alias("runs_to_come"),
            avg_first_half(clamped_runs).alias("runs_per_ball"),
            avg_first_half(
                F.when(over > LAST_POWERPLAY_OVER, clamped_runs).otherwise(0)
            ).alias("late_runs_per_ball"),
            avg_first_half(runs == 0).alias("dot_share"),
            avg_first_half(is_boundary(runs)).alias("boundary_share"),
            wickets_lost.alias("wickets_lost"),
            (wickets_lost * wickets_lost).alias("wickets_lost_squared"),
        )
    )
    return innings.dropna().join(
        matches.filter(~F.col("is_dls")).select("match_id", "date").dropna(), "match_id"
    )


def project_first_innings(
    matches: DataFrame,
    deliveries: DataFrame,
    models_dir: str,
    holdout_from: datetime.date = HOLDOUT_FROM,
) -> DataFrame:
    """Train and save the model, then return projected first-innings totals for the holdout set."""
    model, holdout = fit_and_save(
        PROJECTION_TASK,
        build_halfway_features(matches, deliveries),
        "date",
        models_dir,
        holdout_from,
    )
    halfway_runs = F.col("halfway_runs")
    projected_runs = halfway_runs + F.greatest(model.estimate(), F.lit(0.0))
    return holdout.select(
        "match_id",
        halfway_runs,
        (halfway_runs + F.col("runs_to_come")).alias("final_runs"),
        projected_runs.alias("projected_runs"),
    )
