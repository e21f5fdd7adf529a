"""Innings features: scoring by phase, over-by-over progression and similarity search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.features.core import filter_in_play_deliveries, scoring_aggregates
from longstop.functions.coerce import WIDE_DECIMAL, narrow_to_long, safe_long_sum
from longstop.functions.cricket import (
    FIRST_DEATH_OVER,
    LAST_POWERPLAY_OVER,
    OVERS_PER_INNINGS,
    run_rate,
)
from longstop.operators.neighbours import nearest_neighbours
from longstop.operators.ordered import OrderedGroups, previous, running_sum

MOMENTUM_OVERS = 5
CURVE_STEP_OVERS = 2


def build_phase_features(deliveries: DataFrame) -> DataFrame:
    """Return one row per regular innings, with runs, wickets and run rate in the powerplay, middle and death overs."""
    over = F.col("over")
    phase_conditions = {
        "powerplay": over <= LAST_POWERPLAY_OVER,
        "middle": (over > LAST_POWERPLAY_OVER) & (over < FIRST_DEATH_OVER),
        "death": over >= FIRST_DEATH_OVER,
    }
    aggregates = []
    for phase, in_phase in phase_conditions.items():
        runs = _sum_where(in_phase, "runs")
        aggregates += [
            runs.alias(f"{phase}_runs"),
            _sum_where(in_phase, "wicket").alias(f"{phase}_wickets"),
            run_rate(runs, F.count_if(in_phase)).alias(f"{phase}_run_rate"),
        ]
    return (
        deliveries.filter(F.col("innings").isin(1, 2))
        .groupBy("match_id", "innings")
        .agg(*aggregates)
    )


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Return one row per over, with the cumulative score and a rolling sum of runs for the last five over numbers."""
    balls = filter_in_play_deliveries(deliveries)
    over = F.col("over")
    innings_groups = OrderedGroups.measured(balls, ["match_id", "innings"], ["over"])
    lags = {
        f"back_{n}": previous(F.struct("over", "runs"), n)
        for n in range(1, MOMENTUM_OVERS)
    }
    running_totals = innings_groups.annotate(
        balls.groupBy("match_id", "innings", "over").agg(*scoring_aggregates()),
        runs_so_far=running_sum("runs", WIDE_DECIMAL),
        wickets_so_far=running_sum("wickets", WIDE_DECIMAL),
        balls_so_far=running_sum("balls"),
        **lags,
    )
    runs_in_window = (
        F.when(
            F.try_subtract(over, f"{lag}.over") < MOMENTUM_OVERS, F.col(f"{lag}.runs")
        )
        for lag in lags
    )
    runs_so_far = narrow_to_long(F.col("runs_so_far"))
    return running_totals.withColumns(
        {
            "runs_so_far": runs_so_far,
            "wickets_so_far": narrow_to_long(F.col("wickets_so_far")),
            "run_rate_so_far": run_rate(runs_so_far, F.col("balls_so_far")),
            "runs_last_five": narrow_to_long(
                sum(
                    (runs.otherwise(0) for runs in runs_in_window),
                    F.col("runs").cast(WIDE_DECIMAL),
                )
            ),
        }
    ).drop("balls_so_far", *lags)


def build_first_innings_curves(deliveries: DataFrame) -> DataFrame:
    """Build a ``curve`` for each first innings: cumulative runs after every second over, ending with the total."""
    over_cutoffs = range(CURVE_STEP_OVERS, OVERS_PER_INNINGS, CURVE_STEP_OVERS)
    curve = F.array(
        *(_sum_where(F.col("over") < cutoff, "runs") for cutoff in over_cutoffs),
        safe_long_sum("runs"),
    )
    return (
        deliveries.filter(F.col("innings") == 1)
        .groupBy("match_id")
        .agg(curve.alias("curve"))
    )


def find_similar_innings(deliveries: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each first innings by distance between scoring curves."""
    points = build_first_innings_curves(deliveries).toDF("id", "point")
    return nearest_neighbours(points, k).toDF(
        "match_id", "place", "similar_match_id", "distance"
    )


def _sum_where(condition: Column, column_name: str) -> Column:
    return safe_long_sum(F.when(condition, F.col(column_name)))
