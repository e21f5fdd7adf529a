"""Expected runs by balls and wickets remaining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from longstop.feed.balls import BallFeed
from longstop.functions.cricket import BALLS_PER_INNINGS, WICKETS_PER_INNINGS
from longstop.schemas import DOUBLE, INT, LONG, make_schema

_STATE_VALUE_SCHEMA = make_schema(
    legal_balls=INT, wickets=INT, observations=LONG, expected_runs=DOUBLE
)


def expected_runs(feed: BallFeed) -> DataFrame:
    """Compute the expected remaining first-innings runs for each (legal balls bowled, wickets lost) state.

    A state's value is the mean, over its balls, of the runs scored plus the value of the next
    state. Balls are first aggregated to transition counts per state (at most 1,200 states),
    which are then solved by backward induction from the end of the innings.
    """
    legal = F.col("is_legal")
    wicket = F.col("is_wicket")
    counts = (
        feed.states(where=F.col("innings") == 1)
        .filter(
            (F.col("balls_before") < BALLS_PER_INNINGS)
            & (F.col("wickets_before") < WICKETS_PER_INNINGS)
        )
        .groupBy(
            F.col("balls_before").cast("int").alias("legal_balls"),
            F.col("wickets_before").cast("int").alias("wickets"),
        )
        .agg(
            F.count("*").alias("observations"),
            F.sum("runs").alias("runs"),
            F.count_if(legal | wicket).alias("exits"),
            F.count_if(legal & ~wicket).alias("ball_only"),
            F.count_if(~legal & wicket).alias("wicket_only"),
            F.count_if(legal & wicket).alias("ball_and_wicket"),
        )
        .filter(F.col("exits") > 0)
    )
    states_desc = F.sort_array(F.collect_list(F.struct(*counts.columns)), asc=False)
    initial_value = F.array().cast(ArrayType(_STATE_VALUE_SCHEMA))
    return counts.agg(
        F.aggregate(states_desc, initial_value, _solve_state).alias("solved")
    ).select(F.inline("solved"))


def _solve_state(solved: Column, state: Column) -> Column:
    """Compute a state's value and prepend it to the already solved later states. Self-transitions cancel out."""

    def next_state_value(balls: int, wickets: int) -> Column:
        next_balls = state["legal_balls"] + balls
        next_wickets = state["wickets"] + wickets
        candidates = F.slice(solved, 1, WICKETS_PER_INNINGS + 1)
        matched = F.filter(
            candidates,
            lambda x: (x["legal_balls"] == next_balls) & (x["wickets"] == next_wickets),
        )
        return F.coalesce(F.get(matched, 0)["expected_runs"], F.lit(0.0))

    future_runs = (
        state["ball_only"] * next_state_value(1, 0)
        + state["wicket_only"] * next_state_value(0, 1)
        + state["ball_and_wicket"] * next_state_value(1, 1)
    )
    fields = (
        state[name].alias(name) for name in ("legal_balls", "wickets", "observations")
    )
    return F.array_prepend(
        solved,
        F.struct(
            *fields,
            ((state["runs"] + future_runs) / state["exits"]).alias("expected_runs"),
        ),
    )
