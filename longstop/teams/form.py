"""Point-in-time team form features, computed before each match and before each ball."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import RECORD_KEY, BallFeed, ball_runs, is_in_play, is_wicket
from longstop.functions.coerce import zero_if_null
from longstop.functions.cricket import six_ball_rate
from longstop.functions.text import has_text
from longstop.operators.history import TWO_YEARS_IN_DAYS, lookback_window
from longstop.operators.ordered import (
    OrderedGroups,
    place,
    exclusive_running_sum,
    trailing_sum,
)
from longstop.sources.storage import materialize
from longstop.teams.fixtures import (
    SIDE_TOTALS,
    filter_dated_sheets,
    fixtures,
    explode_sides_with_totals,
    explode_sides,
)

HISTORY_TOTALS = ["played", "won", *SIDE_TOTALS]


def with_team_histories(
    feed: BallFeed, sheets: DataFrame, lookbacks: Mapping[str, int | None]
) -> DataFrame:
    """Return each dated fixture with both teams' totals from decided fixtures on earlier dates.

    ``lookbacks`` maps a name to a window length in days, or ``None`` for all time. Each entry adds two structs
    of ``HISTORY_TOTALS``: ``team1_<name>`` and ``team2_<name>``.
    """
    matches = filter_dated_sheets(fixtures(sheets)).select(
        "match_id", "match_date", "team1", "team2", "team1_won"
    )
    won = F.col("won")
    daily_totals = (
        explode_sides_with_totals(matches, feed)
        .groupBy("team", "match_date")
        .agg(
            F.count(won).alias("played"),
            F.count_if(won).alias("won"),
            *(
                F.sum(F.when(won.isNotNull(), F.col(name))).alias(name)
                for name in SIDE_TOTALS
            ),
        )
    )

    def sum_over_lookback(days: int | None) -> Column:
        window = lookback_window(["team"], "match_date", days)
        return F.struct(
            *(
                zero_if_null(F.sum(name).over(window)).alias(name)
                for name in HISTORY_TOTALS
            )
        )

    totals = (sum_over_lookback(days).alias(name) for name, days in lookbacks.items())
    histories = materialize(
        daily_totals.select("team", "match_date", *totals), "histories"
    )
    for side in ("team1", "team2"):
        history = histories.withColumnsRenamed(
            {"team": side, **{name: f"{side}_{name}" for name in lookbacks}}
        )
        matches = matches.join(history, [side, "match_date"])
    return matches


def prematch_features(feed: BallFeed, sheets: DataFrame) -> DataFrame:
    """Compute both teams' results, run rates and head-to-head record over the two years before each fixture.

    ``team1_wins`` and ``team2_won`` count past wins. ``team1_won`` is the label: whether team1 won this fixture.
    """
    pair_key = ["team", "opponent"]
    window = lookback_window(pair_key, "match_date")
    head_to_head = (
        explode_sides(filter_dated_sheets(fixtures(sheets)))
        .groupBy(*pair_key, "match_date")
        .agg(F.count("won").alias("meetings"), F.count_if("won").alias("meetings_won"))
        .withColumns(
            {
                name: zero_if_null(F.sum(name).over(window))
                for name in ("meetings", "meetings_won")
            }
        )
        .withColumnsRenamed({"team": "team1", "opponent": "team2"})
    )
    team1_recent = F.col("team1_recent")
    team2_recent = F.col("team2_recent")
    return (
        with_team_histories(feed, sheets, {"recent": TWO_YEARS_IN_DAYS})
        .join(head_to_head, ["team1", "team2", "match_date"])
        .select(
            "match_id",
            "match_date",
            team1_recent["played"].alias("team1_played"),
            team1_recent["won"].alias("team1_wins"),
            six_ball_rate(team1_recent["runs_for"], team1_recent["balls_for"]).alias(
                "team1_run_rate"
            ),
            team2_recent["played"].alias("team2_played"),
            team2_recent["won"].alias("team2_won"),
            six_ball_rate(team2_recent["runs_for"], team2_recent["balls_for"]).alias(
                "team2_run_rate"
            ),
            "meetings",
            "meetings_won",
            "team1_won",
        )
    )


def with_rolling_form(feed: BallFeed, window_size: int = 600) -> DataFrame:
    """Return each ball with its batting team's cumulative runs and scoring over the previous ``window_size`` balls."""
    is_eligible = (
        is_in_play() & has_text("batting_team") & F.col("bowled_at").isNotNull()
    )
    balls = feed.unordered(
        "batting_team",
        "bowled_at",
        where=is_eligible,
        runs=ball_runs(),
        wicket=is_wicket(),
    )
    form = OrderedGroups.measured(
        feed.records, ["batting_team"], ["bowled_at", *RECORD_KEY]
    ).annotate(
        balls,
        team_ball_no=place(),
        runs_before=exclusive_running_sum("runs"),
        recent_runs=trailing_sum(window_size, "runs"),
        recent_wickets=trailing_sum(window_size, "wicket"),
    )
    run_rate = six_ball_rate(
        F.col("recent_runs"), F.least(F.col("team_ball_no") - 1, F.lit(window_size))
    )
    return form.withColumn("recent_run_rate", run_rate).drop(
        "bowled_at", "runs", "wicket"
    )
