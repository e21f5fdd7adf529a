"""Definitions of the tables updated incrementally from the live ball feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.features.core import (
    PLAYER_TOTAL_COLUMNS,
    SCORING_COLUMNS,
    explode_by_role,
    drop_blank_players,
    sum_columns,
)
from longstop.feed.balls import ball_runs, is_faced, is_in_play, is_wicket
from longstop.feed.scorecards import FIFTY, HUNDRED
from longstop.functions.coerce import zero_if_null
from longstop.functions.cricket import is_boundary, run_rate
from longstop.functions.text import has_text
from longstop.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    whole_seconds,
)
from longstop.operators.ordered import OrderedGroups, previous, running_sum
from longstop.streaming.totals import BallByBallTable, LiveTable, Measures

SESSION_GAP_SECONDS = 600
LATE_SECONDS, VERY_LATE_SECONDS = 60, 3600
PLAYER_BUCKETS = 64

_BATTER = ("match_id", "innings", "striker")
_OUTCOME = ("innings", "runs_off_bat", "extras", "wicket_type")


def build_scoreboard_table(sheets: DataFrame) -> LiveTable:
    """Define the table of innings scores, with the latest striker and bowler and the venue from the match sheets."""

    def compute_measures(balls: DataFrame) -> DataFrame:
        latest_ball = F.struct(F.col("ball_seq").alias("last_seq"), "striker", "bowler")
        return _with_scoring_measures(balls).withColumn("latest", latest_ball)

    def finalize_scoreboard(scores: DataFrame) -> DataFrame:
        scores_with_venue = scores.join(
            sheets.select("match_id", "venue"), "match_id", "left"
        )
        rate = run_rate(F.col("runs"), F.col("balls")).alias("run_rate")
        return scores_with_venue.select(
            "match_id", "innings", "venue", *SCORING_COLUMNS, rate, "latest.*"
        )

    return LiveTable(
        columns=(*_OUTCOME, "striker", "bowler"),
        key=("match_id", "innings"),
        measures={**_sum_measures(*SCORING_COLUMNS), "latest": F.max},
        contribute=compute_measures,
        finish=finalize_scoreboard,
        regroup=("match_id", "innings"),
    )


def player_features() -> LiveTable:
    """Define the table of career batting and bowling totals per player, excluding blank names."""

    def compute_measures(balls: DataFrame) -> DataFrame:
        return drop_blank_players(
            explode_by_role(
                _with_scoring_measures(balls).withColumnsRenamed(
                    {"striker": "batsman", "wickets": "wicket"}
                )
            )
        )

    return LiveTable(
        columns=(*_OUTCOME, "striker", "bowler"),
        key=("player",),
        measures=_sum_measures(*PLAYER_TOTAL_COLUMNS),
        contribute=compute_measures,
        buckets=PLAYER_BUCKETS,
    )


def scoring_windows() -> LiveTable:
    """Define the table of team scoring over 30-minute event-time windows that slide every 10 minutes."""

    def compute_measures(balls: DataFrame) -> DataFrame:
        valid_balls = _with_scoring_measures(balls).filter(
            has_text("batting_team") & F.col("bowled_at").isNotNull()
        )
        window = F.window("bowled_at", "30 minutes", "10 minutes")
        boundaries = _indicator(is_boundary(F.col("runs_off_bat")))
        return valid_balls.withColumns(
            {"window_start": window["start"], "boundaries": boundaries}
        )

    return LiveTable(
        columns=(*_OUTCOME, "batting_team", "bowled_at"),
        key=("batting_team", "window_start"),
        measures=_sum_measures("balls", "runs", "boundaries", "wickets"),
        contribute=compute_measures,
    )


def feed_lateness() -> LiveTable:
    """Define the table of daily feed metrics: volume, duplicates, latency and timestamp errors."""
    received_day = utc_date("received_at").alias("received_day")
    delay_micros = micros_between("bowled_at", "received_at")

    def compute_measures(balls: DataFrame) -> DataFrame:
        return balls.select(
            received_day,
            F.lit(1).alias("records"),
            # contribute_sent counts every raw record as a duplicate, so subtract each ball's first occurrence.
            F.lit(-1).alias("repeats"),
            _indicator(delay_micros > LATE_SECONDS * MICROS_PER_SECOND).alias("late"),
            _indicator(delay_micros > VERY_LATE_SECONDS * MICROS_PER_SECOND).alias(
                "very_late"
            ),
            _indicator(delay_micros < 0).alias("early"),
            _indicator(delay_micros.isNull()).alias("untimed"),
            whole_seconds(delay_micros).alias("max_delay_seconds"),
        )

    return LiveTable(
        columns=("bowled_at", "received_at"),
        key=("received_day",),
        measures={
            **_sum_measures(
                "records", "repeats", "late", "very_late", "early", "untimed"
            ),
            "max_delay_seconds": F.max,
        },
        contribute=compute_measures,
        contribute_sent=lambda records: records.select(
            received_day, F.lit(1).alias("repeats")
        ),
    )


def play_sessions() -> LiveTable:
    """Define the table of continuous play sessions per match. A late record can merge two sessions.

    Balls are pre-aggregated into tumbling windows as long as the session gap, so no window can span two sessions.
    """

    def compute_measures(balls: DataFrame) -> DataFrame:
        event_time = F.col("bowled_at")
        window_start = F.window(event_time, f"{SESSION_GAP_SECONDS} seconds")["start"]
        valid_balls = balls.filter(event_time.isNotNull())
        return valid_balls.withColumns(
            {
                "slot": window_start,
                "first": event_time,
                "last": event_time,
                "balls": F.lit(1),
                "runs": ball_runs(),
            }
        )

    def sessionize(window_totals: DataFrame) -> DataFrame:
        ordered_groups = OrderedGroups.measured(window_totals, ["match_id"], ["slot"])
        gap_micros = micros_between("last_before", "first")
        with_breaks = ordered_groups.annotate(
            window_totals, last_before=previous("last")
        ).withColumn(
            "break",
            F.when(gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND, gap_micros),
        )
        return (
            ordered_groups.annotate(
                with_breaks, session=running_sum(F.col("break").isNotNull())
            )
            .groupBy("match_id", "session")
            .agg(
                F.min("first").alias("session_start"),
                F.max("last").alias("session_end"),
                *sum_columns(["balls", "runs"]),
                whole_seconds(F.max("break")).alias("break_seconds"),
            )
            .drop("session")
        )

    return LiveTable(
        columns=("bowled_at", "runs_off_bat", "extras"),
        key=("match_id", "slot"),
        measures={"first": F.min, "last": F.max, **_sum_measures("balls", "runs")},
        contribute=compute_measures,
        finish=sessionize,
        regroup=("match_id",),
    )


def batting_milestones() -> LiveTable:
    """Define the table of fifties and hundreds. A late record can move a milestone to another ball or retract it."""

    def compute_measures(balls: DataFrame) -> DataFrame:
        valid_balls = balls.filter(is_in_play() & has_text("striker"))
        return valid_balls.withColumns(
            {"runs": zero_if_null("runs_off_bat"), "faced": _indicator(is_faced())}
        )

    def find_milestones(balls: DataFrame) -> DataFrame:
        first_ball_aggs = (
            F.min_by(name, "ball_seq").alias(name)
            for name in ("ball_seq", "score", "balls_faced")
        )
        return (
            balls.filter(F.col("score") >= FIFTY)
            .withColumn("milestone", F.explode(F.lit([FIFTY, HUNDRED])))
            .filter(F.col("score") >= F.col("milestone"))
            .groupBy(*_BATTER, "milestone")
            .agg(*first_ball_aggs)
        )

    return BallByBallTable(
        columns=("innings", "striker", "runs_off_bat", "wides"),
        key=(*_BATTER, "ball_seq"),
        measures=_sum_measures("runs", "faced"),
        running={"score": running_sum("runs"), "balls_faced": running_sum("faced")},
        contribute=compute_measures,
        finish=find_milestones,
        regroup=_BATTER,
    )


def _with_scoring_measures(balls: DataFrame) -> DataFrame:
    return balls.filter(is_in_play()).withColumns(
        {"runs": ball_runs(), "wickets": _indicator(is_wicket()), "balls": F.lit(1)}
    )


def _indicator(condition: Column) -> Column:
    return zero_if_null(condition.cast("long"))


def _sum_measures(*names: str) -> Measures:
    return dict.fromkeys(names, F.sum)
