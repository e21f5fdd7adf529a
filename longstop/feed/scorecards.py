"""Scorecards and career records. Extras are not credited to the batter, nor run-outs to the bowler."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.features.core import sum_columns
from longstop.feed.balls import (
    BallFeed,
    ball_runs,
    higher_scorer,
    is_bowlers_wicket,
    is_faced,
    is_in_play,
    is_legal,
    is_regular,
    is_wicket,
    pair_innings_scores,
)
from longstop.functions.coerce import zero_if_null
from longstop.functions.cricket import BALLS_PER_OVER, REGULAR_INNINGS, strike_rate
from longstop.functions.text import has_text
from longstop.operators.ordered import (
    OrderedGroups,
    lead,
    place,
    previous,
    exclusive_running_sum,
    running_sum,
)

NOT_OUT = "not out"
# A batter who retires hurt also counts as not out.
NOT_OUT_STATUSES = (NOT_OUT, "retired hurt")
FIFTY, HUNDRED = 50, 100
HAT_TRICK_WICKETS = 3

_INNINGS_KEY = ["match_id", "innings"]


def build_batting_scorecards(feed: BallFeed) -> DataFrame:
    """Return one row per batter and innings with batting position, runs, balls, boundaries and dismissal type."""
    batting_order = OrderedGroups(_INNINGS_KEY, ["first_seen"], feed.outsize_matches)
    return batting_order.annotate(
        _aggregate_batter_innings(feed, is_in_play()), position=place()
    ).select(
        *_INNINGS_KEY,
        "player",
        F.col("position").cast("int"),
        "runs",
        "balls",
        "fours",
        "sixes",
        strike_rate(F.col("runs"), F.col("balls")).alias("strike_rate"),
        "how_out",
    )


def aggregate_career_batting(feed: BallFeed, squads: DataFrame) -> DataFrame:
    """Aggregate career batting by registry id, which merges name variants and separates players who share a name."""
    runs = F.col("runs")
    person_ids = (
        squads.filter(F.col("person_id").isNotNull())
        .groupBy("match_id", "player")
        .agg(F.min("person_id").alias("person_id"))
    )
    totals_by_name = (
        _aggregate_batter_innings(feed, is_regular())
        .join(person_ids, ["match_id", "player"])
        .groupBy("person_id", "player")
        .agg(
            F.count("*").alias("innings_batted"),
            *sum_columns(["runs", "balls"]),
            F.count_if(~F.col("how_out").isin(*NOT_OUT_STATUSES)).alias("outs"),
            F.max(runs).alias("highest"),
            F.count_if(runs.between(FIFTY, HUNDRED - 1)).alias("fifties"),
            F.count_if(runs >= HUNDRED).alias("hundreds"),
        )
    )
    careers = totals_by_name.groupBy("person_id").agg(
        F.min(F.struct(-F.col("innings_batted"), "player"))["player"].alias("player"),
        *sum_columns(["innings_batted", "runs", "balls", "outs"]),
        F.max("highest").alias("highest"),
        *sum_columns(["fifties", "hundreds"]),
    )
    return careers.withColumns(
        {
            "average": F.try_divide(runs, "outs"),
            "strike_rate": strike_rate(runs, F.col("balls")),
        }
    )


def bowling_figures(feed: BallFeed) -> DataFrame:
    """Return one row per bowler and innings. Byes, leg-byes and penalty runs are not charged to the bowler."""
    charged = (
        zero_if_null("runs_off_bat") + zero_if_null("wides") + zero_if_null("noballs")
    )
    conceded = F.col("runs_conceded")
    legal_balls = F.col("legal_balls")
    balls = feed.balls(
        "innings",
        "over",
        "bowler",
        where=is_in_play(),
        charged=charged,
        legal=is_legal(),
        strike=is_bowlers_wicket(),
    )
    overs = balls.groupBy(*_INNINGS_KEY, "bowler", "over").agg(
        F.count_if("legal").alias("legal_balls"),
        F.sum("charged").alias("runs_conceded"),
        F.count_if("strike").alias("wickets"),
        F.count_if(F.col("legal") & (F.col("charged") == 0)).alias("dots"),
    )
    is_maiden = (
        F.col("over").isNotNull() & (legal_balls >= BALLS_PER_OVER) & (conceded == 0)
    )
    return (
        overs.filter(has_text("bowler"))
        .groupBy(*_INNINGS_KEY, "bowler")
        .agg(
            *sum_columns(["legal_balls"]),
            F.count_if(is_maiden).alias("maidens"),
            *sum_columns(["runs_conceded", "wickets", "dots"]),
        )
        .withColumn("economy", F.try_divide(BALLS_PER_OVER * conceded, legal_balls))
    )


def partnerships(feed: BallFeed) -> DataFrame:
    """Split each innings into partnerships. A wicket belongs to the partnership it ends."""
    wicket = F.col("wicket")
    batter_columns = ["striker", "non_striker", "player_dismissed"]
    balls = feed.balls(
        "innings",
        *batter_columns,
        where=is_in_play(),
        runs=ball_runs(),
        wicket=is_wicket(),
    )
    annotated = feed.in_order("innings").annotate(
        balls,
        fallen=exclusive_running_sum(wicket),
        score=running_sum("runs"),
        bowled=place(),
        follows_wicket=previous(wicket),
        next_seq=lead("ball_seq"),
    )
    # Aggregating strings forces a sort, so keep only each partnership's first and last ball and use running totals.
    is_first = F.coalesce("follows_wicket", F.lit(True))
    is_last = wicket | F.col("next_seq").isNull()
    grouped = annotated.filter(is_first | is_last).groupBy(
        *_INNINGS_KEY, (F.col("fallen") + 1).cast("int").alias("stand")
    )
    return grouped.agg(
        F.min_by("striker", "ball_seq").alias("batter_a"),
        F.min_by("non_striker", "ball_seq").alias("batter_b"),
        (
            F.max_by("score", "ball_seq")
            - F.min_by(F.col("score") - F.col("runs"), "ball_seq")
        ).alias("runs"),
        (F.max("bowled") - F.min("bowled") + 1).alias("balls"),
        F.max_by("score", "ball_seq").alias("team_score"),
        F.bool_or(wicket).alias("broken"),
        F.max(F.when(wicket, F.col("player_dismissed"))).alias("player_out"),
    )


def wicket_streaks(feed: BallFeed) -> DataFrame:
    """Find streaks of two or more wickets on a bowler's consecutive balls within an innings."""
    dismissed = F.coalesce("player_dismissed", F.lit(""))
    balls = feed.balls(
        "innings",
        "bowler",
        where=is_in_play() & has_text("bowler"),
        strike=is_bowlers_wicket(),
        victim=dismissed,
    )
    return (
        feed.in_order("innings", "bowler")
        .annotate(balls, misses=exclusive_running_sum(~F.col("strike")))
        .filter("strike")
        .groupBy(*_INNINGS_KEY, "bowler", "misses")
        .agg(
            F.min("ball_seq").alias("first_seq"),
            F.max("ball_seq").alias("last_seq"),
            F.count("*").cast("int").alias("wickets"),
            (F.count("*") >= HAT_TRICK_WICKETS).alias("is_hat_trick"),
            F.sort_array(F.collect_list(F.struct("ball_seq", "victim")))[
                "victim"
            ].alias("victims"),
        )
        .filter(F.col("wickets") >= 2)
        .drop("misses")
    )


def compute_super_over_results(feed: BallFeed) -> DataFrame:
    """Return both teams' runs and the winner of each super over. A tied super over is followed by another."""
    round_no = (
        F.expr(f"(innings - 1) div {REGULAR_INNINGS}").cast("int").alias("round_no")
    )
    rounds = pair_innings_scores(
        feed.innings_scores(F.col("innings") > REGULAR_INNINGS), round_no
    )
    rounds = OrderedGroups.measured(rounds, ["match_id"], ["round_no"]).annotate(
        rounds, then=lead("round_no")
    )
    is_last = F.col("then").isNull()
    score_columns = ["first_team", "first_runs", "second_team", "second_runs"]
    return rounds.select(
        "match_id",
        "round_no",
        *score_columns,
        higher_scorer().alias("winner"),
        is_last.alias("is_last"),
    )


def _aggregate_batter_innings(feed: BallFeed, where: Column) -> DataFrame:
    """Aggregate batting figures per innings in one pass over each ball's striker, non-striker and dismissed player."""
    balls = feed.balls(
        "innings",
        "striker",
        "non_striker",
        "player_dismissed",
        where=where,
        hit=zero_if_null("runs_off_bat"),
        faced=is_faced(),
        dismissal=F.when(is_wicket(), F.col("wicket_type")),
    )
    dismissed = F.when(F.col("dismissal").isNotNull(), F.col("player_dismissed"))
    exploded = balls.select(
        "*",
        F.posexplode(F.array("striker", "non_striker", dismissed)).alias(
            "part", "player"
        ),
    )
    is_striker = F.col("part") == 0
    is_dismissed = F.col("part") == 2
    batter_runs = F.when(is_striker, F.col("hit")).otherwise(0)
    # Aggregating strings forces a sort, so hash-aggregate first with the dismissal type in the grouping key.
    player_balls = exploded.filter(has_text("player")).withColumn(
        "how", F.when(is_dismissed, F.col("dismissal"))
    )
    subtotals = player_balls.groupBy(*_INNINGS_KEY, "player", "how").agg(
        F.min(
            F.when(~is_dismissed, 2 * F.col("ball_seq").cast("long") + F.col("part"))
        ).alias("first_seen"),
        F.max(F.when(is_dismissed, F.col("ball_seq"))).alias("out_at"),
        F.sum(batter_runs).alias("runs"),
        F.count_if(is_striker & F.col("faced")).alias("balls"),
        F.count_if(batter_runs == 4).alias("fours"),
        F.count_if(batter_runs == 6).alias("sixes"),
    )
    return (
        subtotals.groupBy(*_INNINGS_KEY, "player")
        .agg(
            F.min("first_seen").alias("first_seen"),
            *sum_columns(["runs", "balls", "fours", "sixes"]),
            F.coalesce(F.max_by("how", "out_at"), F.lit(NOT_OUT)).alias("how_out"),
        )
        .filter(F.col("first_seen").isNotNull())
    )
