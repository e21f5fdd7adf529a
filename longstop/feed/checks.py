"""Data quality checks for the feed: record validation, sequence gap detection and result reconciliation."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop import schemas
from longstop.feed.balls import (
    RECORD_KEY,
    BallFeed,
    higher_scorer,
    is_regular,
    is_wicket,
    pair_innings_scores,
)
from longstop.functions.coerce import zero_if_null
from longstop.functions.cricket import NO_RESULT, OVERS_PER_INNINGS, TIE
from longstop.functions.text import has_text, is_blank
from longstop.operators.ordered import previous
from longstop.sources.storage import materialize

MAX_RUNS_OFF_BAT = 7


def split_valid_and_quarantined(
    feed: BallFeed, sheets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the deduplicated feed into valid records and quarantined records with all their failure ``reasons``.

    Matches without a match sheet are materialized first. There are few of them, so records can be
    classified during the scan and no record is shuffled twice.
    """
    unknown_matches = (
        feed.records.select("match_id").distinct().join(sheets, "match_id", "left_anti")
    )
    unknown_matches = materialize(unknown_matches, "unknown-matches").withColumn(
        "has_no_sheet", F.lit(True)
    )
    rules = _quarantine_rules()
    is_invalid = F.coalesce(reduce(or_, rules.values()), F.lit(False))
    reasons = F.array_compact(
        F.array(*(F.when(condition, reason) for reason, condition in rules.items()))
    )
    flagged_feed = feed.joined(unknown_matches, "left")
    non_key_columns = [
        name for name in schemas.BALL_RECORDS.names if name not in RECORD_KEY
    ]
    return flagged_feed.balls(*non_key_columns, where=~is_invalid), flagged_feed.balls(
        *non_key_columns, where=is_invalid, reasons=reasons
    )


def find_sequence_gaps(feed: BallFeed) -> DataFrame:
    """Find the ranges of missing ``ball_seq`` values below the highest one received for each match."""
    with_previous = feed.in_order().annotate(
        feed.balls(where=F.col("ball_seq") >= 1), last_seen=previous("ball_seq")
    )
    gap_start = F.coalesce("last_seen", F.lit(0)) + 1
    gap_end = F.col("ball_seq") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        "match_id",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_count"),
    )


def check_results(feed: BallFeed, sheets: DataFrame) -> DataFrame:
    """Reconcile each match sheet's declared result with the feed totals. Rain-affected matches are not checked."""
    first_runs = F.col("first_runs")
    second_runs = F.col("second_runs")
    outcome = F.col("outcome")
    verdict = (
        F.when(
            first_runs.isNull()
            | second_runs.isNull()
            | has_text("method")
            | (outcome == NO_RESULT),
            "not_checked",
        )
        .when(
            ((first_runs == second_runs) & (outcome == TIE))
            | (higher_scorer() == F.col("winner")),
            "agrees",
        )
        .otherwise("differs")
    )
    sheets_with_scores = sheets.join(
        pair_innings_scores(feed.innings_scores(is_regular())), "match_id", "left"
    )
    return sheets_with_scores.select(
        "match_id",
        first_runs,
        second_runs,
        higher_scorer().alias("derived_winner"),
        verdict.alias("verdict"),
    )


def _quarantine_rules() -> dict[str, Column]:
    """Map each quarantine reason to the condition that triggers it."""
    extras = F.col("extras")
    dismissed = F.col("player_dismissed")

    def violates(constraint: Column) -> Column:
        return ~F.coalesce(constraint, F.lit(False))

    return {
        "unknown_match": F.col("has_no_sheet"),
        "bad_position": violates(
            (F.col("innings") >= 1)
            & (F.col("ball") >= 1)
            & F.col("over").between(0, OVERS_PER_INNINGS - 1)
        ),
        "missing_name": reduce(
            or_, map(is_blank, ("batting_team", "striker", "non_striker", "bowler"))
        ),
        "bad_runs": violates(
            F.col("runs_off_bat").between(0, MAX_RUNS_OFF_BAT) & (extras >= 0)
        ),
        "extras_mismatch": extras
        != reduce(add, map(zero_if_null, schemas.EXTRA_KINDS)),
        "bad_dismissal": is_wicket()
        & violates(
            (dismissed == F.col("striker")) | (dismissed == F.col("non_striker"))
        ),
    }
