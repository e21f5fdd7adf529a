"""Cricket constants and rate calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
BALLS_PER_INNINGS = BALLS_PER_OVER * OVERS_PER_INNINGS
WICKETS_PER_INNINGS = 10
# Any later innings are super overs, played to break a tie.
REGULAR_INNINGS = 2
# Over numbers are zero-based.
LAST_POWERPLAY_OVER = 5
FIRST_DEATH_OVER = 15
# Approximate T20 rates. Models use them only to centre features and as shrinkage priors for small samples.
TYPICAL_RUNS_PER_BALL = 1.3
TYPICAL_WICKETS_PER_BALL = 0.05

# Match sheet outcomes for matches without a winner.
TIE, NO_RESULT = "tie", "no result"
# Keywords that identify the rain rule in match records.
RAIN_RULE_WORDS = ("D/L", "DLS", "Duckworth", "Lewis", "Stern")
# Dismissal types credited to the bowler.
BOWLER_DISMISSALS = (
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "caught and bowled",
    "hit wicket",
)

_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
_RAIN_RULE_PATTERN = f"(?i)(?<!{_WORD_CHAR_PATTERN})(?:{'|'.join(RAIN_RULE_WORDS)})(?!{_WORD_CHAR_PATTERN})"


def mentions_rain_rule(text: Column) -> Column:
    """Check for a case-insensitive, whole-word match of a rain rule keyword. Never returns null."""
    return F.coalesce(text.rlike(_RAIN_RULE_PATTERN), F.lit(False))


def overs(balls: Column) -> Column:
    """Convert balls to fractional overs: 9 balls are 1.5 overs (1.3 in scorecard notation)."""
    return balls / float(BALLS_PER_OVER)


def run_rate(runs: Column, balls: Column) -> Column:
    """Return runs divided by ``overs``, or 0 if there are no balls."""
    return F.coalesce(F.try_divide(runs, overs(balls)), F.lit(0.0))


def six_ball_rate(runs: Column, balls: Column) -> Column:
    """Compute ``run_rate`` with one floating-point rounding, so equal rates compare equal and cancel exactly."""
    return F.coalesce(F.try_divide(BALLS_PER_OVER * runs, balls), F.lit(0.0))


def strike_rate(runs: Column, balls: Column) -> Column:
    """Return runs per 100 balls, or null if there are no balls."""
    return F.try_divide(100.0 * runs, balls)


def is_boundary(runs: Column) -> Column:
    """Check whether a ball scored exactly four or six runs."""
    return runs.isin(4, 6)


def match_year(date: Column | str) -> Column:
    """Return the calendar year of a match, or 0 if the date is null."""
    return F.coalesce(F.year(date), F.lit(0))
