"""Parse ball records into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.functions.coerce import to_over_and_ball, to_whole_number
from longstop.functions.text import strip
from longstop.ingest.records import BALL, MIN_FIELDS, scan_accepted_records, text_field
from longstop.schemas import EXTRA_KINDS

# The fields of a ball record, in order.
BALL_FIELDS = (
    "tag",
    "innings",
    "over_ball",
    "batting_team",
    "batsman",
    "non_striker",
    "bowler",
    "runs_off_bat",
    "extras",
    *EXTRA_KINDS,
    "wicket_type",
    "player_dismissed",
)
FIELD_INDEX = {name: position for position, name in enumerate(BALL_FIELDS)}
BALL_COLUMNS = ("innings", "over", "ball", *BALL_FIELDS[FIELD_INDEX["batting_team"] :])
_NUMERIC_FIELDS = ("innings", "runs_off_bat", "extras", *EXTRA_KINDS)

# Number of trailing fields that the default rule searches for a dismissal.
_DISMISSAL_SEARCH_WIDTH = 8


def parse_ball_column(fields: Column, name: str) -> Column:
    """Parse one of ``BALL_COLUMNS`` from a ball record. Invalid numbers become 0 and missing strings become empty."""
    if name in ("over", "ball"):
        over, ball = to_over_and_ball(F.get(fields, FIELD_INDEX["over_ball"]))
        return over if name == "over" else ball
    if name in _NUMERIC_FIELDS:
        return to_whole_number(F.get(fields, FIELD_INDEX[name]))
    return text_field(fields, FIELD_INDEX[name])


def parse_ball_columns(fields: Column, *names: str) -> list[Column]:
    """Parse the given ``BALL_COLUMNS``, aliasing each to its name."""
    return [parse_ball_column(fields, name).alias(name) for name in names]


def parse_balls(files: DataFrame) -> DataFrame:
    """Parse all fields of each accepted ball, including those omitted from the deliveries table."""
    fields = F.col("fields")
    split_index = BALL_COLUMNS.index("runs_off_bat")
    balls = scan_accepted_records(files, BALL).select(
        "*", *parse_ball_columns(fields, *BALL_COLUMNS[:split_index])
    )
    # Parsing every field in one generated method would exceed the JVM's JIT size limit and run nearly
    # twice as slowly. A no-op explode between the two projections makes codegen start a new method.
    balls = balls.withColumn("fields", F.explode(F.array("fields")))
    return balls.select(
        "*", *parse_ball_columns(fields, *BALL_COLUMNS[split_index:])
    ).drop("tag", "fields")


def dismissal_kind(fields: Column, corrected: bool = False) -> Column:
    """Return the dismissal type, or an empty string if there is none.

    The default rule handles files that store the dismissal in other columns: it takes the last
    non-blank trailing field, and prefers the wicket type if that field is the record's final one
    (the player's name) or there is none. The itemised extras fall in the same range, so a plain
    wide is parsed as the dismissal ``"1"``. Existing archives were built with this rule.
    With ``corrected``, only the wicket type is used.
    """
    wicket_type = parse_ball_column(fields, "wicket_type")
    if corrected:
        return wicket_type
    start = F.greatest(
        F.lit(MIN_FIELDS[BALL]), F.size(fields) - _DISMISSAL_SEARCH_WIDTH
    )
    # Fields cannot contain newlines, and stripping removes trailing blank fields along with their delimiters.
    trailing_text = strip(
        F.concat_ws("\n", F.slice(fields, start + 1, _DISMISSAL_SEARCH_WIDTH))
    )
    last_non_blank = strip(F.substring_index(trailing_text, "\n", -1))
    use_wicket_type = (wicket_type != "") & (
        last_non_blank == text_field(fields, F.size(fields) - 1)
    )
    return F.when(use_wicket_type, wicket_type).otherwise(last_non_blank)
