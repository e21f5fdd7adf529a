"""Convert match files to the live feed schemas.

The deliveries table drops teams, winners and the breakdown of extras. These tables keep them, so
scorecards, standings, ratings and models can run from a directory of match files alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop import schemas
from longstop.functions.coerce import to_date, zero_if_null
from longstop.ingest.balls import BALL_COLUMNS, FIELD_INDEX, parse_ball_columns
from longstop.ingest.headers import final_header, info_key, info_value
from longstop.ingest.records import BALL, INFO, parse_accepted_records, text_field
from longstop.ingest.squads import build_squads

_SECONDS_PER_DAY = 24 * 60 * 60


def feed_id() -> Column:
    """Convert a file's match id to a long. Ids that aren't plain positive integers are hashed to a negative value."""
    match_id = F.col("match_id")
    hashed = F.conv(F.left(F.sha2(match_id, 256), F.lit(15)), 16, 10).cast("long")
    return F.when(
        match_id.rlike(r"^[1-9][0-9]{0,17}\z"), match_id.cast("long")
    ).otherwise(-1 - hashed)


def match_sheets(files: DataFrame) -> DataFrame:
    """Build one match sheet per file from the first two distinct teams and the last non-empty value of other keys."""

    def get_values(key: str) -> Column:
        return F.filter(
            "facts", lambda entry: (entry["key"] == key) & (entry["value"] != "")
        )["value"]

    def get_last(key: str) -> Column:
        return F.try_element_at(get_values(key), F.lit(-1))

    def to_key_value(fields: Column) -> Column:
        return F.struct(
            info_key(fields).alias("key"), info_value(fields).alias("value")
        )

    teams = F.array_distinct(get_values("team"))
    columns = {
        "match_id": feed_id(),
        "competition": get_last("event"),
        "match_date": to_date(get_last("date")),
        "team1": F.get(teams, 0),
        "team2": F.get(teams, 1),
        # For a tie decided by a super over, the winner is stored under the "eliminator" key.
        "winner": F.coalesce(get_last("winner"), get_last("eliminator")),
    }
    with_info = files.withColumn(
        "facts",
        F.transform(parse_accepted_records(F.col("content"), INFO), to_key_value),
    )
    return with_info.select(
        *(
            columns.get(name, get_last(name)).alias(name)
            for name in schemas.MATCH_SHEETS.names
        )
    )


def ball_records(files: DataFrame) -> DataFrame:
    """Convert each accepted ball to a feed record. As in the feed, extra types that don't apply are null.

    Match files have no timestamps. ``received_at`` is midnight UTC on the match date, or the Unix epoch
    if the date is unknown. ``bowled_at`` is null, so jobs based on event time exclude these balls.
    """
    fields = F.col("fields")
    epoch_day = F.unix_date(to_date(final_header(F.col("content"))["date"]))
    received_at = F.timestamp_seconds(zero_if_null(epoch_day) * _SECONDS_PER_DAY)
    balls = F.posexplode(parse_accepted_records(F.col("content"), BALL)).alias(
        "index", "fields"
    )
    timestamped = files.withColumns({"match_id": feed_id(), "received_at": received_at})
    exploded = timestamped.select("match_id", "received_at", balls)
    extras = {
        kind: F.when(text_field(fields, FIELD_INDEX[kind]) != "", F.col(kind))
        for kind in schemas.EXTRA_KINDS
    }
    records = exploded.select(
        "*", *parse_ball_columns(fields, *BALL_COLUMNS)
    ).withColumns(
        {
            "ball_seq": F.col("index") + 1,
            "striker": F.col("batsman"),
            "bowled_at": F.lit(None),
            **extras,
        }
    )
    return records.select(
        *(F.col(field.name).try_cast(field.dataType) for field in schemas.BALL_RECORDS)
    )


def squad_records(files: DataFrame) -> DataFrame:
    """Return each listed player with their team and registry id."""
    return (
        build_squads(files)
        .withColumn("match_id", feed_id())
        .select(*schemas.SQUAD_RECORDS.names)
    )
