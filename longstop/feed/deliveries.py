"""Convert the feed to the archive's deliveries schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop import schemas
from longstop.feed.balls import RECORD_KEY, BallFeed, ball_runs, is_wicket
from longstop.functions.coerce import zero_if_null
from longstop.functions.cricket import NO_RESULT, REGULAR_INNINGS, mentions_rain_rule
from longstop.functions.text import blank_to_null, clean
from longstop.ingest.deliveries import cast_to_delivery_schema


def convert_to_deliveries(feed: BallFeed, sheets: DataFrame) -> DataFrame:
    """Convert ball records to the deliveries schema, plus ``ball_seq``, for use by the feature job.

    A match abandoned before its first ball gets a placeholder row, as in the ingest job.
    """
    match_metadata = sheets.select(
        "match_id",
        blank_to_null("venue").alias("venue"),
        F.col("match_date").alias("date"),
        mentions_rain_rule(F.col("method")).alias("is_dls"),
        "outcome",
    )
    last_innings = feed.records.groupBy("match_id").agg(
        zero_if_null(F.max("innings")).alias("last_innings")
    )
    matches = match_metadata.join(last_innings, "match_id", "full").withColumns(
        {
            "is_super_over": F.col("last_innings") > REGULAR_INNINGS,
            "is_abandoned": F.col("last_innings").isNull(),
        }
    )
    balls = feed.balls(
        "innings",
        "over",
        "ball",
        "striker",
        "bowler",
        runs=ball_runs(),
        wicket=is_wicket(),
    )
    abandoned_matches = matches.filter(
        F.col("is_abandoned") & (F.col("outcome") == NO_RESULT)
    )
    deliveries = feed.join_matches(balls, matches).unionByName(
        abandoned_matches, allowMissingColumns=True
    )
    normalized = deliveries.withColumns(
        {"batsman": clean("striker"), "bowler": clean("bowler")}
    ).fillna(0, ["ball_seq"])
    return cast_to_delivery_schema(normalized).select(
        *RECORD_KEY, *schemas.DELIVERIES.names[1:]
    )
