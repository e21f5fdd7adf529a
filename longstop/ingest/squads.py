"""Extract team squads from raw match files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.functions.coerce import zero_if_null
from longstop.ingest.balls import parse_ball_column
from longstop.ingest.headers import info_key
from longstop.ingest.records import BALL, INFO, scan_accepted_records, text_field


def build_squads(files: DataFrame) -> DataFrame:
    """Return one row per match, team and listed player, with the registry ID and counts of balls faced and bowled.

    The files are scanned once: records are exploded into player mentions, which are then aggregated.
    """
    kind, detail = F.col("kind"), F.col("detail")

    def count_mentions(mention_kind: str) -> Column:
        return zero_if_null(F.sum(F.when(kind == mention_kind, F.col("mentions"))))

    return (
        _extract_player_mentions(files)
        .groupBy("match_id", "player", "kind", "detail")
        .agg(F.count("*").alias("mentions"), F.max("line_no").alias("last_line"))
        .groupBy("match_id", "player")
        .agg(
            F.collect_list(F.when(kind == "listed", detail)).alias("teams"),
            F.nullif(
                F.max_by(detail, F.when(kind == "registered", F.col("last_line"))),
                F.lit(""),
            ).alias("person_id"),
            count_mentions("faced").alias("balls_faced"),
            count_mentions("bowled").alias("balls_bowled"),
        )
        .select(
            "match_id",
            F.explode("teams").alias("team"),
            "player",
            "person_id",
            "balls_faced",
            "balls_bowled",
        )
    )


def _extract_player_mentions(files: DataFrame) -> DataFrame:
    """Return one row per ``player`` mention, with its ``kind`` and any associated team or registry ID as ``detail``."""
    fields = F.col("fields")
    is_info = F.col("tag") == INFO

    def build_mention(kind: str, player: Column, detail: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), player.alias("player"), detail.alias("detail")
        )

    is_registry = (
        (info_key(fields) == "registry")
        & (F.size(fields) >= 5)
        & (text_field(fields, 2) == "people")
    )
    ball_mentions = F.array(
        build_mention("faced", parse_ball_column(fields, "batsman"), F.lit("")),
        build_mention("bowled", parse_ball_column(fields, "bowler"), F.lit("")),
    )
    info_mentions = F.when(
        info_key(fields) == "player",
        F.array(build_mention("listed", text_field(fields, 3), text_field(fields, 2))),
    ).when(
        is_registry,
        F.array(
            build_mention("registered", text_field(fields, 3), text_field(fields, 4))
        ),
    )
    mentions = F.when(is_info, info_mentions).when(
        parse_ball_column(fields, "innings") > 0, ball_mentions
    )
    return (
        scan_accepted_records(files, BALL, INFO)
        .select("match_id", "line_no", F.inline(mentions))
        .filter("player != ''")
    )
