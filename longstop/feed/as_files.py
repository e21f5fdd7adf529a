"""Export the live feed as standard raw match files for archiving, sharing and ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import BallFeed
from longstop.functions.text import has_text
from longstop.schemas import EXTRA_KINDS
from longstop.sources.match_files import file_name

FORMAT_VERSION = "1.7.0"
# Maps match sheet columns to info keys, in file header order.
_INFO_KEYS = {
    "team1": "team",
    "team2": "team",
    "season": "season",
    "match_date": "date",
    "competition": "event",
    **{
        name: name
        for name in (
            "venue",
            "toss_winner",
            "toss_decision",
            "winner",
            "outcome",
            "method",
        )
    },
}
_FIELDS_AFTER_POSITION = (
    "batting_team",
    "striker",
    "non_striker",
    "bowler",
    "runs_off_bat",
    "extras",
    *EXTRA_KINDS,
    "wicket_type",
    "player_dismissed",
)


def match_files(feed: BallFeed, sheets: DataFrame, squads: DataFrame) -> DataFrame:
    """Return ``(file_name, content)`` for every match with a ball record or match sheet, dropping duplicate rows.

    Each file contains the version, match sheet, players, registry ids and balls. A file is a single
    row, so each match's lines are collected in one task, but only after deduplication.
    """
    formatted_sheets = sheets.withColumn(
        "match_date", F.date_format("match_date", "yyyy/MM/dd")
    )
    info_lines = (
        F.when(has_text(name), _format_csv_line(f"info,{key}", F.col(name)))
        for name, key in _INFO_KEYS.items()
    )
    headers = formatted_sheets.select(
        "match_id", F.concat_ws("", *info_lines).alias("header")
    )

    position = F.concat(
        _format_csv_field(F.col("over")), F.lit("."), _format_csv_field(F.col("ball"))
    )
    ball_line = _format_csv_line(
        "ball", F.col("innings"), position, *map(F.col, _FIELDS_AFTER_POSITION)
    )
    balls = feed.balls("innings", "over", "ball", *_FIELDS_AFTER_POSITION).withColumn(
        "line", ball_line
    )

    def build_squad_section(
        prefix: str, output_col: str, first_col: str, second_col: str
    ) -> DataFrame:
        pairs = (
            squads.filter(has_text(first_col) & has_text(second_col))
            .select("match_id", first_col, second_col)
            .distinct()
        )
        return _concat_ordered_lines(
            pairs.withColumn(
                "line", _format_csv_line(prefix, F.col(first_col), F.col(second_col))
            ),
            output_col,
            first_col,
            second_col,
        )

    sections = (
        _concat_ordered_lines(balls, "balls", "ball_seq")
        .join(headers, "match_id", "full")
        .join(
            build_squad_section("info,player", "players", "team", "player"),
            "match_id",
            "left",
        )
        .join(
            build_squad_section(
                "info,registry,people", "registry", "player", "person_id"
            ),
            "match_id",
            "left",
        )
    )
    content = F.concat_ws(
        "",
        F.lit(f"version,{FORMAT_VERSION}\n"),
        "header",
        "players",
        "registry",
        "balls",
    )
    name = file_name(F.col("match_id").cast("string"))
    return sections.select(
        name.alias("file_name"), content.cast("binary").alias("content")
    )


def _concat_ordered_lines(
    lines: DataFrame, output_col: str, *order_by: str
) -> DataFrame:
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "line")))["line"], ""
    )
    return lines.groupBy("match_id").agg(text.alias(output_col))


def _format_csv_line(prefix: str, *values: Column) -> Column:
    return F.concat(
        F.concat_ws(",", F.lit(prefix), *map(_format_csv_field, values)), F.lit("\n")
    )


def _format_csv_field(value: Column) -> Column:
    """Format a value as a single-line CSV field, writing null as an empty string."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(
        F.lit('"'),
        F.replace(F.translate(text, "\r\n", "  "), F.lit('"'), F.lit('""')),
        F.lit('"'),
    )
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)
