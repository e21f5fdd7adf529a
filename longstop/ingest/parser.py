"""Parse match files into one row per ball.

Everything that depends on a whole file or on line order is computed while the file is still a
single row. Balls are exploded into rows afterwards, so parsing runs in a single stage without a
shuffle, sort or join:

1. Filter to the relevant lines and derive the match flags from them.
2. Split the lines at info records into segments, each with one header and the balls that follow it.
3. Explode to one row per ball, and only then split each line into fields and cast them.

The column expressions take about a second to build, so they are cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.functions.coerce import to_date
from longstop.functions.cricket import REGULAR_INNINGS
from longstop.functions.text import split_fields
from longstop.ingest.balls import parse_ball_column, parse_ball_columns, dismissal_kind
from longstop.ingest.headers import empty_header, update_header, may_change_header
from longstop.ingest.records import (
    BALL,
    MIN_FIELDS,
    has_tag,
    is_accepted,
    lines_in,
    with_fields,
)

# A ball record with empty fields, which parses to zeros and empty names.
_PLACEHOLDER_LINE = BALL + "," * (MIN_FIELDS[BALL] - 1)


def parse_files(
    files: DataFrame, corrected: bool = False, *passthrough_columns: str
) -> DataFrame:
    """Return one row per accepted ball, with the header as of its line and the file's ``passthrough_columns``.

    A file with no accepted balls produces a placeholder row at line 0, so that no match is dropped.
    """
    segments = (
        _with_segment_boundaries(files, *passthrough_columns)
        .select("*", F.inline(_header_segments(corrected)))
        .withColumn("date", to_date(F.col("header.date")))
    )
    # Segments are never empty. inline_outer only prevents Spark from adding a redundant non-empty filter.
    records = with_fields(segments.select("*", F.inline_outer("balls")))
    return records.filter(is_accepted(F.col("fields"), BALL)).select(
        "match_id",
        "line_no",
        *_ball_columns(corrected),
        "header.venue",
        "date",
        "header.method",
        "header.is_dls",
        "is_super_over",
        "is_abandoned",
        *passthrough_columns,
    )


def summarize_files(files: DataFrame, corrected: bool = False) -> DataFrame:
    """Return one matches table row per file, with its ``delivery_rows`` count and ``rejects`` array.

    This summarizes the output of ``parse_files`` without generating or casting the individual rows.
    """
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    # A generator prevents Spark from inlining the segments expression at every reference.
    segments = F.explode_outer(F.array(_header_segments(corrected))).alias("passages")
    return (
        _with_segment_boundaries(files, is_utf8.alias("is_utf8"))
        .select("*", segments)
        .select("match_id", *_summary_columns())
    )


def _with_segment_boundaries(
    files: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    file_lines = files.select(
        "match_id", *passthrough_columns, _relevant_lines().alias("lines")
    )
    return file_lines.withColumns(_match_flags()).withColumns(_lines_and_boundaries())


def _has_min_ball_fields(line: Column) -> Column:
    # Fast path: counting unquoted commas avoids the split for nearly every ball record.
    return line.rlike(f'^(?:[^,"]*+,){{{MIN_FIELDS[BALL] - 1}}}') | is_accepted(
        split_fields(line), BALL
    )


def _numbered_line(line: Column, line_no: Column) -> Column:
    return F.struct(line_no.alias("line_no"), line.alias("line"))


@cache
def _relevant_lines() -> Column:
    """Return a file's ball lines and the info lines that may affect its header, with line numbers."""
    numbered_lines = F.transform(
        lines_in(F.col("content")), lambda line, index: _numbered_line(line, index + 1)
    )
    return F.filter(
        numbered_lines,
        lambda entry: has_tag(entry["line"], BALL) | may_change_header(entry["line"]),
    )


@cache
def _match_flags() -> dict[str, Column]:
    def is_accepted_ball(line: Column) -> Column:
        return has_tag(line, BALL) & is_accepted(split_fields(line), BALL)

    def is_super_over_ball(line: Column) -> Column:
        # Fast path: a prefix check avoids the split for nearly every line.
        has_regular_innings_prefix = line.startswith(f"{BALL},1,") | line.startswith(
            f"{BALL},2,"
        )
        return (
            ~has_regular_innings_prefix
            & is_accepted_ball(line)
            & (parse_ball_column(split_fields(line), "innings") > REGULAR_INNINGS)
        )

    raw_lines = F.col("lines.line")
    return {
        "is_abandoned": ~F.exists(raw_lines, is_accepted_ball),
        "is_super_over": F.exists(raw_lines, is_super_over_ball),
    }


@cache
def _lines_and_boundaries() -> dict[str, Column]:
    """Return the lines, with a placeholder appended for abandoned matches, and the 1-based info record positions."""
    lines = F.col("lines")
    with_placeholder = F.array_append(
        lines, _numbered_line(F.lit(_PLACEHOLDER_LINE), F.lit(0))
    )
    info_positions = F.transform(
        lines, lambda entry, index: F.when(~has_tag(entry["line"], BALL), index + 1)
    )
    return {
        "lines": F.when(F.col("is_abandoned"), with_placeholder).otherwise(lines),
        "cuts": F.array_compact(info_positions),
    }


@cache
def _header_segments(corrected: bool) -> Column:
    """Return the non-empty segments as ``(header, balls)`` structs. A typical file has only one."""
    lines, boundaries = F.col("lines"), F.col("cuts")

    def append_header(headers: Column, fields: Column) -> Column:
        return F.array_append(
            headers, update_header(F.element_at(headers, -1), fields, corrected)
        )

    def build_segment(header: Column, index: Column) -> Column:
        offset = F.coalesce(F.get(boundaries, index - 1), F.lit(0))
        length = F.coalesce(F.get(boundaries, index), F.size(lines) + 1) - offset - 1
        return F.when(
            length > 0,
            F.struct(
                header.alias("header"),
                F.slice(lines, offset + 1, length).alias("balls"),
            ),
        )

    info_fields = F.transform(
        boundaries, lambda boundary: split_fields(F.element_at(lines, boundary)["line"])
    )
    headers = F.aggregate(info_fields, F.array(empty_header()), append_header)
    return F.array_compact(F.transform(headers, build_segment))


@cache
def _summary_columns() -> tuple[Column, ...]:
    def build_reject(line_no: Column, reason: str, field_count: Column) -> Column:
        return F.struct(
            line_no.alias("line_no"),
            F.lit(reason).alias("reason"),
            field_count.alias("field_count"),
        )

    def has_accepted_ball(segment: Column) -> Column:
        return F.exists(segment["balls"]["line"], _has_min_ball_fields)

    def build_short_row_reject(ball: Column) -> Column:
        return build_reject(
            ball["line_no"], "short_ball_row", F.size(split_fields(ball["line"]))
        )

    headers = F.filter("passages", has_accepted_ball)["header"]
    balls = F.flatten("passages.balls")
    short_rows = F.filter(balls, lambda ball: ~_has_min_ball_fields(ball["line"]))
    invalid_utf8_reject = F.when(
        ~F.col("is_utf8"),
        build_reject(F.lit(0), "invalid_utf8", F.lit(None).cast("int")),
    )
    return (
        F.get(F.array_compact(headers["venue"]), 0).alias("venue"),
        F.get(F.array_compact(F.transform(headers["date"], to_date)), 0).alias("date"),
        F.array_max(headers["is_dls"]).alias("is_dls"),
        F.col("is_super_over"),
        F.col("is_abandoned"),
        (F.size(balls) - F.size(short_rows)).alias("delivery_rows"),
        F.array_compact(
            F.array_append(
                F.transform(short_rows, build_short_row_reject), invalid_utf8_reject
            )
        ).alias("rejects"),
    )


@cache
def _ball_columns(corrected: bool) -> tuple[Column, ...]:
    fields = F.col("fields")
    typed_columns = parse_ball_columns(
        fields, "innings", "over", "ball", "batsman", "bowler", "runs_off_bat", "extras"
    )
    return *typed_columns, dismissal_kind(fields, corrected).alias("dismissal_kind")
