"""Extract match metadata from the info records of match files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.functions.coerce import to_date
from longstop.functions.cricket import RAIN_RULE_WORDS, mentions_rain_rule
from longstop.functions.text import fold, split_fields, strip
from longstop.ingest.records import (
    INFO,
    scan_accepted_records,
    has_tag,
    is_accepted,
    lines_in,
)

# The match header holds the latest non-empty value for each of these info keys.
HEADER_KEYS = ("venue", "date", "method")


def info_key(fields: Column) -> Column:
    """Return an info record's key, stripped and lowercased."""
    return fold(F.get(fields, 1))


def info_value(fields: Column) -> Column:
    """Return an info record's value, joining all fields after the key to preserve unquoted commas."""
    return strip(F.array_join(F.slice(fields, 3, F.size(fields)), ","))


def sets_rain_flag(key: Column, value: Column, corrected: bool = False) -> Column:
    """Check whether an info record marks its match as decided by the rain rule.

    By default any mention counts, so a player named Lewis sets the flag. With ``corrected``, only
    the value of a ``method`` record is checked.
    """
    if corrected:
        return (key == "method") & mentions_rain_rule(value)
    return mentions_rain_rule(F.concat_ws(",", key, value))


def may_change_header(line: Column) -> Column:
    """Check whether a line is an info record that could affect the header, as a prefilter for ``update_header``."""
    return has_tag(line, INFO) & line.rlike(
        "(?i)" + "|".join(HEADER_KEYS + RAIN_RULE_WORDS)
    )


def empty_header() -> Column:
    """Return the initial header struct: a null string for each of ``HEADER_KEYS``, and ``is_dls`` set to false."""
    return F.struct(
        *(F.lit(None).cast("string").alias(key) for key in HEADER_KEYS),
        F.lit(False).alias("is_dls"),
    )


def update_header(header: Column, fields: Column, corrected: bool = False) -> Column:
    """Return the header updated with one info record."""
    key, value = info_key(fields), info_value(fields)
    return F.struct(
        *(
            F.when((key == name) & (value != ""), value)
            .otherwise(header[name])
            .alias(name)
            for name in HEADER_KEYS
        ),
        (
            header["is_dls"]
            | (is_accepted(fields, INFO) & sets_rain_flag(key, value, corrected))
        ).alias("is_dls"),
    )


def final_header(content: Column, corrected: bool = False) -> Column:
    """Return the header after applying all of a file's info records in order."""
    info_fields = F.transform(
        F.filter(lines_in(content), may_change_header), split_fields
    )
    return F.aggregate(
        info_fields,
        empty_header(),
        lambda acc, fields: update_header(acc, fields, corrected),
    )


def extract_match_headers(files: DataFrame, corrected: bool = False) -> DataFrame:
    """Return each file's final venue, date, method and rain flag, including files without info records."""
    return files.select(
        "match_id", final_header(F.col("content"), corrected).alias("header")
    ).select(
        "match_id",
        "header.venue",
        to_date(F.col("header.date")).alias("date"),
        "header.method",
        "header.is_dls",
    )


def extract_info_records(files: DataFrame) -> DataFrame:
    """Return every accepted info record as ``(match_id, line_no, info_key, info_value)``."""
    fields = F.col("fields")
    return scan_accepted_records(files, INFO).select(
        "match_id",
        "line_no",
        info_key(fields).alias("info_key"),
        info_value(fields).alias("info_value"),
    )


def build_info_multimap(files: DataFrame) -> DataFrame:
    """Collect the values for each match and info key, in file order. Blank keys are grouped under ``unknown``.

    Each list comes from a single file, so its size is bounded by that of the source row.
    """
    key = F.coalesce(F.nullif("info_key", F.lit("")), F.lit("unknown")).alias(
        "info_key"
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("line_no", "info_value")))
    return (
        extract_info_records(files)
        .groupBy("match_id", key)
        .agg(sorted_entries["info_value"].alias("info_values"))
    )
