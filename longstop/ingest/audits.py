"""Data quality audits of the raw files: values the lenient parser coerced or inferred, and duplicate files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.functions.coerce import to_over_and_ball, to_whole_number
from longstop.functions.cricket import WICKETS_PER_INNINGS
from longstop.ingest.balls import (
    BALL_COLUMNS,
    FIELD_INDEX,
    parse_ball_columns,
    dismissal_kind,
)
from longstop.ingest.headers import extract_info_records, sets_rain_flag
from longstop.ingest.records import (
    BALL,
    parse_accepted_records,
    scan_accepted_records,
    text_field,
)
from longstop.operators.joins import salted_join
from longstop.sources.storage import materialize

# Expected format of each numeric field used by the deliveries table.
_CANONICAL_NUMBER_PATTERNS = {
    "innings": "[0-9]+",
    "over_ball": r"[0-9]+\.[0-9]+",
    "runs_off_bat": "[0-9]+",
    "extras": "[0-9]+",
}


def audit_coercions(files: DataFrame) -> DataFrame:
    """Report each non-canonical numeric string with its coerced value and the number of balls and files affected."""
    fields = F.col("fields")
    raw_text = F.col("raw_text")

    def check_field(name: str) -> Column:
        text = text_field(fields, FIELD_INDEX[name])
        is_canonical = text.rlike(rf"^{_CANONICAL_NUMBER_PATTERNS[name]}\z")
        return F.struct(
            F.lit(name).alias("field_name"),
            text.alias("raw_text"),
            is_canonical.alias("is_plain"),
        )

    raw_values = F.concat_ws(
        "\n", *(fields[FIELD_INDEX[name]] for name in _CANONICAL_NUMBER_PATTERNS)
    )
    all_canonical = raw_values.rlike(
        "^" + "\n".join(_CANONICAL_NUMBER_PATTERNS.values()) + r"\z"
    )
    as_over_ball = F.concat_ws(".", *to_over_and_ball(raw_text))
    as_number = to_whole_number(raw_text).cast("string")
    coerced_value = F.when(F.col("field_name") == "over_ball", as_over_ball).otherwise(
        as_number
    )
    return (
        scan_accepted_records(files, BALL)
        .filter(~all_canonical)
        .select(
            "match_id", F.inline(F.array(*map(check_field, _CANONICAL_NUMBER_PATTERNS)))
        )
        .filter(~F.col("is_plain"))
        .groupBy("field_name", "raw_text")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("match_id").alias("files"),
        )
        .select(
            "field_name",
            "raw_text",
            coerced_value.alias("read_as"),
            "occurrences",
            "files",
        )
    )


def false_wickets(files: DataFrame) -> DataFrame:
    """Compare wickets under the default rule, which also counts extras, with actual dismissals per innings."""
    fields = F.col("fields")
    return (
        scan_accepted_records(files, BALL)
        .groupBy("match_id", *parse_ball_columns(fields, "innings"))
        .agg(
            F.count("*").alias("balls"),
            F.count_if(dismissal_kind(fields) != "").alias("default_wickets"),
            F.count_if(dismissal_kind(fields, corrected=True) != "").alias(
                "dismissals"
            ),
        )
        .filter(F.col("innings") > 0)
        .withColumn("false_wickets", F.col("default_wickets") - F.col("dismissals"))
        .withColumn("over_ten", F.col("default_wickets") > WICKETS_PER_INNINGS)
    )


def audit_rain_flags(files: DataFrame) -> DataFrame:
    """Report the first info record that set each match's rain flag and whether a method record confirms it."""
    key = F.col("info_key")
    return (
        extract_info_records(files)
        .filter(sets_rain_flag(key, F.col("info_value")))
        .groupBy("match_id")
        .agg(
            F.min(F.struct("line_no", "info_key", "info_value")).alias("first"),
            F.count("*").alias("hits"),
            F.bool_or(key == "method").alias("confirmed"),
        )
        .select("match_id", "first.*", "hits", "confirmed")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with identical parsed balls, along with the match id to keep from each duplicate group.

    Each file is hashed with SHA-256 on the map side, so no content is shuffled. Large duplicate
    groups are partially aggregated before the shuffle and never compared pairwise.
    """
    balls = F.transform(parse_accepted_records(F.col("content"), BALL), _canonical_ball)
    digest = F.sha2(F.nullif(F.concat_ws("\r", balls), F.lit("")), 256)
    digests = materialize(
        files.select("match_id", digest.alias("digest")), "digests"
    ).dropna()
    groups = digests.groupBy("digest").agg(
        F.min("match_id").alias("kept_match_id"), F.count("*").alias("copies")
    )
    return salted_join(digests, groups.filter(F.col("copies") > 1), ["digest"]).drop(
        "digest"
    )


def _canonical_ball(fields: Column) -> Column:
    # Line breaks are safe delimiters because fields cannot contain them.
    return F.concat_ws("\n", *parse_ball_columns(fields, *BALL_COLUMNS))
