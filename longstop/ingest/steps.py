"""Individual ingestion steps, for tracing the lineage of a stored value back to its raw file.

Rows are keyed by ``match_id`` and ``line_no``, so steps can be joined and rows traced to their source lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.functions.coerce import to_date
from longstop.ingest import balls, deliveries, headers, records
from longstop.ingest.parser import parse_files
from longstop.ingest.records import BALL, INFO
from longstop.sources.match_files import file_name, load_match_files
from longstop.sources.tables import load

_LINE_KEY = ("match_id", "line_no")


def scan_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the match files selected for ingestion, with their sizes and SHA-256 checksums."""
    return load_match_files(spark, data_dir).select(
        file_name("match_id").alias("file_name"),
        F.length("content").alias("bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def match_id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match ID derived from each file name."""
    return load_match_files(spark, data_dir).select(
        file_name("match_id").alias("file_name"), "match_id"
    )


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records tagged as info or ball."""
    return records.filter_records_by_tag(load_match_files(spark, data_dir), BALL, INFO)


def filter_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the info and ball records that meet their minimum field count."""
    return records.scan_accepted_records(load_match_files(spark, data_dir), BALL, INFO)


def project_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and value of every info record."""
    return headers.extract_info_records(load_match_files(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of every date record."""
    date_text = F.col("info_value")
    date_records = project_info(spark, data_dir).filter(F.col("info_key") == "date")
    return date_records.select(
        *_LINE_KEY, date_text.alias("date_text"), to_date(date_text).alias("date")
    )


def dls_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's rain flag under both the default and corrected rules."""
    default_flag, corrected_flag = (
        headers.final_header(F.col("content"), corrected)["is_dls"]
        for corrected in (False, True)
    )
    return load_match_files(spark, data_dir).select(
        "match_id",
        default_flag.alias("is_dls"),
        corrected_flag.alias("corrected_is_dls"),
    )


def project_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ball fields used to build the deliveries table."""
    return _select_ball_columns(
        spark,
        data_dir,
        *_parsed_columns(
            "innings", "over", "ball", "batsman", "bowler", "runs_off_bat", "extras"
        ),
    )


def coerce_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball's innings, runs and extras before and after integer coercion."""
    names = ("innings", "runs_off_bat", "extras")
    return _select_ball_columns(
        spark,
        data_dir,
        *(
            column
            for name in names
            for column in (_stripped_text_column(name), *_parsed_columns(name))
        ),
    )


def split_over_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``over_ball`` string with the over and ball numbers parsed from it."""
    return _select_ball_columns(
        spark,
        data_dir,
        _stripped_text_column("over_ball"),
        *_parsed_columns("over", "ball"),
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball's batter and bowler before and after stripping whitespace."""
    raw_columns = {
        name: F.col("fields")[balls.FIELD_INDEX[name]].alias(f"{name}_text")
        for name in ("batsman", "bowler")
    }
    return _select_ball_columns(
        spark,
        data_dir,
        *(
            column
            for name, raw_column in raw_columns.items()
            for column in (raw_column, *_parsed_columns(name))
        ),
    )


def dismissal_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball's dismissal kind under both the default and corrected rules."""
    default_kind, corrected_kind = (
        balls.dismissal_kind(F.col("fields"), corrected) for corrected in (False, True)
    )
    return _select_ball_columns(
        spark,
        data_dir,
        default_kind.alias("dismissal_kind"),
        corrected_kind.alias("corrected_kind"),
    )


def attach_metadata_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue, date, method and rain flag as of each ball's line."""
    return (
        _load_raw_deliveries(spark, data_dir)
        .filter(~F.col("is_abandoned"))
        .select(*_LINE_KEY, *headers.HEADER_KEYS, "is_dls")
    )


def super_over_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's innings and whether its match went to a super over."""
    return _load_raw_deliveries(spark, data_dir).select(
        *_LINE_KEY, "innings", "is_super_over"
    )


def abandoned_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder rows for files with no accepted balls."""
    return _load_raw_deliveries(spark, data_dir).filter("is_abandoned")


def delivery_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's runs off the bat, extras and total runs."""
    return _load_raw_deliveries(spark, data_dir).select(
        *_LINE_KEY, "runs_off_bat", "extras", deliveries.delivery_runs().alias("runs")
    )


def delivery_wicket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's dismissal kind and the wicket flag derived from it."""
    return _load_raw_deliveries(spark, data_dir).select(
        *_LINE_KEY, "dismissal_kind", deliveries.delivery_wicket().alias("wicket")
    )


def normalize_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deliveries table without writing it."""
    return deliveries.normalize_deliveries(_load_raw_deliveries(spark, data_dir))


def matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matches table without writing it."""
    return deliveries.build_matches_table(_load_raw_deliveries(spark, data_dir))


def stabilize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's ID and position columns, which may contain nulls, to the deliveries table's types."""
    positions = load(spark, data_dir, "ball_records").select(
        "match_id", "ball_seq", "innings", "over", "ball"
    )
    return deliveries.cast_to_delivery_schema(positions)


def _load_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_files(load_match_files(spark, data_dir))


def _select_ball_columns(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    return records.scan_accepted_records(
        load_match_files(spark, data_dir), BALL
    ).select(*_LINE_KEY, *columns)


def _parsed_columns(*names: str) -> list[Column]:
    return balls.parse_ball_columns(F.col("fields"), *names)


def _stripped_text_column(name: str) -> Column:
    return records.text_field(F.col("fields"), balls.FIELD_INDEX[name]).alias(
        f"{name}_text"
    )
