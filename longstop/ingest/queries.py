"""Reports on raw match files, read from a data directory's ``match_files`` table, a flat directory or a single file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from longstop.ingest import (
    as_feed,
    audits,
    balls,
    deliveries,
    headers,
    parser,
    records,
    squads,
)
from longstop.sources.match_files import load_match_files
from longstop.sources.tables import save


def scan_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty line of every match file, numbered and split into fields."""
    return records.scan_records(load_match_files(spark, data_dir))


def parse_ball_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every accepted ball record into sixteen typed fields."""
    return balls.parse_balls(load_match_files(spark, data_dir))


def match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's final venue, date, method and rain flag."""
    return headers.extract_match_headers(load_match_files(spark, data_dir))


def match_info_multimap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the values for each match and info key, for tracing metadata back to its source."""
    return headers.build_info_multimap(load_match_files(spark, data_dir))


def parse_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball with its dismissal kind and the header as of its line, plus placeholders for empty matches."""
    return parser.parse_files(load_match_files(spark, data_dir))


def ingest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of the short ball rows skipped and the invalid UTF-8 files repaired during ingestion."""
    return save(
        deliveries.rejects(parser.summarize_files(load_match_files(spark, data_dir))),
        output_dir,
        "rejects",
    )


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed numeric strings that ingestion truncates or coerces to zero."""
    return audits.audit_coercions(load_match_files(spark, data_dir))


def wicket_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many wickets the default dismissal rule overcounts in each innings."""
    return audits.false_wickets(load_match_files(spark, data_dir))


def rain_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which info record set each rain flag, and whether a method record confirms it."""
    return audits.audit_rain_flags(load_match_files(spark, data_dir))


def duplicate_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches stored under different file names in the raw directory."""
    return audits.find_duplicate_files(load_match_files(spark, data_dir))


def extract_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's listed players with their registry IDs and counts of balls faced and bowled."""
    return squads.build_squads(load_match_files(spark, data_dir))


def sheets_from_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a match sheet for each file, with its competition, teams, toss and result."""
    return as_feed.match_sheets(load_match_files(spark, data_dir))


def ball_records_from_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ball records to the live feed schema used by the scorecards, ratings and models."""
    return as_feed.ball_records(load_match_files(spark, data_dir))
