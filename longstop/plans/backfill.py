"""Backfill the innings features, partitioned by year."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from longstop import schemas
from longstop.features.core import innings_features
from longstop.functions.cricket import match_year
from longstop.operators.actions import run_concurrently
from longstop.sources import storage
from longstop.sources.tables import empty_table, load_base_tables, write_table

_UNDATED_YEAR = 0
_YEAR_PARTITION_PREFIX = "match_year="
_SCHEMA = StructType(
    [*schemas.make_schema(match_year=schemas.INT), *schemas.INNINGS_FEATURES]
)


def run_backfill(
    spark: SparkSession,
    input_dir: str,
    path: str,
    years: Iterable[int] | None = None,
    stop_after: int | None = None,
) -> list[int]:
    """Write the innings features to one partition per year under ``path``, and return the years written.

    By default, all missing or incomplete partitions are built, so an interrupted run resumes where
    it left off. ``years`` rebuilds only the given years, even if complete. ``stop_after`` limits the
    number of years per run, for backfills that must fit into maintenance windows. Matches without a
    date are assigned to year 0. The deliveries are read once, regardless of the number of years.
    """
    matches, deliveries = load_base_tables(spark, input_dir)
    all_years = {
        _UNDATED_YEAR,
        *(row[0] for row in matches.select(match_year("date")).distinct().collect()),
    }
    target_years = sorted(
        all_years - set(list_completed_years(spark, path))
        if years is None
        else set(years)
    )[:stop_after]
    if not target_years:
        return []
    target_deliveries = (
        deliveries
        if all_years <= set(target_years)
        else filter_deliveries_by_year(matches, deliveries, target_years)
    )
    features_df = innings_features(target_deliveries).join(
        matches.select("match_id", "date"), "match_id", "left"
    )
    year_col = F.col("match_year")
    # Sort by year so each partition's write can skip the materialized rows of other years.
    sorted_df = (
        features_df.withColumn("match_year", match_year("date"))
        .select(*_SCHEMA.names)
        .sortWithinPartitions(year_col)
    )
    innings = storage.materialize(sorted_df, "backfill")

    def write_partition(year: int) -> None:
        write_table(
            innings.filter(year_col == year).drop("match_year"), _folder(path, year)
        )

    run_concurrently(spark, *(partial(write_partition, year) for year in target_years))
    return target_years


def filter_deliveries_by_year(
    matches: DataFrame, deliveries: DataFrame, years: list[int]
) -> DataFrame:
    """Return the deliveries for matches in the given years. Deliveries with no match row belong to year 0."""
    is_target_year = match_year("date").isin(years)
    if _UNDATED_YEAR in years:
        return deliveries.join(matches.filter(~is_target_year), "match_id", "left_anti")
    return deliveries.join(matches.filter(is_target_year), "match_id", "left_semi")


def list_completed_years(spark: SparkSession, path: str) -> list[int]:
    """Return the years whose partitions are fully written."""
    existing_years = storage.list_folder_numbers(spark, path, _YEAR_PARTITION_PREFIX)
    return [
        year
        for year in existing_years
        if storage.is_complete(spark, _folder(path, year))
    ]


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Read all completed year partitions into a single DataFrame."""
    partition_paths = [
        _folder(path, year) for year in list_completed_years(spark, path)
    ]
    if not partition_paths:
        return empty_table(spark, _SCHEMA)
    return (
        spark.read.schema(_SCHEMA)
        .option("basePath", str(path))
        .parquet(*partition_paths)
        .select(*_SCHEMA.names)
    )


def _folder(path: str, year: int) -> str:
    return storage.join(path, f"{_YEAR_PARTITION_PREFIX}{year}")
