"""Post-load checks: row counts, key uniqueness, column profiling and base table reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop import schemas
from longstop.functions.coerce import safe_long_sum, safe_long_sum, zero_if_null
from longstop.functions.text import strip
from longstop.operators.actions import union_all

# The columns that should uniquely identify a row in each table.
NATURAL_KEYS = {
    "match_features": ["match_id"],
    "innings_features": ["match_id", "innings"],
    "player_features": ["player"],
    "deliveries": ["match_id", "innings", "over", "ball"],
}
# The columns summed in each feature table to get control totals for runs, wickets and balls.
CONTROL_COLUMNS = {
    "match_features": {
        "runs": "total_runs",
        "wickets": "total_wickets",
        "balls": "balls",
    },
    "innings_features": {"runs": "runs", "wickets": "wickets", "balls": "balls"},
    "player_features": {
        "runs": "runs_scored",
        "wickets": "wickets_taken",
        "balls": "balls_faced",
    },
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(_table_name_column(name), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each feature table's row count and total runs, wickets and balls. The totals should nearly match."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        sum_exprs = (
            safe_long_sum(column).alias(metric)
            for metric, column in CONTROL_COLUMNS[name].items()
        )
        return df.agg(
            _table_name_column(name), F.count("*").alias("row_count"), *sum_exprs
        )

    return union_all(compute_totals(name, df) for name, df in tables.items())


def check_key_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct and duplicated natural keys in each table."""

    def check_table_keys(name: str, df: DataFrame) -> DataFrame:
        duplicate_key_count = F.count_if(F.col("count") > 1)
        return (
            df.groupBy(*NATURAL_KEYS[name])
            .count()
            .agg(
                _table_name_column(name),
                zero_if_null(F.sum("count")).alias("row_count"),
                F.count("*").alias("distinct_keys"),
                duplicate_key_count.alias("repeated_keys"),
                (duplicate_key_count == 0).alias("is_unique"),
            )
        )

    return union_all(check_table_keys(name, df) for name, df in tables.items())


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and exact distinct counts, and its min and max values.

    Value counts are computed separately for each column. Because Parquet is columnar, this amounts
    to a single table scan, and only distinct values are shuffled.
    """

    def profile_column(name: str, data_type: str) -> DataFrame:
        value = F.col("value")

        def count_rows_where(condition: Column) -> Column:
            return zero_if_null(F.sum(F.when(condition, F.col("count"))))

        return (
            df.groupBy(df[name].alias("value"))
            .count()
            .agg(
                F.lit(name).alias("column_name"),
                count_rows_where(F.lit(True)).alias("row_count"),
                count_rows_where(value.isNull()).alias("null_count"),
                count_rows_where(
                    strip(value) == "" if data_type == "string" else F.lit(False)
                ).alias("blank_count"),
                F.count(value).alias("distinct_count"),
                F.min(value).cast("string").alias("min_value"),
                F.max(value).cast("string").alias("max_value"),
            )
        )

    return union_all(profile_column(name, data_type) for name, data_type in df.dtypes)


def reconcile(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare ``matches`` with ``deliveries`` and return one row per match and discrepancy type."""
    match_columns = schemas.MATCHES.names[1:]
    delivery_totals = deliveries.groupBy("match_id", *match_columns).agg(
        F.count("*").alias("delivery_rows"), safe_long_sum("runs").alias("runs")
    )
    match_records = matches.select("match_id", F.struct(*match_columns).alias("listed"))

    def has_mismatch(name: str) -> Column:
        expected = F.col(f"listed.{name}")
        actual = F.col(name)
        return F.when(
            F.count(expected) > 0, F.count_if(expected == actual) == 0
        ).otherwise(F.count(actual) > 0)

    has_flag_mismatch = reduce(
        or_, (F.bool_or(f"listed.{flag}") != F.bool_or(flag) for flag in schemas.FLAGS)
    )
    mismatches = F.array(
        F.when(has_mismatch("venue"), "venue_differs"),
        F.when(has_mismatch("date"), "date_differs"),
        F.when(has_flag_mismatch, "flags_differ"),
    )
    problems = (
        F.when(F.count("listed") == 0, F.array(F.lit("no_match_row")))
        .when(F.count("delivery_rows") == 0, F.array(F.lit("no_deliveries")))
        .otherwise(F.array_compact(mismatches))
    )
    return (
        delivery_totals.join(match_records, "match_id", "full")
        .groupBy("match_id")
        .agg(
            problems.alias("problems"),
            *(safe_long_sum(name).alias(name) for name in ("delivery_rows", "runs")),
        )
        .select(
            "match_id", F.explode("problems").alias("problem"), "delivery_rows", "runs"
        )
    )


def _table_name_column(name: str) -> Column:
    return F.lit(name).alias("table_name")
