"""DuckDB reference queries for independently verifying the Spark data quality checks."""

from __future__ import annotations

from longstop.features.sql import (
    BUILD_INNINGS_FEATURES,
    BUILD_MATCH_FEATURES,
    BUILD_PLAYER_FEATURES,
)
from longstop.functions.sql import is_not_blank
from longstop.schemas import DELIVERIES

WITH_FEATURES = f"""
WITH match_features AS ({BUILD_MATCH_FEATURES}), innings_features AS ({BUILD_INNINGS_FEATURES}),
    player_features AS ({BUILD_PLAYER_FEATURES}), deliveries AS (FROM stored_deliveries),
        matches AS (FROM stored_matches)
"""


def _build_validation_sql(
    table: str, error_code: str = "", failure_condition: str = "false"
) -> str:
    return f"""
SELECT '{table}' AS table_name, errors = [] AS ok, errors, row_count
FROM (
    SELECT count(*) AS row_count,
        CASE WHEN count(*) = 0 THEN ['table_is_empty'] WHEN bool_or({failure_condition}) THEN ['{error_code}'] ELSE [] END AS errors
    FROM {table})
"""


CHECK_TABLE_CONTRACT = (
    WITH_FEATURES
    + _build_validation_sql("matches")
    + "UNION ALL"
    + _build_validation_sql("deliveries")
)
VALIDATE_MATCH_FEATURES = WITH_FEATURES + _build_validation_sql("match_features")
VALIDATE_INNINGS_FEATURES = WITH_FEATURES + _build_validation_sql(
    "innings_features", "innings_contains_non_positive", "coalesce(innings, 0) <= 0"
)
VALIDATE_PLAYER_FEATURES = WITH_FEATURES + _build_validation_sql(
    "player_features",
    "player_contains_blank",
    f"player IS NOT NULL AND NOT {is_not_blank('player')}",
)

_NATURAL_KEYS = {
    "match_features": "match_id",
    "innings_features": "match_id, innings",
    "player_features": "player",
    "deliveries": 'match_id, innings, "over", ball',
}

CHECK_UNIQUE_KEYS = WITH_FEATURES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS repeated_keys, row_count = distinct_keys AS is_unique
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""
    for table, key in _NATURAL_KEYS.items()
)

TABLE_ROW_COUNTS = WITH_FEATURES + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ["matches", *_NATURAL_KEYS]
)

PROFILE_STORED_DELIVERIES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
        count(v) FILTER (NOT {is_not_blank("v::TEXT")}) AS blank_count, count(DISTINCT v) AS distinct_count,
        min(v)::TEXT AS min_value, max(v)::TEXT AS max_value
    FROM (SELECT "{name}" AS v FROM stored_deliveries)""" for name in DELIVERIES.names)

RECONCILE_STORED_TABLES = """
WITH seen AS (
    SELECT match_id, count(*) AS n, sum(runs)::BIGINT AS total, list_distinct(list(venue)) AS venues,
        list_distinct(list(date)) AS dates, [bool_or(is_dls), bool_or(is_super_over), bool_or(is_abandoned)] AS flags
    FROM stored_deliveries GROUP BY 1),
findings AS (
    SELECT match_id, unnest(CASE
        WHEN is_dls IS NULL THEN ['no_match_row'] WHEN n IS NULL THEN ['no_deliveries']
        ELSE [
            if(if(venue IS NULL, len(venues) > 0, NOT list_contains(venues, venue)), 'venue_differs', NULL),
            if(if(date IS NULL, len(dates) > 0, NOT list_contains(dates, date)), 'date_differs', NULL),
            if(flags <> [is_dls, is_super_over, is_abandoned], 'flags_differ', NULL)] END) AS problem,
        coalesce(n, 0) AS delivery_rows, coalesce(total, 0) AS runs
    FROM stored_matches FULL JOIN seen USING (match_id))
FROM findings WHERE problem IS NOT NULL
"""

MATCH_FEATURE_DRIFT = f"""
WITH observed AS (
    SELECT year(date)::INT AS played_in, unnest(['total_runs', 'total_wickets', 'balls', 'run_rate']) AS feature,
        unnest([total_runs, total_wickets, balls, 6 * total_runs / balls]) AS x
    FROM ({BUILD_MATCH_FEATURES}) WHERE date IS NOT NULL AND balls > 0),
compared AS (
    SELECT *, played_in = match_year AS own
    FROM observed JOIN (SELECT DISTINCT played_in AS match_year FROM observed) ON played_in <= match_year),
gaps AS (
    SELECT *, abs(count(*) FILTER (own) OVER up_to / count(*) FILTER (own) OVER whole
        - count(*) FILTER (NOT own) OVER up_to / nullif(count(*) FILTER (NOT own) OVER whole, 0)) AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY match_year, feature), up_to AS (PARTITION BY match_year, feature ORDER BY x))
SELECT match_year, feature, count(*) FILTER (own) AS matches, count(*) FILTER (NOT own) AS baseline_matches,
    avg(x) FILTER (own) AS mean, avg(x) FILTER (NOT own) AS baseline_mean, max(gap) AS distance,
    coalesce(distance > 1.63 * sqrt(1 / matches + 1 / nullif(baseline_matches, 0)), false) AS drifted
FROM gaps GROUP BY 1, 2
"""
