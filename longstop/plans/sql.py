"""DuckDB reference queries for independently verifying the batch job results."""

from __future__ import annotations

from longstop.features.sql import BUILD_INNINGS_FEATURES, match_features_sql
from longstop.ingest.sql import DELIVERY_COLUMNS, WITH_PARSED
from longstop.quality.sql import (
    VALIDATE_INNINGS_FEATURES,
    VALIDATE_MATCH_FEATURES,
    VALIDATE_PLAYER_FEATURES,
    WITH_FEATURES,
)

INGEST_DELIVERIES = f"{WITH_PARSED} SELECT {DELIVERY_COLUMNS} FROM ingested"

INGEST_MATCHES = WITH_PARSED + "FROM ingested_matches"

INGEST_CORRECTED = f"""{WITH_PARSED}
SELECT {DELIVERY_COLUMNS}
FROM (SELECT * REPLACE ((wicket_type <> '')::BIGINT AS wicket, has_rain_method AS is_dls) FROM ingested)
"""

EXPORT_ORDERED_DELIVERIES = f"""{WITH_PARSED}
SELECT row_number() OVER (ORDER BY match_id || '.csv', line_no) AS position, match_id, line_no,
    {DELIVERY_COLUMNS.removeprefix("match_id,")}
FROM ingested
"""

RAW_FILES_TO_VALIDATED_FEATURES = f"""{WITH_PARSED}
SELECT *, EXISTS (FROM ingested WHERE innings > 0 AND batsman || bowler <> '') AS all_valid
FROM ({match_features_sql("ingested_matches", "ingested")})
"""

BUILD_ALL_FEATURES = WITH_FEATURES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, coalesce(sum({runs}), 0)::BIGINT AS runs,
        coalesce(sum({wickets}), 0)::BIGINT AS wickets, coalesce(sum({balls}), 0)::BIGINT AS balls
    FROM {table}"""
    for table, runs, wickets, balls in [
        ("match_features", "total_runs", "total_wickets", "balls"),
        ("innings_features", "runs", "wickets", "balls"),
        ("player_features", "runs_scored", "wickets_taken", "balls_faced"),
    ]
)

VALIDATE_FEATURE_TABLES = f"""
({VALIDATE_MATCH_FEATURES}) UNION ALL ({VALIDATE_INNINGS_FEATURES}) UNION ALL ({VALIDATE_PLAYER_FEATURES})
"""

BACKFILL_INNINGS_BY_YEAR = f"""
SELECT coalesce(year(m.date), 0)::INT AS match_year, i.*
FROM ({BUILD_INNINGS_FEATURES}) i LEFT JOIN stored_matches m USING (match_id)
"""
