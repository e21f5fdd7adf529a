"""DuckDB reference queries for file drops, used to independently verify the Spark jobs."""

from __future__ import annotations

from longstop.features.sql import player_totals_sql
from longstop.functions.sql import is_not_blank
from longstop.ingest.sql import DELIVERY_COLUMNS, build_parse_ctes

WITH_CURRENT_DROPS = f"""
WITH current_drops AS (
    SELECT *, file_name[:-5] AS match_id FROM match_file_drops WHERE suffix(file_name, '.csv')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY issued_at DESC, drop_id DESC) = 1),
{build_parse_ctes("current_drops")},
merged AS (
    FROM stored_deliveries ANTI JOIN current_drops USING (match_id) UNION ALL SELECT {DELIVERY_COLUMNS} FROM ingested)
"""

MERGE_FILE_DROPS = WITH_CURRENT_DROPS + "FROM merged"

REFRESH_PLAYER_FEATURES = f"""{WITH_CURRENT_DROPS}
SELECT player, coalesce(n.runs_scored, 0) AS runs_scored, coalesce(n.balls_faced, 0) AS balls_faced,
    coalesce(n.wickets_taken, 0) AS wickets_taken, coalesce(n.balls_bowled, 0) AS balls_bowled,
    CASE WHEN o.player IS NULL THEN 'inserted' WHEN n.player IS NULL THEN 'deleted'
        WHEN o <> n THEN 'updated' ELSE 'unchanged' END AS change
FROM ({player_totals_sql("stored_deliveries")}) o FULL JOIN ({player_totals_sql("merged")}) n USING (player)
WHERE {is_not_blank("player")}
"""

FILE_DROP_CHANGES = f"""{WITH_CURRENT_DROPS},
fresh AS (SELECT {DELIVERY_COLUMNS} FROM ingested),
added AS (SELECT match_id, count(*) AS n FROM (FROM fresh EXCEPT ALL FROM stored_deliveries) GROUP BY 1),
removed AS (SELECT match_id, count(*) AS n FROM (FROM stored_deliveries EXCEPT ALL FROM fresh) GROUP BY 1),
old_runs AS (SELECT match_id, sum(runs) AS n FROM stored_deliveries GROUP BY 1),
new_runs AS (SELECT match_id, sum(runs) AS n FROM fresh GROUP BY 1)
SELECT match_id, drop_id,
    CASE WHEN added.n IS NULL AND removed.n IS NULL THEN 'none' WHEN old_runs.n IS NULL THEN 'insert'
        WHEN new_runs.n IS NULL THEN 'delete' ELSE 'replace' END AS action,
    coalesce(added.n, 0) AS rows_added, coalesce(removed.n, 0) AS rows_removed,
    (coalesce(new_runs.n, 0) - coalesce(old_runs.n, 0))::BIGINT AS runs_change
FROM current_drops LEFT JOIN added USING (match_id) LEFT JOIN removed USING (match_id)
    LEFT JOIN old_runs USING (match_id) LEFT JOIN new_runs USING (match_id)
"""

MATCH_VERSION_HISTORY = f"""
WITH {build_parse_ctes("(SELECT drop_id || '.csv' AS file_name, content FROM match_file_drops)")},
sendings AS (
    SELECT *, row_number() OVER by_issue AS nth, count(*) OVER (PARTITION BY file_name) AS sent,
        nth = 1 OR content IS DISTINCT FROM lag(content) OVER by_issue AS is_new
    FROM match_file_drops WHERE suffix(file_name, '.csv')
    WINDOW by_issue AS (PARTITION BY file_name ORDER BY issued_at, drop_id)),
scores AS (
    SELECT match_id::BIGINT AS drop_id, count(*) AS n, sum(runs_off_bat + extras)::BIGINT AS runs
    FROM balls WHERE innings > 0 GROUP BY 1)
SELECT file_name[:-5] AS match_id, (row_number() OVER by_issue)::INT AS version, drop_id, issued_at AS valid_from,
    lead(issued_at) OVER by_issue AS valid_to, coalesce(lead(nth) OVER by_issue, sent + 1) - nth AS sendings,
    content IS NULL AS withdrawn, if(withdrawn, NULL, coalesce(n, 0)) AS balls,
    if(withdrawn, NULL, coalesce(runs, 0)) AS total_runs
FROM sendings LEFT JOIN scores USING (drop_id) WHERE is_new WINDOW by_issue AS (PARTITION BY file_name ORDER BY nth)
"""
