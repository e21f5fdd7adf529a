"""DuckDB reference queries for the final streaming outputs, used to validate the Spark jobs independently."""

from __future__ import annotations

from longstop.drops.sql import WITH_CURRENT_DROPS
from longstop.features.sql import match_features_sql, player_totals_sql
from longstop.feed.sql import WITH_FEED
from longstop.functions.sql import is_not_blank, run_rate_sql
from longstop.ingest.sql import WITH_PARSED

STREAM_INGEST_MATCH_FILES = f"""{WITH_PARSED}
FROM ingested_matches JOIN (
    SELECT match_id, count(*) AS delivery_rows, sum(runs)::BIGINT AS runs, sum(wicket)::BIGINT AS wickets
    FROM ingested GROUP BY 1) USING (match_id)
"""

STREAM_UPSERT_MATCH_FEATURES = f"""{WITH_CURRENT_DROPS}
SELECT f.*, drop_id FROM ({match_features_sql("ingested_matches", "ingested")}) f JOIN current_drops USING (match_id)
"""

STREAM_LIVE_SCOREBOARD = f"""{WITH_FEED}
SELECT match_id, innings, venue, sum(runs)::BIGINT AS runs, count(*) FILTER (is_out) AS wickets, count(*) AS balls,
    {run_rate_sql("sum(runs)", "count(*)")} AS run_rate, max(ball_seq) AS last_seq,
    last(striker ORDER BY ball_seq) AS striker, last(bowler ORDER BY ball_seq) AS bowler
FROM play LEFT JOIN match_sheets USING (match_id) GROUP BY 1, 2, 3
"""

STREAM_PLAYER_FEATURES = f"""{WITH_FEED}
{player_totals_sql("(SELECT innings, striker AS batsman, bowler, runs, is_out::INT AS wicket FROM play)")}
HAVING {is_not_blank("player")}
"""

STREAM_SCORING_WINDOWS = f"""{WITH_FEED}
SELECT batting_team, to_timestamp(600 * (floor(epoch(bowled_at) / 600) - back)) AS window_start, count(*) AS balls,
    sum(runs)::BIGINT AS runs, count(*) FILTER (hit IN (4, 6)) AS boundaries, count(*) FILTER (is_out) AS wickets
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM play WHERE {is_not_blank("batting_team")} AND bowled_at IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_PLAY_SESSIONS = f"""{WITH_FEED},
paced AS (
    SELECT *, epoch_us(bowled_at) - lag(epoch_us(bowled_at)) OVER (PARTITION BY match_id ORDER BY bowled_at) AS pause
    FROM feed WHERE bowled_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY match_id ORDER BY bowled_at) AS session_no
    FROM paced)
SELECT match_id, min(bowled_at) AS session_start, max(bowled_at) AS session_end, count(*) AS balls,
    sum(runs)::BIGINT AS runs, max(pause // 1000000) FILTER (pause > 600000000) AS break_seconds
FROM numbered GROUP BY match_id, session_no
"""

STREAM_BATTING_MILESTONES = f"""{WITH_FEED},
progress AS (
    SELECT *, (sum(hit) OVER so_far)::BIGINT AS score, count(*) FILTER (faced) OVER so_far AS balls_faced
    FROM play WHERE {is_not_blank("striker")} WINDOW so_far AS (PARTITION BY match_id, innings, striker ORDER BY ball_seq))
SELECT match_id, innings, striker, milestone, ball_seq, score, balls_faced
FROM (SELECT *, unnest([50, 100]) AS milestone FROM progress) WHERE score >= milestone
QUALIFY ball_seq = min(ball_seq) OVER (PARTITION BY match_id, innings, striker, milestone)
"""

STREAM_FEED_LATENESS = """
WITH sent AS (
    SELECT make_timestamp(epoch_us(min(received_at)))::DATE AS received_day, count(*) AS copies,
        min(epoch_us(received_at) - epoch_us(bowled_at)) / 1000000 AS delay
    FROM ball_records GROUP BY match_id, ball_seq)
SELECT received_day, count(*) AS records, sum(copies - 1)::BIGINT AS repeats, count(*) FILTER (delay > 60) AS late,
    count(*) FILTER (delay > 3600) AS very_late, count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay IS NULL) AS untimed, floor(max(delay))::BIGINT AS max_delay_seconds
FROM sent GROUP BY 1
"""
