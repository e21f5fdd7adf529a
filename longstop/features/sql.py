"""DuckDB reference queries for the feature tables and aggregates, used to independently validate the Spark jobs."""

from __future__ import annotations

from longstop.functions.sql import is_not_blank, run_rate_sql

_SCORING_AGGREGATES = (
    "sum(runs)::BIGINT AS runs, sum(wicket)::BIGINT AS wickets, count(*) AS balls"
)
_IN_PLAY_DELIVERIES = "(FROM stored_deliveries WHERE innings > 0)"


def match_features_sql(matches_table: str, deliveries_table: str) -> str:
    """Build the match features query for the given matches and deliveries tables."""
    return f"""
SELECT m.*, coalesce(t.runs, 0) AS total_runs, coalesce(t.wickets, 0) AS total_wickets, coalesce(t.balls, 0) AS balls,
    coalesce(t.balls, 0) / 6 AS overs, {run_rate_sql("t.runs", "t.balls")} AS run_rate
FROM {matches_table} m
LEFT JOIN (SELECT match_id, {_SCORING_AGGREGATES} FROM {deliveries_table} WHERE innings > 0 GROUP BY ALL) t USING (match_id)
"""


def player_totals_sql(deliveries_table: str) -> str:
    """Build the player totals query for the given table, including blank player names."""
    return f"""
SELECT player, sum(runs * bats)::BIGINT AS runs_scored, sum(bats)::BIGINT AS balls_faced,
    sum(wicket * (1 - bats))::BIGINT AS wickets_taken, sum(1 - bats)::BIGINT AS balls_bowled
FROM (SELECT unnest([batsman, bowler]) AS player, unnest([1, 0]) AS bats, * FROM {deliveries_table} WHERE innings > 0)
GROUP BY player
"""


FILTER_IN_PLAY = f"FROM {_IN_PLAY_DELIVERIES}"
MATCH_TOTALS = (
    f"SELECT match_id, {_SCORING_AGGREGATES} FROM {_IN_PLAY_DELIVERIES} GROUP BY ALL"
)
INNINGS_TOTALS = f"SELECT match_id, innings, {_SCORING_AGGREGATES} FROM {_IN_PLAY_DELIVERIES} GROUP BY ALL"
BATTING_TOTALS = f"""
SELECT batsman AS player, sum(runs)::BIGINT AS runs_scored, count(*) AS balls_faced FROM {_IN_PLAY_DELIVERIES} GROUP BY 1
"""
BOWLING_TOTALS = f"""
SELECT bowler AS player, sum(wicket)::BIGINT AS wickets_taken, count(*) AS balls_bowled FROM {_IN_PLAY_DELIVERIES} GROUP BY 1
"""
OVERS_RUN_RATE = (
    f"SELECT *, balls / 6 AS overs, runs / overs AS run_rate FROM ({MATCH_TOTALS})"
)
JOIN_BATTING_BOWLING = player_totals_sql("stored_deliveries")

BUILD_MATCH_FEATURES = JOIN_MATCHES_TOTALS = match_features_sql(
    "stored_matches", "stored_deliveries"
)
BUILD_INNINGS_FEATURES = (
    f"SELECT *, balls / 6 AS overs, runs / overs AS run_rate FROM ({INNINGS_TOTALS})"
)
BUILD_PLAYER_FEATURES = FILTER_BLANK_PLAYERS = (
    f"{JOIN_BATTING_BOWLING} HAVING {is_not_blank('player')}"
)
SORT_PLAYERS = BUILD_PLAYER_FEATURES + " ORDER BY player"
SCAN_PARQUET = SINK_PARQUET = "FROM stored_deliveries"

_PHASE_PREDICATES = {
    "powerplay": '"over" <= 5',
    "middle": '"over" BETWEEN 6 AND 14',
    "death": '"over" >= 15',
}
_PHASE_COLUMNS = ", ".join(
    f"""coalesce(sum(runs) FILTER ({predicate}), 0)::BIGINT AS {phase}_runs,
    coalesce(sum(wicket) FILTER ({predicate}), 0)::BIGINT AS {phase}_wickets,
    {run_rate_sql(f"{phase}_runs", f"count(*) FILTER ({predicate})")} AS {phase}_run_rate"""
    for phase, predicate in _PHASE_PREDICATES.items()
)
INNINGS_PHASE_FEATURES = f"""
SELECT match_id, innings, {_PHASE_COLUMNS} FROM stored_deliveries WHERE innings IN (1, 2) GROUP BY 1, 2
"""

OVER_PROGRESSION = f"""
SELECT *, (sum(runs) OVER so_far)::BIGINT AS runs_so_far, (sum(wickets) OVER so_far)::BIGINT AS wickets_so_far,
    {run_rate_sql("sum(runs) OVER so_far", "sum(balls) OVER so_far")} AS run_rate_so_far,
    (sum(runs) OVER (PARTITION BY match_id, innings ORDER BY "over" RANGE 4 PRECEDING))::BIGINT AS runs_last_five
FROM (SELECT match_id, innings, "over", {_SCORING_AGGREGATES} FROM {_IN_PLAY_DELIVERIES} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY match_id, innings ORDER BY "over")
"""

SEASON_LEADERBOARDS = f"""
WITH entries AS (
    SELECT year(date)::INT AS match_year, unnest(['runs', 'wickets']) AS board, unnest([batsman, bowler]) AS player,
        unnest([runs, wicket]) AS amount
    FROM {_IN_PLAY_DELIVERIES} WHERE date IS NOT NULL)
SELECT match_year, board, player,
    (rank() OVER (PARTITION BY match_year, board ORDER BY sum(amount) DESC))::INT AS place,
    sum(amount)::BIGINT AS total, count(*) AS balls
FROM entries WHERE {is_not_blank("player")} GROUP BY 1, 2, 3 QUALIFY place <= 10
"""

BATTER_BOWLER_MATCHUPS = f"""
SELECT batsman, bowler, count(DISTINCT match_id) AS match_count, count(*) AS balls, sum(runs)::BIGINT AS runs,
    sum(wicket)::BIGINT AS wickets, count(*) FILTER (runs = 0) AS dots, 100 * sum(runs) / count(*) AS strike_rate,
    max(date) AS last_met
FROM {_IN_PLAY_DELIVERIES} WHERE {is_not_blank("batsman")} AND {is_not_blank("bowler")} GROUP BY 1, 2
"""

PLAYER_RECENT_FORM = f"""
WITH games AS (
    SELECT player, match_id, m.date, sum(runs * bats) AS runs, sum(bats) AS faced, sum(wicket * (1 - bats)) AS wickets,
        sum(1 - bats) AS bowled
    FROM (SELECT unnest([batsman, bowler]) AS player, unnest([1, 0]) AS bats, * FROM {_IN_PLAY_DELIVERIES})
    JOIN stored_matches m USING (match_id) WHERE m.date IS NOT NULL AND {is_not_blank("player")} GROUP BY 1, 2, 3)
SELECT player, match_id, date, (count(*) OVER form)::INT AS form_matches,
    coalesce(sum(runs) OVER form, 0)::BIGINT AS form_runs,
        coalesce(sum(faced) OVER form, 0)::BIGINT AS form_balls_faced,
    coalesce(sum(wickets) OVER form, 0)::BIGINT AS form_wickets,
    coalesce(sum(bowled) OVER form, 0)::BIGINT AS form_balls_bowled, (date - max(date) OVER form)::INT AS rest_days
FROM games WINDOW form AS (PARTITION BY player ORDER BY date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

VENUE_FEATURES = f"""
SELECT venue, count(*) AS match_count, count(*) FILTER (is_dls) AS dls_matches,
    count(*) FILTER (is_abandoned) AS abandoned_matches, min(date) AS first_date, max(date) AS last_date,
    coalesce(sum(t.runs), 0)::BIGINT AS runs, coalesce(sum(t.wickets), 0)::BIGINT AS wickets,
    coalesce(sum(t.balls), 0)::BIGINT AS balls, {run_rate_sql("sum(t.runs)", "sum(t.balls)")} AS run_rate,
    median(first_innings::DOUBLE) AS median_first_innings
FROM stored_matches LEFT JOIN (
    SELECT match_id, {_SCORING_AGGREGATES}, sum(runs) FILTER (innings = 1) AS first_innings FROM {_IN_PLAY_DELIVERIES} GROUP BY 1) t
        USING (match_id)
WHERE {is_not_blank("venue")} GROUP BY venue
"""

VENUE_PAR_BEFORE_MATCH = f"""
WITH scored AS (
    FROM stored_matches LEFT JOIN (
        SELECT match_id, sum(runs)::BIGINT AS first_innings_runs FROM stored_deliveries WHERE innings = 1 GROUP BY 1
    ) USING (match_id))
SELECT m.match_id, m.venue, m.date, m.first_innings_runs, count(h.first_innings_runs) AS prior_matches,
    avg(h.first_innings_runs) AS par_score, max(h.first_innings_runs) AS prior_best
FROM scored m LEFT JOIN (FROM scored WHERE NOT is_dls AND {is_not_blank("venue")}) h
    ON h.venue = m.venue AND m.date - h.date BETWEEN 1 AND 730
GROUP BY 1, 2, 3, 4
"""

SCORING_CUBE = f"""
SELECT grouping(match_year, venue, is_dls)::INT AS level, match_year, venue, is_dls,
    count(DISTINCT match_id) AS match_count, count(DISTINCT batsman) FILTER ({is_not_blank("batsman")}) AS batters,
        {_SCORING_AGGREGATES},
    {run_rate_sql("sum(runs)", "count(*)")} AS run_rate
FROM (SELECT *, year(date)::INT AS match_year FROM {_IN_PLAY_DELIVERIES})
GROUP BY CUBE (match_year, venue, is_dls) HAVING count(*) > 0
"""
