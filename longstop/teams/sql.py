"""DuckDB reference SQL for the team and squad reports, used to validate the Spark jobs independently."""

from __future__ import annotations

from longstop.feed.sql import WITH_FEED
from longstop.functions.sql import is_not_blank, run_rate_sql, strip_whitespace

_SIDES_CTE = """
fixtures AS (SELECT *, coalesce(winner IN (team1, team2), false) AS decided FROM match_sheets WHERE team1 <> team2),
sides AS (SELECT *, unnest([team1, team2]) AS team, unnest([team2, team1]) AS opponent FROM fixtures)
"""
_BATTING_CTE = """
batting AS (SELECT match_id, batting_team, sum(runs) AS runs, count(*) AS n FROM play WHERE innings <= 2 GROUP BY 1, 2)
"""


def _canonical_team_sql(team_col: str) -> str:
    return f"coalesce((SELECT canonical_team FROM team_name_map WHERE raw_team = {team_col}), {team_col})"


LEAGUE_STANDINGS = f"""{WITH_FEED}, {_SIDES_CTE}, {_BATTING_CTE}
SELECT competition, season, team, count(*) AS played, count(*) FILTER (winner = team) AS won,
    count(*) FILTER (winner = opponent) AS lost, count(*) FILTER (NOT decided AND outcome = 'tie') AS tied,
    count(*) FILTER (NOT decided AND outcome = 'no result') AS no_result, 2 * won + tied + no_result AS points,
    {run_rate_sql("sum(own.runs)", "sum(own.n)")} - {run_rate_sql("sum(other.runs)", "sum(other.n)")} AS net_run_rate,
    (row_number() OVER (PARTITION BY competition, season ORDER BY points DESC, net_run_rate DESC, team))::INT AS place
FROM (SELECT *, if(decided OR outcome = 'tie', match_id, NULL) AS rated FROM sides)
    LEFT JOIN batting own ON own.match_id = rated AND own.batting_team = team
    LEFT JOIN batting other ON other.match_id = rated AND other.batting_team = opponent
WHERE competition IS NOT NULL AND season IS NOT NULL AND (decided OR outcome IN ('tie', 'no result')) GROUP BY 1, 2, 3
"""

TEAM_HEAD_TO_HEAD = f"""
WITH mapped AS (
    SELECT match_id, match_date, {_canonical_team_sql("s.team1")} AS home, {_canonical_team_sql("s.team2")} AS away,
        {_canonical_team_sql("s.winner")} AS victor
    FROM match_sheets s),
pairs AS (SELECT *, least(home, away) AS team_a, greatest(home, away) AS team_b FROM mapped WHERE home <> away)
SELECT team_a, team_b, count(*) AS fixtures, count(*) FILTER (victor = team_a) AS wins_a,
    count(*) FILTER (victor = team_b) AS wins_b, fixtures - wins_a - wins_b AS undecided,
    last(victor ORDER BY match_date,
        match_id) FILTER (victor IN (home, away) AND match_date IS NOT NULL) AS last_winner,
    max(match_date) FILTER (victor IN (home, away)) AS last_win_date
FROM pairs GROUP BY 1, 2
"""

TOSS_ADVANTAGE = f"""
WITH {_SIDES_CTE},
shares AS (
    SELECT venue, toss_decision, count(*) AS n, count(*) FILTER (winner = toss_winner) AS wins, wins / n AS p,
        1.96::DOUBLE AS z, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS spread
    FROM fixtures
    WHERE decided AND {is_not_blank("venue")} AND toss_winner IN (team1, team2) AND toss_decision IN ('bat', 'field')
    GROUP BY 1, 2)
SELECT venue, toss_decision, n AS match_count, wins AS toss_winner_wins, p AS win_share,
    if(wins = 0, 0, (p + z * z / (2 * n) - spread) / (1 + z * z / n)) AS share_low,
    if(wins = n, 1, (p + z * z / (2 * n) + spread) / (1 + z * z / n)) AS share_high
FROM shares
"""

TEAM_WIN_STREAKS = f"""
WITH {_SIDES_CTE},
games AS (
    SELECT team, match_date, winner = team AS won,
        row_number() OVER (PARTITION BY team ORDER BY match_date, match_id) AS nth,
        nth - row_number() OVER (PARTITION BY team, winner = team ORDER BY match_date, match_id) AS island
    FROM sides WHERE decided AND match_date IS NOT NULL),
streaks AS (SELECT team, won, count(*) AS n, min(match_date) AS began, min(nth) AS nth
    FROM games GROUP BY team, won, island)
SELECT team, sum(n)::BIGINT AS decided, coalesce(max(n) FILTER (won), 0) AS longest_wins,
    first(began ORDER BY n DESC, nth) FILTER (won) AS longest_wins_from,
    coalesce(max(n) FILTER (NOT won), 0) AS longest_losses, arg_max(if(won, n, -n), nth) AS current_streak
FROM streaks GROUP BY team
"""

PREMATCH_TEAM_FEATURES = f"""{WITH_FEED}, {_SIDES_CTE}, {_BATTING_CTE},
past AS (
    SELECT s.*, runs, n FROM sides s LEFT JOIN batting b ON b.match_id = s.match_id AND batting_team = team
    WHERE decided),
histories AS (
    SELECT s.match_id, s.team, count(h.team) AS played, count(*) FILTER (h.winner = s.team) AS won,
        {run_rate_sql("sum(runs)", "sum(n)")} AS rate, count(*) FILTER (h.opponent = s.opponent) AS met,
        count(*) FILTER (h.opponent = s.opponent AND h.winner = s.team) AS beat
    FROM sides s LEFT JOIN past h ON h.team = s.team AND s.match_date - h.match_date BETWEEN 1 AND 730 GROUP BY 1, 2)
SELECT f.match_id, match_date, a.played AS team1_played, a.won AS team1_wins,
    a.rate AS team1_run_rate, b.played AS team2_played, b.won AS team2_won, b.rate AS team2_run_rate,
    a.met AS meetings, a.beat AS meetings_won, if(decided, winner = team1, NULL) AS team1_won
FROM fixtures f JOIN histories a ON a.match_id = f.match_id AND a.team = team1
    JOIN histories b ON b.match_id = f.match_id AND b.team = team2
WHERE match_date IS NOT NULL
"""

TEAM_ROLLING_FORM = f"""{WITH_FEED}
SELECT match_id, ball_seq, batting_team, row_number() OVER so_far AS team_ball_no,
    (sum(runs) OVER so_far - runs)::BIGINT AS runs_before, coalesce(sum(runs) OVER recent, 0)::BIGINT AS recent_runs,
    coalesce(sum(is_out::INT) OVER recent, 0)::BIGINT AS recent_wickets,
    coalesce(6 * avg(runs) OVER recent, 0) AS recent_run_rate
FROM play WHERE {is_not_blank("batting_team")} AND bowled_at IS NOT NULL
WINDOW so_far AS (PARTITION BY batting_team ORDER BY bowled_at, match_id, ball_seq),
    recent AS (PARTITION BY batting_team ORDER BY bowled_at, match_id, ball_seq
        ROWS BETWEEN 600 PRECEDING AND 1 PRECEDING)
"""

LINEUP_EXPERIENCE = """
WITH played AS (
    SELECT DISTINCT match_id, team, person_id, match_date FROM squad_records JOIN match_sheets USING (match_id)
    WHERE team IS NOT NULL AND person_id IS NOT NULL AND match_date IS NOT NULL),
capped AS (
    SELECT p.*, count(DISTINCT e.match_id) AS caps
    FROM played p LEFT JOIN played e ON e.person_id = p.person_id AND e.match_date < p.match_date GROUP BY ALL),
lineups AS (
    SELECT match_id, team, match_date, list(person_id) AS people, sum(caps)::BIGINT AS total_caps,
        count(*) FILTER (caps = 0) AS debutants
    FROM capped GROUP BY 1, 2, 3),
compared AS (SELECT *, lag(people) OVER (PARTITION BY team ORDER BY match_date, match_id) AS earlier FROM lineups)
SELECT match_id, team, len(people) AS players, total_caps, debutants,
    if(earlier IS NULL, NULL, len(list_intersect(people, earlier))) AS retained
FROM compared
"""

PLAYER_TEAM_SPELLS = f"""
WITH played AS (
    SELECT DISTINCT person_id, match_id, match_date, {_canonical_team_sql("s.team")} AS club
    FROM squad_records s JOIN match_sheets USING (match_id)
    WHERE s.team IS NOT NULL AND person_id IS NOT NULL AND match_date IS NOT NULL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY match_date, match_id, club) AS nth,
        nth - row_number() OVER (PARTITION BY person_id, club ORDER BY match_date, match_id) AS island
    FROM played)
SELECT person_id, (row_number() OVER career)::INT AS spell_no, club AS team, min(match_date) AS first_date,
    max(match_date) AS last_date, count(*) AS appearances, lead(club) OVER career AS next_team
FROM islands GROUP BY person_id, club, island WINDOW career AS (PARTITION BY person_id ORDER BY min(nth))
"""

RESOLVE_PLAYER_IDENTITIES = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT team, lower({strip_whitespace("player")}) AS spelling, person_id
    FROM squad_records WHERE {is_not_blank("player")}),
links AS (SELECT DISTINCT a.person_id AS one, b.person_id AS other
    FROM listings a JOIN listings b USING (team, spelling)),
reach AS (
    SELECT DISTINCT person_id, person_id AS reached FROM squad_records WHERE person_id IS NOT NULL
    UNION SELECT person_id, other FROM reach JOIN links ON one = reached WHERE other IS NOT NULL),
people AS (SELECT person_id, min(reached) AS identity_id, count(*) AS id_count FROM reach GROUP BY 1)
FROM people JOIN (
    SELECT identity_id, count(DISTINCT match_id) AS match_count FROM people JOIN squad_records
        USING (person_id) GROUP BY 1
) USING (identity_id)
"""

RESOLVE_TEAM_RENAMES = """
WITH RECURSIVE teams AS (
    SELECT unnest([raw_team, canonical_team]) AS team FROM team_name_map
    UNION SELECT unnest([team1, team2]) FROM match_sheets),
steps AS (
    SELECT team, coalesce(canonical_team, team) AS target FROM teams LEFT JOIN team_name_map ON raw_team = team
    WHERE team IS NOT NULL),
reach AS (FROM steps UNION SELECT r.team, s.target FROM reach r JOIN steps s ON s.team = r.target),
finals AS (
    SELECT team, min(target) AS final_team, count(*) > 1 AS in_loop FROM reach
    WHERE target IN (SELECT team FROM reach WHERE team = target) GROUP BY team),
tallies AS (
    SELECT final_team, count(DISTINCT match_id) AS n
    FROM (SELECT match_id, unnest([team1, team2]) AS team FROM match_sheets) JOIN finals USING (team) GROUP BY 1)
SELECT finals.*, coalesce(n, 0) AS sheets FROM finals LEFT JOIN tallies USING (final_team)
"""


def _final_team_sql(team_col: str) -> str:
    return f"coalesce((SELECT final_team FROM renames WHERE team = {team_col}), {team_col})"


def _identity_id_sql(player_col: str) -> str:
    return f"(SELECT id FROM known k WHERE k.match_id = b.match_id AND spelling = lower({strip_whitespace(player_col)}))"


PUBLISH_BALL_FACTS = f"""{WITH_FEED},
renames AS MATERIALIZED ({RESOLVE_TEAM_RENAMES}),
known AS MATERIALIZED (
    SELECT match_id, lower({strip_whitespace("player")}) AS spelling, min(identity_id) AS id
    FROM squad_records JOIN ({RESOLVE_PLAYER_IDENTITIES}) USING (person_id)
    WHERE {is_not_blank("player")} GROUP BY 1, 2 HAVING count(DISTINCT identity_id) = 1),
named AS (
    SELECT *, {_final_team_sql("batting_team")} AS batting, {_final_team_sql("team1")} AS home, {_final_team_sql("team2")} AS away
    FROM feed LEFT JOIN match_sheets USING (match_id))
SELECT match_id, ball_seq, match_date, innings, batting AS batting_team,
    CASE WHEN home = away THEN NULL WHEN batting = home THEN away WHEN batting = away THEN home END AS bowling_team,
    {_identity_id_sql("striker")} AS striker_id, {_identity_id_sql("non_striker")} AS non_striker_id,
    {_identity_id_sql("bowler")} AS bowler_id, {_identity_id_sql("player_dismissed")} AS dismissed_id, runs, wicket_type
FROM named b
"""
