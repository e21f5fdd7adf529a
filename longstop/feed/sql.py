"""DuckDB SQL reference implementations of the ball feed reports, used to validate the Spark jobs independently."""

from __future__ import annotations

from longstop.functions.sql import (
    is_not_blank,
    mentions_rain,
    run_rate_sql,
    strip_whitespace,
)

WITH_FEED = f"""
WITH feed AS (
    SELECT *, coalesce(runs_off_bat, 0)::BIGINT AS hit, hit + coalesce(extras, 0) AS runs,
        coalesce(wides, 0) = 0 AS faced, faced AND coalesce(noballs, 0) = 0 AS legal,
        {is_not_blank("wicket_type")} AS is_out, lower({strip_whitespace("coalesce(wicket_type, '')")}) AS how,
        how IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket') AS strike
    FROM (SELECT DISTINCT * FROM ball_records)),
play AS (FROM feed WHERE innings > 0),
scores AS (
    SELECT match_id, innings, arg_min(batting_team, ball_seq) AS team, sum(runs)::BIGINT AS runs
    FROM play GROUP BY 1, 2)
"""

NORMALIZE_BALL_RECORDS = f"""{WITH_FEED}
SELECT match_id::TEXT AS match_id, coalesce(ball_seq, 0) AS ball_seq, coalesce(innings, 0)::BIGINT AS innings,
    coalesce("over", 0)::BIGINT AS "over", coalesce(ball, 0)::BIGINT AS ball,
    coalesce({strip_whitespace("striker")}, '') AS batsman, coalesce({strip_whitespace("bowler")}, '') AS bowler,
    coalesce(runs, 0) AS runs, coalesce(is_out, false)::BIGINT AS wicket, nullif({strip_whitespace("venue")}, '') AS venue,
    match_date AS date, coalesce({mentions_rain("method")}, false) AS is_dls,
    coalesce(max(innings) OVER (PARTITION BY match_id) > 2, false) AS is_super_over,
        feed.ball_seq IS NULL AS is_abandoned
FROM feed FULL JOIN match_sheets USING (match_id) WHERE feed.ball_seq IS NOT NULL OR outcome = 'no result'
"""

QUARANTINE_BALL_RECORDS = f"""{WITH_FEED}
FROM (
    SELECT match_id, ball_seq, list_filter([
        if(s.match_id IS NOT NULL, NULL, 'unknown_match'),
        if(innings >= 1 AND ball >= 1 AND "over" BETWEEN 0 AND 19, NULL, 'bad_position'),
        if({is_not_blank("batting_team")} AND {is_not_blank("striker")} AND {is_not_blank("non_striker")} AND {is_not_blank("bowler")},
            NULL, 'missing_name'),
        if(runs_off_bat BETWEEN 0 AND 7 AND extras >= 0, NULL, 'bad_runs'),
        if(extras <> list_sum([0, wides, noballs, byes, legbyes, penalty]), 'extras_mismatch', NULL),
        if(NOT is_out OR player_dismissed IN (striker, non_striker), NULL, 'bad_dismissal')
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM feed LEFT JOIN match_sheets s USING (match_id))
WHERE len(reasons) > 0
"""

FEED_GAPS = f"""{WITH_FEED}
SELECT match_id, lag(ball_seq, 1, 0) OVER (PARTITION BY match_id ORDER BY ball_seq) + 1 AS first_missing,
    ball_seq - 1 AS last_missing, ball_seq - first_missing AS missing_count
FROM feed WHERE ball_seq >= 1 QUALIFY missing_count > 0
"""

RECONCILE_RESULTS = f"""{WITH_FEED}
SELECT match_id, a.runs AS first_runs, b.runs AS second_runs,
    CASE WHEN a.runs > b.runs THEN a.team WHEN b.runs > a.runs THEN b.team END AS derived_winner,
    CASE WHEN a.runs + b.runs IS NULL OR {is_not_blank("method")} OR outcome = 'no result' THEN 'not_checked'
        WHEN a.runs = b.runs AND outcome = 'tie' OR derived_winner = winner THEN 'agrees' ELSE 'differs' END AS verdict
FROM match_sheets LEFT JOIN (FROM scores WHERE innings = 1) a USING (match_id)
    LEFT JOIN (FROM scores WHERE innings = 2) b USING (match_id)
"""

BATTING_SCORECARDS = f"""{WITH_FEED},
seen AS (
    SELECT match_id, innings, player, min([ball_seq, role]) AS first_seen
    FROM (SELECT *, unnest([striker, non_striker]) AS player, unnest([0, 1]) AS role FROM play)
    WHERE {is_not_blank("player")} GROUP BY 1, 2, 3),
struck AS (
    SELECT match_id, innings, striker AS player, sum(hit)::BIGINT AS scored, count(*) FILTER (faced) AS n,
        count(*) FILTER (hit = 4) AS n4, count(*) FILTER (hit = 6) AS n6
    FROM play GROUP BY 1, 2, 3),
ended AS (
    SELECT match_id, innings, player_dismissed AS player, arg_max(wicket_type, ball_seq) AS kind
    FROM play WHERE is_out GROUP BY 1, 2, 3)
SELECT match_id, innings, player,
    (row_number() OVER (PARTITION BY match_id, innings ORDER BY first_seen))::INT AS position,
    coalesce(scored, 0) AS runs, coalesce(n, 0) AS balls, coalesce(n4, 0) AS fours, coalesce(n6, 0) AS sixes,
    100 * scored / nullif(n, 0) AS strike_rate, coalesce(kind, 'not out') AS how_out
FROM seen LEFT JOIN struck USING (match_id, innings, player) LEFT JOIN ended USING (match_id, innings, player)
"""

CAREER_BATTING_RECORDS = f"""
WITH cards AS (
    SELECT *, count(*) OVER (PARTITION BY person_id, player) AS uses FROM ({BATTING_SCORECARDS})
    JOIN (SELECT match_id, player, min(person_id) AS person_id FROM squad_records GROUP BY 1, 2)
        USING (match_id, player)
    WHERE innings <= 2 AND person_id IS NOT NULL)
SELECT person_id, first(player ORDER BY uses DESC, player) AS player, count(*) AS innings_batted,
    sum(runs)::BIGINT AS runs, sum(balls)::BIGINT AS balls,
    count(*) FILTER (how_out NOT IN ('not out', 'retired hurt')) AS outs, max(runs) AS highest,
    count(*) FILTER (runs BETWEEN 50 AND 99) AS fifties, count(*) FILTER (runs >= 100) AS hundreds,
    sum(runs) / nullif(outs, 0) AS average, 100 * sum(runs) / nullif(sum(balls), 0) AS strike_rate
FROM cards GROUP BY person_id
"""

BOWLING_FIGURES = f"""{WITH_FEED},
charged AS (
    SELECT *, hit + coalesce(wides, 0) + coalesce(noballs, 0) AS conceded,
        sum(conceded) OVER spell = 0 AND sum(legal::INT) OVER spell >= 6 AS in_maiden
    FROM play WHERE {is_not_blank("bowler")} WINDOW spell AS (PARTITION BY match_id, innings, bowler, "over"))
SELECT match_id, innings, bowler, count(*) FILTER (legal) AS legal_balls,
    count(DISTINCT "over") FILTER (in_maiden) AS maidens, sum(conceded)::BIGINT AS runs_conceded,
    count(*) FILTER (strike) AS wickets, count(*) FILTER (legal AND conceded = 0) AS dots,
    6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM charged GROUP BY 1, 2, 3
"""

PARTNERSHIPS = f"""{WITH_FEED},
traced AS (
    SELECT *, (1 + sum(is_out::INT) OVER so_far - is_out::INT)::INT AS stand, (sum(runs) OVER so_far)::BIGINT AS score
    FROM play WINDOW so_far AS (PARTITION BY match_id, innings ORDER BY ball_seq))
SELECT match_id, innings, stand, first(striker ORDER BY ball_seq) AS batter_a,
    first(non_striker ORDER BY ball_seq) AS batter_b, sum(runs)::BIGINT AS runs, count(*) AS balls,
    last(score ORDER BY ball_seq) AS team_score, last(is_out ORDER BY ball_seq) AS broken,
    if(broken, last(player_dismissed ORDER BY ball_seq), NULL) AS player_out
FROM traced GROUP BY 1, 2, 3
"""

WICKET_STREAKS = f"""{WITH_FEED},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, innings, bowler ORDER BY ball_seq)
        - row_number() OVER (PARTITION BY match_id, innings, bowler, strike ORDER BY ball_seq) AS island
    FROM play WHERE {is_not_blank("bowler")})
SELECT match_id, innings, bowler, min(ball_seq) AS first_seq, max(ball_seq) AS last_seq, count(*)::INT AS wickets,
    count(*) >= 3 AS is_hat_trick, list(coalesce(player_dismissed, '') ORDER BY ball_seq) AS victims
FROM islands WHERE strike GROUP BY match_id, innings, bowler, island HAVING count(*) >= 2
"""

SUPER_OVER_RESULTS = f"""{WITH_FEED},
extra AS (SELECT *, (innings - 1) // 2 AS round_no FROM scores WHERE innings > 2)
SELECT match_id, round_no, a.team AS first_team, a.runs AS first_runs, b.team AS second_team, b.runs AS second_runs,
    CASE WHEN a.runs > b.runs THEN a.team WHEN b.runs > a.runs THEN b.team END AS winner,
    round_no = max(round_no) OVER (PARTITION BY match_id) AS is_last
FROM (FROM extra WHERE innings % 2 = 1) a FULL JOIN (FROM extra WHERE innings % 2 = 0) b USING (match_id, round_no)
"""

PITCH_TYPE_SCORING = f"""{WITH_FEED},
placed AS (
    SELECT play.*, coalesce(p.pitch_type, 'unknown') AS pitch_type
    FROM play LEFT JOIN match_sheets s USING (match_id)
        LEFT JOIN pitch_types p ON p.pitch_type = lower({strip_whitespace("s.pitch_type")})
    WHERE innings <= 2)
SELECT pitch_type, description, count(DISTINCT match_id) AS match_count, count(match_id) AS balls,
    coalesce(sum(runs), 0)::BIGINT AS runs, {run_rate_sql("sum(runs)", "count(match_id)")} AS run_rate,
    count(*) FILTER (is_out) AS wickets, count(*) FILTER (how IN ('bowled', 'lbw')) AS bowled_or_lbw,
    count(*) FILTER (how = 'stumped') AS stumpings
FROM placed FULL JOIN pitch_types USING (pitch_type) GROUP BY 1, 2
"""

CHASE_STATES = f"""{WITH_FEED}
SELECT match_id, ball_seq, a.runs + 1 AS target,
    (target - sum(p.runs) OVER so_far + p.runs)::BIGINT AS runs_needed,
    (120 - sum(legal::INT) OVER so_far + legal::INT)::INT AS balls_left,
    (10 - sum(is_out::INT) OVER so_far + is_out::INT)::INT AS wickets_left,
    (sum(p.runs) OVER (PARTITION BY match_id ORDER BY ball_seq ROWS 12 PRECEDING) - p.runs)::BIGINT AS recent_runs,
    if(balls_left > 0, 6 * runs_needed / balls_left, NULL) AS required_rate,
    if(winner IN (team1, team2), winner = b.team, NULL) AS chaser_won
FROM play p JOIN match_sheets USING (match_id) JOIN (FROM scores WHERE innings = 1) a USING (match_id)
    JOIN (FROM scores WHERE innings = 2) b USING (match_id)
WHERE p.innings = 2 AND NOT {is_not_blank("method")} WINDOW so_far AS (PARTITION BY match_id ORDER BY ball_seq)
"""

EXPORT_FEED_AS_MATCH_FILES = f"""{WITH_FEED},
exported AS (SELECT match_id FROM feed UNION SELECT match_id FROM match_sheets),
facts AS (
    SELECT match_id, unnest(range(11)) AS place,
        unnest(['team', 'team', 'season', 'date', 'event', 'venue', 'toss_winner', 'toss_decision', 'winner', 'outcome',
            'method']) AS info_key,
        unnest([team1, team2, season, strftime(match_date, '%Y/%m/%d'), competition, venue, toss_winner, toss_decision,
            winner, outcome, method]) AS info_value
    FROM match_sheets),
records(match_id, part, place, fields) AS (
    SELECT match_id, 1, 0, ['version', '1.7.0'] FROM exported
    UNION SELECT match_id, 2, place, ['info', info_key, info_value] FROM facts WHERE {is_not_blank("info_value")}
    UNION SELECT match_id, 3, 0, ['info', 'player', team, player] FROM squad_records
        WHERE {is_not_blank("team")} AND {is_not_blank("player")}
    UNION SELECT match_id, 4, 0, ['info', 'registry', 'people', player, person_id] FROM squad_records
        WHERE {is_not_blank("player")} AND {is_not_blank("person_id")}
    UNION SELECT match_id, 5, ball_seq,
        ['ball', innings::TEXT, concat("over", '.', ball), batting_team, striker, non_striker, bowler]
        || [runs_off_bat, extras, wides, noballs, byes, legbyes, penalty]::TEXT[] || [wicket_type, player_dismissed]
        FROM feed)
SELECT match_id::TEXT AS match_id,
    (row_number() OVER (PARTITION BY match_id ORDER BY part, place, records.fields))::INT AS line_no,
    [translate(coalesce(field, ''), chr(13) || chr(10), '  ') FOR field IN records.fields] AS fields
FROM records SEMI JOIN exported USING (match_id)
"""
