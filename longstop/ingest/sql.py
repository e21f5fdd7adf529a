"""DuckDB reference queries for independently validating the Spark ingestion jobs.

Each query constant is a complete query that uses the table names of a data directory. Where the
Spark code operates on one array per file, these queries use window functions and joins over lines.
"""

from __future__ import annotations

from longstop.functions.sql import (
    as_date,
    mentions_rain,
    strip_whitespace,
    parse_integer,
)

_UTF8_CONTINUATION = "[89AB]."
# Patterns for hex-encoded UTF-8: complete sequences, then truncated sequences and invalid bytes.
_VALID_UTF8_SEQUENCE = (
    f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}"
    f"|(?:F0[9AB].|F[123]{_UTF8_CONTINUATION}|F48.){_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
)
_INVALID_UTF8_SEQUENCE = f"(?:F0[9AB].|F[123]{_UTF8_CONTINUATION}|F48.)(?:{_UTF8_CONTINUATION})?|E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION}|.."

DELIVERY_COLUMNS = 'match_id, innings, "over", ball, batsman, bowler, runs, wicket, venue, date, is_dls, is_super_over, is_abandoned'


def build_parse_ctes(source_table: str) -> str:
    """Build the CTEs that parse ``source_table``, which must have ``file_name`` and ``content`` columns."""
    numeric_columns = (
        "runs_off_bat",
        "extras",
        "wides",
        "noballs",
        "byes",
        "legbyes",
        "penalty",
    )
    numeric_columns_sql = ", ".join(
        f"{parse_integer(f'f[{i}]')} AS {name}"
        for i, name in enumerate(numeric_columns, 8)
    )
    return f"""
files AS (
    SELECT file_name[:-5] AS match_id, file_name, content, try(decode(content)) AS valid_text
    FROM {source_table} WHERE suffix(file_name, '.csv') AND content IS NOT NULL),
texts AS (
    SELECT match_id, valid_text AS body FROM files WHERE valid_text IS NOT NULL
    UNION ALL
    SELECT match_id, decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(content), '{_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}'),
        lambda c: if(regexp_full_match(c, '{_VALID_UTF8_SEQUENCE}'), c, 'EFBFBD')), '')))
    FROM files WHERE valid_text IS NULL),
lines AS (
    SELECT match_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT match_id, regexp_split_to_array(body, '\\r\\n|\\r|\\n') AS parts FROM texts)),
records AS MATERIALIZED (
    SELECT *, list_transform(fields, lambda x: {strip_whitespace("x")}) AS f, lower(f[1]) AS tag
    FROM (
        SELECT match_id, line_no, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda x: if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)) AS fields
        FROM lines WHERE line <> '')),
infos AS (
    SELECT match_id, line_no, f, lower(f[2]) AS info_key,
        {strip_whitespace("array_to_string(fields[3:], ',')")} AS info_value,
        {mentions_rain("info_key")} OR {mentions_rain("info_value")} AS is_hit
    FROM records WHERE tag = 'info' AND len(f) >= 3),
balls AS (
    SELECT match_id, line_no, {parse_integer("f[2]")} AS innings,
        {parse_integer("regexp_extract(f[3], '^([^.]*)[.]', 1)")} AS "over",
        {parse_integer("regexp_extract(f[3], '[.](.*)', 1)")} AS ball,
        f[4] AS batting_team, f[5] AS batsman, f[6] AS non_striker, f[7] AS bowler, {numeric_columns_sql},
        coalesce(f[15], '') AS wicket_type, coalesce(f[16], '') AS player_dismissed, f,
        coalesce(list_filter(f, lambda x, i: x <> '' AND i > 9 AND i > len(f) - 8)[-1], '') AS last_filled,
        if(wicket_type <> '' AND last_filled IN ('', f[-1]), wicket_type, last_filled) AS dismissal_kind
    FROM records WHERE tag = 'ball' AND len(f) >= 9),
known AS (
    SELECT match_id, line_no,
        last_value(if(info_key = 'venue', nullif(info_value, ''), NULL) IGNORE NULLS) OVER above AS venue,
        last_value(if(info_key = 'date', nullif(info_value, ''), NULL) IGNORE NULLS) OVER above AS date_text,
        last_value(if(info_key = 'method', nullif(info_value, ''), NULL) IGNORE NULLS) OVER above AS method,
        coalesce(bool_or(is_hit) OVER above, false) AS is_dls,
        coalesce(bool_or(is_hit AND info_key = 'method') OVER above, false) AS has_rain_method
    FROM records LEFT JOIN infos USING (match_id, line_no)
    WINDOW above AS (PARTITION BY match_id ORDER BY line_no)),
headers AS (
    SELECT match_id, venue, {as_date("date_text")} AS date, method, coalesce(is_dls, false) AS is_dls,
        coalesce(has_rain_method, false) AS has_rain_method
    FROM files LEFT JOIN (FROM known QUALIFY line_no = max(line_no) OVER (PARTITION BY match_id)) USING (match_id)),
parsed AS (
    SELECT match_id, line_no, innings, "over", ball, batsman, bowler, runs_off_bat, extras, dismissal_kind, venue,
        {as_date("date_text")} AS date, method, is_dls,
        bool_or(innings > 2) OVER (PARTITION BY match_id) AS is_super_over, false AS is_abandoned,
        wicket_type, has_rain_method
    FROM balls JOIN known USING (match_id, line_no)
    UNION ALL
    SELECT match_id, 0, 0, 0, 0, '', '', 0, 0, '', venue, date, method, is_dls, false, true, '', has_rain_method
    FROM headers ANTI JOIN balls USING (match_id)),
ingested AS (SELECT *, runs_off_bat + extras AS runs, (dismissal_kind <> '')::BIGINT AS wicket FROM parsed),
ingested_matches AS (
    SELECT match_id, arg_min(venue, line_no) AS venue, arg_min(date, line_no) AS date, bool_or(is_dls) AS is_dls,
        bool_or(is_super_over) AS is_super_over, bool_or(is_abandoned) AS is_abandoned
    FROM ingested GROUP BY match_id)
"""


WITH_PARSED = "WITH" + build_parse_ctes("match_files")

SCAN_MATCH_RECORDS = WITH_PARSED + "SELECT match_id, line_no, fields FROM records"

PARSE_BALL_LINES = (
    WITH_PARSED + "SELECT * EXCLUDE (f, last_filled, dismissal_kind) FROM balls"
)

MATCH_HEADERS = WITH_PARSED + "SELECT * EXCLUDE (has_rain_method) FROM headers"

MATCH_INFO_MULTIMAP = f"""{WITH_PARSED}
SELECT match_id, if(info_key = '', 'unknown', info_key) AS info_key, list(info_value ORDER BY line_no) AS info_values
FROM infos GROUP BY 1, 2
"""

PARSE_RAW_DELIVERIES = (
    WITH_PARSED + "SELECT * EXCLUDE (wicket_type, has_rain_method) FROM parsed"
)

INGEST_REJECTS = f"""{WITH_PARSED}
SELECT match_id, line_no, 'short_ball_row' AS reason, len(f)::INT AS field_count
FROM records WHERE tag = 'ball' AND len(f) < 9
UNION ALL SELECT match_id, 0, 'invalid_utf8', NULL FROM files WHERE valid_text IS NULL
"""

COERCION_AUDIT = f"""{WITH_PARSED},
readings AS (
    SELECT match_id, 'innings' AS field_name, f[2] AS raw_text, innings::TEXT AS read_as FROM balls
    UNION ALL SELECT match_id, 'over_ball', f[3], "over" || '.' || ball FROM balls
    UNION ALL SELECT match_id, 'runs_off_bat', f[8], runs_off_bat::TEXT FROM balls
    UNION ALL SELECT match_id, 'extras', f[9], extras::TEXT FROM balls)
SELECT field_name, raw_text, read_as, count(*) AS occurrences, count(DISTINCT match_id) AS files
FROM readings WHERE NOT regexp_full_match(raw_text, if(field_name = 'over_ball', '[0-9]+[.][0-9]+', '[0-9]+'))
GROUP BY ALL
"""

WICKET_RULE_AUDIT = f"""{WITH_PARSED}
SELECT match_id, innings, count(*) AS balls, count(*) FILTER (dismissal_kind <> '') AS default_wickets,
    count(*) FILTER (wicket_type <> '') AS dismissals, default_wickets - dismissals AS false_wickets,
    default_wickets > 10 AS over_ten
FROM balls WHERE innings > 0 GROUP BY match_id, innings
"""

RAIN_FLAG_AUDIT = f"""{WITH_PARSED}
SELECT match_id, line_no, info_key, info_value, count(*) OVER file AS hits,
    bool_or(info_key = 'method') OVER file AS confirmed
FROM infos WHERE is_hit WINDOW file AS (PARTITION BY match_id) QUALIFY line_no = min(line_no) OVER file
"""

DUPLICATE_MATCH_FILES = f"""{WITH_PARSED},
games AS (
    SELECT match_id, list((innings, "over", ball, batting_team, batsman, non_striker, bowler, runs_off_bat, extras,
        wides, noballs, byes, legbyes, penalty, wicket_type, player_dismissed) ORDER BY line_no) AS play
    FROM balls GROUP BY match_id)
SELECT unnest(ids) AS match_id, list_min(ids) AS kept_match_id, len(ids) AS copies
FROM (SELECT list(match_id) AS ids FROM games GROUP BY play HAVING count(*) > 1)
"""

EXTRACT_SQUADS = f"""{WITH_PARSED},
listed AS (SELECT DISTINCT match_id, f[3] AS team, f[4] AS player FROM infos WHERE info_key = 'player' AND f[4] <> ''),
registry AS (
    SELECT match_id, f[4] AS player, nullif(arg_max(f[5], line_no), '') AS person_id
    FROM infos WHERE info_key = 'registry' AND len(f) >= 5 AND f[3] = 'people' GROUP BY 1, 2),
faced AS (SELECT match_id, batsman AS player, count(*) AS n FROM balls WHERE innings > 0 GROUP BY ALL),
bowled AS (SELECT match_id, bowler AS player, count(*) AS n FROM balls WHERE innings > 0 GROUP BY ALL)
SELECT match_id, team, player, person_id, coalesce(faced.n, 0) AS balls_faced, coalesce(bowled.n, 0) AS balls_bowled
FROM listed LEFT JOIN registry USING (match_id, player) LEFT JOIN faced USING (match_id, player)
    LEFT JOIN bowled USING (match_id, player)
"""

_FEED_ID = """
if(regexp_full_match(match_id, '[1-9][0-9]{0,17}'), try_cast(match_id AS BIGINT),
    -1 - ('0x' || sha256(match_id)[:15])::BIGINT) AS match_id
"""


def _info_values_sql(key: str) -> str:
    return f"(list(info_value ORDER BY line_no) FILTER (info_key = '{key}' AND info_value <> ''))"


SHEETS_FROM_MATCH_FILES = f"""{WITH_PARSED}
SELECT {_FEED_ID}, {_info_values_sql("event")}[-1] AS competition, {_info_values_sql("season")}[-1] AS season,
    {as_date(_info_values_sql("date") + "[-1]")} AS match_date, {_info_values_sql("venue")}[-1] AS venue,
    {_info_values_sql("pitch_type")}[-1] AS pitch_type, {_info_values_sql("team")}[1] AS team1,
    list_filter({_info_values_sql("team")}, lambda team: team <> team1)[1] AS team2,
    {_info_values_sql("toss_winner")}[-1] AS toss_winner, {_info_values_sql("toss_decision")}[-1] AS toss_decision,
    coalesce({_info_values_sql("winner")}[-1], {_info_values_sql("eliminator")}[-1]) AS winner,
    {_info_values_sql("outcome")}[-1] AS outcome, {_info_values_sql("method")}[-1] AS method
FROM files LEFT JOIN infos USING (match_id) GROUP BY files.match_id
"""

_EXTRAS_COLUMNS = ", ".join(
    f"if(f[{index}] <> '', try_cast({name} AS INT), NULL) AS {name}"
    for index, name in enumerate(["wides", "noballs", "byes", "legbyes", "penalty"], 10)
)

BALL_RECORDS_FROM_MATCH_FILES = f"""{WITH_PARSED}
SELECT {_FEED_ID}, (row_number() OVER (PARTITION BY balls.match_id ORDER BY line_no))::INT AS ball_seq,
    try_cast(COLUMNS('^(innings|over|ball)$') AS INT), batting_team, batsman AS striker, non_striker, bowler,
    try_cast(COLUMNS('^(runs_off_bat|extras)$') AS INT), {_EXTRAS_COLUMNS}, wicket_type, player_dismissed,
    NULL::TIMESTAMPTZ AS bowled_at, to_timestamp(coalesce(epoch(date), 0)) AS received_at
FROM balls JOIN headers USING (match_id)
"""

SCAN_MATCH_FILES = """
SELECT file_name, octet_length(content)::INT AS bytes, sha256(content) AS sha256
FROM match_files WHERE suffix(file_name, '.csv')
"""

MATCH_ID_FROM_PATH = WITH_PARSED + "SELECT file_name, match_id FROM files"

ROUTE_RECORDS = f"{WITH_PARSED} SELECT match_id, line_no, tag, fields FROM records WHERE tag IN ('info', 'ball')"

FILTER_ARITY = ROUTE_RECORDS + " AND len(fields) >= if(tag = 'info', 3, 9)"

PROJECT_INFO = WITH_PARSED + "SELECT match_id, line_no, info_key, info_value FROM infos"

PROJECT_BALLS = f"""{WITH_PARSED}
SELECT match_id, line_no, innings, "over", ball, batsman, bowler, runs_off_bat, extras FROM balls
"""

COERCE_INTS = f"""{WITH_PARSED}
SELECT match_id, line_no, f[2] AS innings_text, innings, f[8] AS runs_off_bat_text, runs_off_bat,
    f[9] AS extras_text, extras
FROM balls
"""

SPLIT_OVER_BALL = (
    WITH_PARSED
    + 'SELECT match_id, line_no, f[3] AS over_ball_text, "over", ball FROM balls'
)

CLEAN_TEXT = f"""{WITH_PARSED}
SELECT match_id, line_no, fields[5] AS batsman_text, batsman, fields[7] AS bowler_text, bowler
FROM balls JOIN records USING (match_id, line_no)
"""

DISMISSAL_KIND = (
    WITH_PARSED
    + "SELECT match_id, line_no, dismissal_kind, wicket_type AS corrected_kind FROM balls"
)

PARSE_DATES = f"""{WITH_PARSED}
SELECT match_id, line_no, info_value AS date_text, {as_date("info_value")} AS date FROM infos WHERE info_key = 'date'
"""

DLS_FLAG = (
    WITH_PARSED
    + "SELECT match_id, is_dls, has_rain_method AS corrected_is_dls FROM headers"
)

ATTACH_METADATA_ASOF = f"""{WITH_PARSED}
SELECT match_id, line_no, venue, date, method, is_dls FROM parsed WHERE NOT is_abandoned
"""

SUPER_OVER_FLAG = (
    WITH_PARSED + "SELECT match_id, line_no, innings, is_super_over FROM parsed"
)

ABANDONED_PLACEHOLDERS = PARSE_RAW_DELIVERIES + " WHERE is_abandoned"

DELIVERY_RUNS = (
    WITH_PARSED + "SELECT match_id, line_no, runs_off_bat, extras, runs FROM ingested"
)

DELIVERY_WICKET = (
    WITH_PARSED + "SELECT match_id, line_no, dismissal_kind, wicket FROM ingested"
)

NORMALIZE_DELIVERIES = f"{WITH_PARSED} SELECT {DELIVERY_COLUMNS} FROM ingested"

MATCHES_TABLE = WITH_PARSED + "FROM ingested_matches"

STABILIZE_TYPES = """
SELECT match_id::TEXT AS match_id, ball_seq, coalesce(innings, 0)::BIGINT AS innings,
    coalesce("over", 0)::BIGINT AS "over", coalesce(ball, 0)::BIGINT AS ball
FROM ball_records
"""
