"""Explicit schemas for the tables that the jobs read and write. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema with the given nullable columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *make_schema(**columns)])


FLAGS = ("is_dls", "is_super_over", "is_abandoned")
EXTRA_KINDS = ("wides", "noballs", "byes", "legbyes", "penalty")

_MATCH_FIELDS = {"venue": STRING, "date": DATE, **dict.fromkeys(FLAGS, BOOLEAN)}
_RUN_RATE_FIELDS = {"balls": LONG, "overs": DOUBLE, "run_rate": DOUBLE}

MATCH_FILES = make_schema(file_name=STRING, content=BINARY)
MANIFEST = make_schema(folder=STRING, file_name=STRING, bytes=LONG, modified_ns=LONG)
MATCH_FILE_DROPS = make_schema(
    drop_id=LONG, file_name=STRING, issued_at=TIMESTAMP, content=BINARY
)
ISSUES = make_schema(match_id=STRING, issued_at=TIMESTAMP, drop_id=LONG)

DELIVERIES = make_schema(
    match_id=STRING,
    innings=LONG,
    over=LONG,
    ball=LONG,
    batsman=STRING,
    bowler=STRING,
    runs=LONG,
    wicket=LONG,
    **_MATCH_FIELDS,
)
MATCHES = make_schema(match_id=STRING, **_MATCH_FIELDS)
REJECTS = make_schema(match_id=STRING, line_no=INT, reason=STRING, field_count=INT)

MATCH_FEATURES = make_schema(
    match_id=STRING,
    **_MATCH_FIELDS,
    total_runs=LONG,
    total_wickets=LONG,
    **_RUN_RATE_FIELDS,
)
INNINGS_FEATURES = make_schema(
    match_id=STRING, innings=LONG, runs=LONG, wickets=LONG, **_RUN_RATE_FIELDS
)
PLAYER_FEATURES = make_schema(
    player=STRING,
    runs_scored=LONG,
    balls_faced=LONG,
    wickets_taken=LONG,
    balls_bowled=LONG,
)

BALL_RECORDS = make_schema(
    match_id=LONG,
    ball_seq=INT,
    innings=INT,
    over=INT,
    ball=INT,
    batting_team=STRING,
    striker=STRING,
    non_striker=STRING,
    bowler=STRING,
    runs_off_bat=INT,
    extras=INT,
    **dict.fromkeys(EXTRA_KINDS, INT),
    wicket_type=STRING,
    player_dismissed=STRING,
    bowled_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
MATCH_SHEETS = make_schema(
    match_id=LONG,
    competition=STRING,
    season=STRING,
    match_date=DATE,
    venue=STRING,
    pitch_type=STRING,
    team1=STRING,
    team2=STRING,
    toss_winner=STRING,
    toss_decision=STRING,
    winner=STRING,
    outcome=STRING,
    method=STRING,
)
SQUAD_RECORDS = make_schema(match_id=LONG, team=STRING, player=STRING, person_id=STRING)
MATCH_ALLOTMENTS = make_schema(match_id=LONG, first_overs=INT, second_overs=INT)
TEAM_NAME_MAP = make_schema(raw_team=STRING, canonical_team=STRING)
PITCH_TYPES = make_schema(pitch_type=STRING, description=STRING)

# A table called NAME is stored as NAME.parquet in its folder.
TABLES = {
    "match_files": MATCH_FILES,
    "match_file_drops": MATCH_FILE_DROPS,
    "deliveries": DELIVERIES,
    "matches": MATCHES,
    "rejects": REJECTS,
    "stored_deliveries": DELIVERIES,
    "stored_matches": MATCHES,
    "match_features": MATCH_FEATURES,
    "innings_features": INNINGS_FEATURES,
    "player_features": PLAYER_FEATURES,
    "ball_records": BALL_RECORDS,
    "match_sheets": MATCH_SHEETS,
    "squad_records": SQUAD_RECORDS,
    "match_allotments": MATCH_ALLOTMENTS,
    "team_name_map": TEAM_NAME_MAP,
    "pitch_types": PITCH_TYPES,
}
