"""Build a star schema from the feed: a ball fact table with player, team and match dimensions.

Players are keyed by resolved identity and teams by their final name, so analyses on these tables
are unaffected by spelling variants, duplicate registry IDs and renames.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import RECORD_KEY, BallFeed, ball_runs
from longstop.functions.text import fold, has_text, strip
from longstop.operators.actions import run_concurrently
from longstop.operators.groups import large_groups
from longstop.operators.joins import salted_join
from longstop.sources.storage import materialize
from longstop.sources.tables import save
from longstop.teams.names import resolve_rename_chains, apply_name_map
from longstop.teams.people import with_identity_id, find_identity_roots

# Maps each player name column of a ball record to its ID column in the fact table.
ROLES = {
    "striker": "striker_id",
    "non_striker": "non_striker_id",
    "bowler": "bowler_id",
    "player_dismissed": "dismissed_id",
}
# Maximum names in a per-match lookup map. Matches with more names fall back to a join on name.
_MOST_NAMES_IN_A_MAP = 100


def publish_facts(
    feed: BallFeed,
    sheets: DataFrame,
    squads: DataFrame,
    name_map: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write ``ball_facts``, ``fact_players``, ``fact_teams``, ``fact_matches`` and ``unidentified_names``.

    Returns the fact table, read back from storage.
    """
    spark = sheets.sparkSession
    resolved_name_map, identity_roots = run_concurrently(
        spark,
        lambda: resolve_rename_chains(name_map),
        lambda: find_identity_roots(squads),
    )
    squad_players = with_identity_id(
        squads.filter(has_text("player") & F.col("person_id").isNotNull()),
        identity_roots,
    )
    identity_lookup = materialize(known_names(squad_players), "known-names")
    matches = apply_name_map(
        sheets, resolved_name_map, "team1", "team2", "toss_winner", "winner"
    ).select(*sheets.columns)
    facts = save(
        ball_facts(feed, matches, identity_lookup, resolved_name_map),
        output_dir,
        "ball_facts",
    )

    def get_distinct_keys(name: str, *columns: str) -> DataFrame:
        return (
            facts.select(F.explode(F.array(*columns)).alias(name)).dropna().distinct()
        )

    output_tables = {
        "fact_players": get_distinct_keys("identity_id", *ROLES.values()).join(
            _most_frequent_names(squad_players), "identity_id"
        ),
        "fact_teams": get_distinct_keys("team", "batting_team", "bowling_team"),
        "fact_matches": get_distinct_keys("match_id", "match_id").join(
            matches, "match_id", "left"
        ),
        "unidentified_names": unidentified_names(feed, identity_lookup),
    }
    run_concurrently(
        spark,
        *(partial(save, df, output_dir, name) for name, df in output_tables.items()),
    )
    return facts


def known_names(squad_players: DataFrame) -> DataFrame:
    """Return ``(match_id, name, identity_id)`` for each trimmed, lowercased name that is unambiguous in its match."""
    by_name = squad_players.groupBy("match_id", fold("player").alias("name"))
    id_bounds = by_name.agg(
        F.min("identity_id").alias("identity_id"), F.max("identity_id").alias("other")
    )
    return id_bounds.filter("identity_id = other").drop("other")


def ball_facts(
    feed: BallFeed,
    matches: DataFrame,
    identity_lookup: DataFrame,
    resolved_name_map: DataFrame,
) -> DataFrame:
    """Build the fact table with one row per ball across all innings, including both teams and player identity IDs.

    The bowling team is null unless the batting team equals exactly one of the match's two teams after renaming.
    """
    small_match_lookup = identity_lookup
    large_match_lookup = None
    if large_matches := large_groups(
        identity_lookup, "match_id", limit=_MOST_NAMES_IN_A_MAP
    ):
        small_match_lookup, large_match_lookup = large_matches.split(identity_lookup)
    ids_by_name = F.map_from_entries(
        F.collect_list(F.struct("name", "identity_id"))
    ).alias("ids")
    matches_with_ids = matches.join(
        small_match_lookup.groupBy("match_id").agg(ids_by_name), "match_id", "full"
    )

    normalized_names = {role: _normalize_name(role) for role in ROLES}
    balls = feed.balls(
        "innings", "batting_team", "wicket_type", runs=ball_runs(), **normalized_names
    )
    facts = feed.join_matches(
        apply_name_map(balls, resolved_name_map, "batting_team"),
        matches_with_ids,
        "left",
    )
    facts = facts.withColumns(
        {id_column: F.try_element_at("ids", role) for role, id_column in ROLES.items()}
    ).drop("ids")
    for role, id_column in ROLES.items() if large_match_lookup is not None else ():
        role_lookup = large_match_lookup.withColumnRenamed("name", role)
        facts = salted_join(
            facts, role_lookup, ["match_id", role], "left", sized_by=balls
        )
        facts = facts.withColumn(id_column, F.coalesce(id_column, "identity_id")).drop(
            "identity_id"
        )

    is_team1, is_team2 = (
        F.coalesce(F.col("batting_team") == F.col(team_column), F.lit(False))
        for team_column in ("team1", "team2")
    )
    bowling_team = F.when(is_team1 & ~is_team2, F.col("team2")).when(
        is_team2 & ~is_team1, F.col("team1")
    )
    team_columns = "batting_team", bowling_team.alias("bowling_team")
    return facts.select(
        *RECORD_KEY,
        "match_date",
        "innings",
        *team_columns,
        *ROLES.values(),
        "runs",
        "wicket_type",
    )


def unidentified_names(feed: BallFeed, identity_lookup: DataFrame) -> DataFrame:
    """Return ``(match_id, name)`` for each name in the feed that is missing or ambiguous in its match's squads."""
    raw_names = feed.records.select(
        "match_id", F.explode(F.array(*ROLES)).alias("name")
    ).distinct()
    normalized_names = (
        raw_names.withColumn("name", _normalize_name("name")).dropna().distinct()
    )
    return normalized_names.join(identity_lookup, ["match_id", "name"], "left_anti")


def _normalize_name(name: str) -> Column:
    return F.when(has_text(name), fold(name))


def _most_frequent_names(squad_players: DataFrame) -> DataFrame:
    """Return the name spelling used in the most matches for each identity."""
    by_spelling = squad_players.groupBy("identity_id", strip("player").alias("name"))
    spelling_counts = by_spelling.agg(F.count_distinct("match_id").alias("matches"))
    return spelling_counts.groupBy("identity_id").agg(
        F.min(F.struct(-F.col("matches"), "name"))["name"].alias("name")
    )
