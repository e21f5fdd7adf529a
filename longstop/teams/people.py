"""Player line-ups, transfer history and identity resolution across registry ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.functions.coerce import zero_if_null
from longstop.functions.text import fold, has_text
from longstop.operators.graphs import connected_components
from longstop.operators.history import lookback_window
from longstop.operators.joins import salted_join
from longstop.operators.ordered import OrderedGroups, lead, previous
from longstop.sources.storage import materialize
from longstop.teams.fixtures import filter_dated_sheets
from longstop.teams.names import apply_name_map


def appearances(squads: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return one row per registered player, dated match and team that listed them."""
    squad_entries = squads.select("match_id", "team", "person_id").dropna().distinct()
    return squad_entries.join(
        filter_dated_sheets(sheets).select("match_id", "match_date"), "match_id"
    )


def lineup_experience(squads: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count each line-up's prior appearances, debutants and players retained from the team's previous match."""
    player_matches = materialize(appearances(squads, sheets), "appearances")
    caps = (
        player_matches.groupBy("person_id", "match_date")
        .agg(F.count_distinct("match_id").alias("caps"))
        .withColumn(
            "caps",
            zero_if_null(
                F.sum("caps").over(lookback_window(["person_id"], "match_date", None))
            ),
        )
    )
    team_matches = player_matches.select("match_id", "team", "match_date").distinct()
    by_team = OrderedGroups.measured(team_matches, ["team"], ["match_date", "match_id"])
    lineups = by_team.annotate(team_matches, last_match=previous("match_id"))
    previous_lineups = player_matches.select(
        F.col("match_id").alias("last_match"),
        "team",
        "person_id",
        F.lit(True).alias("kept"),
    )
    return (
        player_matches.join(caps, ["person_id", "match_date"])
        .join(lineups.drop("match_date"), ["match_id", "team"])
        .join(previous_lineups, ["last_match", "team", "person_id"], "left")
        .groupBy("match_id", "team")
        .agg(
            F.count("*").alias("players"),
            F.sum("caps").alias("total_caps"),
            F.count_if(F.col("caps") == 0).alias("debutants"),
            F.when(F.count("last_match") > 0, F.count("kept")).alias("retained"),
        )
    )


def team_spells(squads: DataFrame, sheets: DataFrame, name_map: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for a team into spells. A team rename does not end a spell."""
    by_player = OrderedGroups.measured(
        squads.dropna(subset="person_id"),
        ["person_id"],
        ["match_date", "match_id", "team"],
    )
    player_matches = appearances(apply_name_map(squads, name_map, "team"), sheets)
    return (
        by_player.number_stretches(
            player_matches, "team", "spell_no", then=lead("team")
        )
        .groupBy("person_id", F.col("spell_no").cast("int").alias("spell_no"), "team")
        .agg(
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
            F.count("*").alias("appearances"),
            F.max(F.nullif("then", "team")).alias("next_team"),
        )
    )


def find_identity_roots(squads: DataFrame) -> DataFrame:
    """Return ``(person_id, root)`` for each registry id transitively linked to a smaller id by team and player name.

    Ids that share a team and name are linked to their minimum id rather than pairwise, so the edge count
    for a common name is linear in its number of ids.
    """
    spellings = (
        squads.select("team", "player", "person_id")
        .distinct()
        .filter(has_text("player"))
    )
    normalized = materialize(
        spellings.select("team", fold("player").alias("name"), "person_id").dropna(),
        "listings",
    )
    min_ids = normalized.groupBy("team", "name").agg(F.min("person_id").alias("hub"))
    edges = salted_join(normalized, min_ids, ["team", "name"]).select(
        "person_id", "hub"
    )
    return connected_components(edges).toDF("person_id", "root")


def with_identity_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``identity_id``, the player's smallest ``person_id``, using ``roots`` from ``find_identity_roots``."""
    return (
        df.join(roots, "person_id", "left")
        .withColumn("identity_id", F.coalesce("root", "person_id"))
        .drop("root")
    )


def resolve_identities(squads: DataFrame) -> DataFrame:
    """Return each registry id with its resolved identity and that identity's id and match counts."""
    registered = squads.filter(F.col("person_id").isNotNull())
    roots = find_identity_roots(squads)
    identity_map = with_identity_id(registered.select("person_id").distinct(), roots)
    id_counts = identity_map.groupBy("identity_id").agg(F.count("*").alias("id_count"))
    by_identity = with_identity_id(registered, roots).groupBy("identity_id")
    counts = id_counts.join(
        by_identity.agg(F.count_distinct("match_id").alias("match_count")),
        "identity_id",
    )
    result = salted_join(
        identity_map,
        counts,
        ["identity_id"],
        sized_by=roots.toDF("person_id", "identity_id"),
    )
    return result.select("person_id", "identity_id", "id_count", "match_count")
