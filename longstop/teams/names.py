"""Resolve renamed teams to their canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.operators.graphs import resolve_chains
from longstop.operators.groups import group_limit
from longstop.operators.joins import salted_join


def apply_name_map(df: DataFrame, name_map: DataFrame, *columns: str) -> DataFrame:
    """Map the team names in ``columns`` without following rename chains. Unmapped names are unchanged.

    Rows can be skewed towards one team, so the map is broadcast if it fits in a task. Otherwise the join is salted.
    """
    can_broadcast = name_map.count() <= group_limit(df.sparkSession)
    result = df
    for column in columns:
        lookup = name_map.select(
            F.col("raw_team").alias(column), F.col("canonical_team").alias("_new_name")
        )
        if can_broadcast:
            result = result.join(F.broadcast(lookup), column, "left")
        else:
            result = salted_join(result, lookup, [column], "left", sized_by=df)
        result = result.withColumn(column, F.coalesce("_new_name", column)).drop(
            "_new_name"
        )
    return result


def resolve_rename_chains(name_map: DataFrame) -> DataFrame:
    """Flatten rename chains so each name maps directly to its final name, flagging cycles with ``in_loop``."""
    resolved = resolve_chains(
        name_map.select("raw_team", "canonical_team").toDF("node", "next")
    )
    return resolved.toDF("raw_team", "canonical_team", "in_loop")


def resolve_team_names(name_map: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return each known team name with its final name after all renames and that team's match sheet count.

    A chain that ends in a cycle resolves to the cycle's lexicographically smallest name, with ``in_loop`` true.
    """
    resolved = resolve_rename_chains(name_map)
    final_map = resolved.drop("in_loop")
    pair_counts = sheets.groupBy("team1", "team2").count()
    sheet_counts = (
        apply_name_map(pair_counts, final_map, "team1", "team2")
        .select(
            F.explode(F.array_distinct(F.array("team1", "team2"))).alias("final_team"),
            "count",
        )
        .groupBy("final_team")
        .agg(F.sum("count").alias("sheets"))
    )
    mapped_teams = resolved.toDF("team", "end", "in_loop")
    sheet_teams = (
        pair_counts.select(F.explode(F.array("team1", "team2")).alias("team"))
        .dropna()
        .distinct()
    )
    teams = mapped_teams.join(sheet_teams, "team", "full").withColumn(
        "final_team", F.coalesce("end", "team")
    )
    result = salted_join(
        teams,
        sheet_counts,
        ["final_team"],
        "left",
        sized_by=final_map.toDF("team", "final_team"),
    )
    return result.fillna({"in_loop": False, "sheets": 0}).select(
        "team", "final_team", "in_loop", "sheets"
    )
