"""Player ranking by PageRank over batter-bowler duels, so success against strong opponents counts for more."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.feed.balls import BallFeed, is_in_play, is_wicket
from longstop.functions.text import has_text
from longstop.operators.fixed_point import solve
from longstop.operators.sizing import shuffle_partitions_for
from longstop.operators.tiles import TiledEdges, tiled
from longstop.sources.storage import materialize

DAMPING = 0.85
RUNS_PER_WICKET = 25


def duel_links(feed: BallFeed) -> DataFrame:
    """Build edges from ``giver`` to ``player``, weighted by runs conceded as a bowler and wickets lost as a batter.

    Players who faced each other have an edge in each direction, even if its ``weight`` is 0.
    """
    striker = F.col("striker")
    bowler = F.col("bowler")
    duels = (
        feed.match_by_match(
            "striker",
            "bowler",
            where=is_in_play() & (striker != bowler),
            hit=F.greatest("runs_off_bat", F.lit(0)),
            out=is_wicket() & (F.col("player_dismissed") == striker),
        )
        .groupBy(striker, bowler)
        .agg(
            F.sum("hit").alias("for_batter"),
            (RUNS_PER_WICKET * F.count_if("out")).alias("for_bowler"),
        )
        .filter(has_text(striker) & has_text(bowler))
    )
    both_directions = F.stack(
        F.lit(2), bowler, striker, "for_batter", striker, bowler, "for_bowler"
    )
    edges = duels.select(both_directions.alias("giver", "player", "weight"))
    return edges.groupBy("giver", "player").agg(F.sum("weight").alias("weight"))


def compute_duel_pagerank(feed: BallFeed, tolerance: float = 0.008) -> DataFrame:
    """Compute each player's weighted PageRank over ``duel_links``, normalized to mean 1 and within ``tolerance``.

    Dangling nodes (players who conceded nothing) would distribute their score uniformly. That only
    rescales the solution, so the iterations skip it and the final normalization accounts for it.
    """
    with shuffle_partitions_for(feed.records.sparkSession, feed.size):
        edges = materialize(duel_links(feed), "duel-links")
    source_cols = F.col("player").alias("giver"), F.try_divide(
        "value", "conceded"
    ).alias("rate")
    received = F.sum(F.col("weight") * F.col("rate")).alias("received")
    proposal = (1 - DAMPING) + DAMPING * F.coalesce("received", F.lit(0.0))
    # The largest update, as a fraction of the base score (1 - DAMPING), bounds every score's relative error.
    error = F.abs(proposal - F.col("value")) / (1 - DAMPING)

    def update_scores(tiled_edges: TiledEdges, players: DataFrame) -> DataFrame:
        contributions = (
            tiled_edges.join(players.select(*source_cols), "giver")
            .groupBy("player")
            .agg(received)
        )
        return players.join(contributions, "player", "left").withColumns(
            {"proposal": proposal, "error": error}
        )

    initial_state = edges.groupBy(F.col("giver").alias("player")).agg(
        F.count("*").alias("opponents"),
        F.sum("weight").alias("conceded"),
        F.lit(1.0).alias("value"),
    )
    with tiled(edges.filter("weight > 0"), "giver", "player") as tiled_edges:
        # Halve the tolerance because the final normalization can double the error.
        scores = solve(
            initial_state, partial(update_scores, tiled_edges), tolerance / 2
        )
    mean = scores.agg(F.avg("value")).first()[0]
    return scores.select(
        "player", "opponents", (F.col("value") / F.lit(mean)).alias("score")
    )
