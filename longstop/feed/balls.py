"""Ball feed deduplication and column expressions for cricket scoring rules.

Scorers may send a record more than once. Rows with the same ``(match_id, ball_seq)`` are exact
duplicates, and every non-key column except ``received_at`` is nullable.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from longstop.functions.coerce import zero_if_null
from longstop.functions.cricket import BOWLER_DISMISSALS, REGULAR_INNINGS
from longstop.functions.text import fold, has_text
from longstop.operators.groups import LargeGroups, large_groups
from longstop.operators.joins import salted_join
from longstop.operators.ordered import OrderedGroups, WindowStep, exclusive_running_sum
from longstop.operators.sizing import spread
from longstop.sources.tables import load

RECORD_KEY = ["match_id", "ball_seq"]


def ball_runs() -> Column:
    """Return the total runs scored from a ball, including extras."""
    return zero_if_null("runs_off_bat") + zero_if_null("extras")


def is_legal() -> Column:
    """Return whether the ball counts toward the over. Wides and no-balls are bowled again."""
    return (zero_if_null("wides") == 0) & (zero_if_null("noballs") == 0)


def is_faced() -> Column:
    """Return whether the ball counts as faced by the striker (any ball except a wide)."""
    return zero_if_null("wides") == 0


def is_wicket() -> Column:
    """Return whether a batter's innings ended on this ball, regardless of wicket type."""
    return has_text("wicket_type")


def is_bowlers_wicket() -> Column:
    """Return whether the ball resulted in a dismissal credited to the bowler."""
    return F.col("wicket_type").isNotNull() & fold("wicket_type").isin(
        *BOWLER_DISMISSALS
    )


def is_in_play() -> Column:
    """Return whether the record belongs to a known innings."""
    return F.col("innings") > 0


def is_regular() -> Column:
    """Return whether the record belongs to a regular innings rather than a super over."""
    return F.col("innings").between(1, REGULAR_INNINGS)


def first_batting_team() -> Column:
    """Return an aggregate expression for the first non-null ``batting_team`` by ``ball_seq``."""
    return F.min_by(
        "batting_team", F.when(F.col("batting_team").isNotNull(), F.col("ball_seq"))
    )


class BallFeed:
    """Deduplicated, skew-aware access to a table of ball records."""

    def __init__(self, records: DataFrame):
        self.records = records

    @cached_property
    def size(self) -> int:
        """The record count, including duplicates, used to size partitions."""
        return self.records.count()

    @cached_property
    def outsize_matches(self) -> LargeGroups:
        """The skewed matches: those with too many rows for one task, including duplicates."""
        return large_groups(self.records, "match_id")

    def unordered(
        self, *columns: str, where: Column | None = None, **derived_columns: Column
    ) -> DataFrame:
        """Select the key, requested columns and derived columns of each distinct ball matching ``where``.

        Intended for simple aggregations. Duplicates are merged map-side before a shuffle that
        distributes individual balls, so no skew detection is needed.
        """
        return self._narrowed(columns, where, derived_columns).distinct()

    def match_by_match(
        self, *columns: str, where: Column | None = None, **derived_columns: Column
    ) -> DataFrame:
        """Return the same rows as ``unordered``, partitioned by match unless any match is skewed.

        Use this for grouping keys that mostly repeat within a match, so partial aggregation reduces the shuffle.
        """
        projected = self._narrowed(columns, where, derived_columns)
        return (
            projected
            if self.outsize_matches
            else spread(projected, self.size, "match_id")
        ).distinct()

    def balls(
        self, *columns: str, where: Column | None = None, **derived_columns: Column
    ) -> DataFrame:
        """Return the same rows as ``unordered``, for processing in ``ball_seq`` order.

        If no match is skewed, this shuffles once by match and downstream per-match steps
        reuse that partitioning. The partition count scales with the record count.
        """
        projected = self._narrowed(columns, where, derived_columns)
        if self.outsize_matches:
            return projected.distinct()
        # Sorting by ball_seq makes duplicates adjacent, and running totals can reuse the sort.
        window = Window.partitionBy("match_id", *({"innings"} & set(columns))).orderBy(
            "ball_seq"
        )
        is_duplicate = F.lag("ball_seq").over(window).eqNullSafe(F.col("ball_seq"))
        partitioned = spread(projected, self.size, "match_id")
        return (
            partitioned.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    def join_matches(
        self, balls: DataFrame, per_match: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows derived from ``balls`` to a table with one row per match, salting the join if skewed."""
        if self.outsize_matches:
            return salted_join(
                balls, per_match, ["match_id"], how, sized_by=self.records
            )
        # The balls are already partitioned and sorted by match, so a sort-merge join shuffles only the other side.
        return balls.join(per_match.hint("merge"), "match_id", how)

    def joined(self, per_match: DataFrame, how: str) -> BallFeed:
        """Return a new feed enriched or filtered by joining a table with one row per match."""
        if self.outsize_matches:
            feed = BallFeed(
                salted_join(
                    self.records.distinct(),
                    per_match,
                    ["match_id"],
                    how,
                    sized_by=self.records,
                )
            )
        else:
            feed = BallFeed(self.records.join(per_match, "match_id", how))
        feed.size, feed.outsize_matches = self.size, self.outsize_matches
        return feed

    def in_order(self, *partition_by: str) -> OrderedGroups:
        """Return groups keyed by ``match_id`` and any ``partition_by`` columns, ordered by ``ball_seq``."""
        return OrderedGroups(
            ["match_id", *partition_by], ["ball_seq"], self.outsize_matches
        )

    def states(
        self, *columns: str, where: Column, **window_steps: WindowStep
    ) -> DataFrame:
        """Return each ball's ``runs``, ``is_legal`` and ``is_wicket``, with their innings totals before that ball."""
        balls = self.balls(
            "innings",
            *columns,
            where=where,
            runs=ball_runs(),
            is_legal=is_legal(),
            is_wicket=is_wicket(),
        )
        return self.in_order("innings").annotate(
            balls,
            runs_before=exclusive_running_sum("runs"),
            balls_before=exclusive_running_sum("is_legal"),
            wickets_before=exclusive_running_sum("is_wicket"),
            **window_steps,
        )

    def innings_scores(self, where: Column) -> DataFrame:
        """Return the batting ``team``, ``runs``, ``legal_balls`` and ``wickets`` for each innings."""
        balls = self.unordered(
            "innings",
            "batting_team",
            where=where,
            runs=ball_runs(),
            legal=is_legal(),
            wicket=is_wicket(),
        )
        # Aggregating a string requires a sort, so hash-aggregate to about one row per innings first.
        team_totals = balls.groupBy("match_id", "innings", "batting_team").agg(
            F.min("ball_seq").alias("ball_seq"),
            F.sum("runs").alias("runs"),
            F.count_if("legal").alias("legal_balls"),
            F.count_if("wicket").alias("wickets"),
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("runs", "legal_balls", "wickets")
        )
        return team_totals.groupBy("match_id", "innings").agg(
            first_batting_team().alias("team"), *sum_exprs
        )

    def _narrowed(
        self,
        columns: tuple[str, ...],
        where: Column | None,
        derived_columns: dict[str, Column],
    ) -> DataFrame:
        records = self.records if where is None else self.records.filter(where)
        return records.select(
            *RECORD_KEY,
            *columns,
            *(expr.alias(name) for name, expr in derived_columns.items()),
        )


def load_feed(spark: SparkSession, data_dir: str) -> BallFeed:
    """Load the feed from the ``ball_records`` table in ``data_dir``."""
    return BallFeed(load(spark, data_dir, "ball_records"))


def load_feed_and_sheets(
    spark: SparkSession, data_dir: str
) -> tuple[BallFeed, DataFrame]:
    """Load the feed and its match sheets from ``data_dir``."""
    return load_feed(spark, data_dir), load(spark, data_dir, "match_sheets")


def pair_innings_scores(scores: DataFrame, *group_keys: Column) -> DataFrame:
    """Pivot ``innings_scores`` rows into ``first_*`` (odd innings) and ``second_*`` (even innings) columns."""
    side_conditions = {
        "first": F.col("innings") % 2 == 1,
        "second": F.col("innings") % 2 == 0,
    }
    return scores.groupBy("match_id", *group_keys).agg(
        *(
            F.max(F.when(condition, F.col(name))).alias(f"{side}_{name}")
            for side, condition in side_conditions.items()
            for name in ("team", "runs", "legal_balls", "wickets")
        )
    )


def higher_scorer() -> Column:
    """Return the team with more runs in a ``pair_innings_scores`` row, or null if tied or either has not batted."""
    margin = F.col("first_runs") - F.col("second_runs")
    return F.when(margin > 0, F.col("first_team")).when(
        margin < 0, F.col("second_team")
    )
