"""Incremental aggregation over the ball feed, counting each ball exactly once however late it arrives.

Records can be duplicated or arrive days late, and none may be lost, so no watermark could safely evict
Spark's built-in state. State is persisted in tables instead: a bitmap with one bit per processed ball,
and the totals themselves. Each micro-batch is deduplicated before duplicates can cause task skew, looks
up only the affected keys, and writes only the changed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from longstop import schemas
from longstop.feed.balls import RECORD_KEY, BallFeed
from longstop.operators.actions import cached, run_concurrently, union_all
from longstop.operators.ordered import OrderedGroups, WindowStep, lead
from longstop.operators.sizing import get_task_count
from longstop.session import defaults
from longstop.sources import storage
from longstop.sources.revisions import VersionedTable
from longstop.sources.tables import empty_table
from longstop.streaming import runtime

Transform = Callable[[DataFrame], DataFrame]
Measures = Mapping[str, Callable[[str], Column]]

_SEEN_BITMAP_SCHEMA = schemas.make_schema(
    match_id=schemas.LONG, word=schemas.INT, bits=schemas.LONG
)
_BITMAP_WORD_KEY = ["match_id", "word"]
# A task that deduplicates and then sorts holds each row in two hash tables and a sorter, so it gets fewer rows.
_SIZE_MULTIPLIER = 3
# Stored ball keys compress so well that AQE would coalesce millions of rows into a single sort task.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass(frozen=True)
class LiveTable:
    """A stored table that is updated incrementally from a stream of ball records.

    ``contribute`` maps a batch's new balls, which have the record key and ``columns``, to rows of
    ``key`` and ``measures``. Each measure maps to the aggregate function that merges its values, such as
    sum or max. ``contribute_sent`` optionally adds rows from the raw batch, including duplicates.

    The totals are the output unless ``finish`` post-processes them. In that case ``regroup`` lists its
    grouping columns, and each batch writes the finalized rows of the affected groups. Set ``buckets``
    to hash-bucket the totals when a batch's keys are scattered across the table.
    """

    columns: tuple[str, ...]
    key: tuple[str, ...]
    measures: Measures
    contribute: Transform
    contribute_sent: Transform | None = None
    finish: Transform | None = None
    regroup: tuple[str, ...] = ()
    buckets: int = 0

    def start(
        self, records: DataFrame, output_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the query that maintains the table in ``output_dir``, resuming from its checkpoint if one exists."""
        input_df = records.select(*RECORD_KEY, *self.columns)
        return runtime.start(
            input_df,
            output_dir,
            lambda batch_df, batch_id: self._take_in(batch_df, batch_id, output_dir),
            every,
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table as of the last committed batch."""
        totals_table = self._totals(spark, output_dir)
        if not self.finish:
            return totals_table.read()
        schema = self.finish(empty_table(spark, totals_table.schema)).schema
        return _open_state_table(
            spark, output_dir, "finished", schema, self.regroup
        ).read()

    def _take_in(self, batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
        """Process one micro-batch. State is read as of the previous batch, so replays are idempotent."""
        spark = batch_df.sparkSession
        bitmap_table = _open_state_table(
            spark, output_dir, "counted", _SEEN_BITMAP_SCHEMA, _BITMAP_WORD_KEY
        )
        totals_table = self._totals(spark, output_dir)
        bitmap_words = _with_bitmap_position(batch_df).select(
            *_SEEN_BITMAP_SCHEMA.names
        )
        seen_bitmap = bitmap_table.lookup(
            bitmap_words.select(*_BITMAP_WORD_KEY).distinct(), batch_id - 1
        )
        if batch_id > 0:
            bitmap_words = bitmap_words.unionByName(seen_bitmap)
        run_concurrently(
            spark,
            lambda: self._store_finished(
                self._add(batch_df, seen_bitmap, totals_table, batch_id),
                batch_id,
                output_dir,
            ),
            lambda: bitmap_table.commit(
                batch_id,
                _aggregate_measures(bitmap_words, _BITMAP_WORD_KEY, {"bits": F.bit_or}),
            ),
        )

    def _add(
        self,
        batch_df: DataFrame,
        seen_bitmap: DataFrame,
        totals_table: VersionedTable,
        batch_id: int,
    ) -> DataFrame:
        """Merge the balls not in ``seen_bitmap`` into the totals and return the committed rows."""
        balls = BallFeed(batch_df).unordered(*self.columns)
        increments = self.contribute(
            _filter_unseen_records(balls, seen_bitmap) if batch_id > 0 else balls
        )
        if self.contribute_sent:
            increments = increments.unionByName(
                self.contribute_sent(batch_df), allowMissingColumns=True
            )
        increments = _aggregate_measures(increments, self.key, self.measures)
        if batch_id == 0:
            return totals_table.commit(batch_id, increments)
        with cached(increments):
            previous_totals = totals_table.lookup(
                increments.select(*(self.regroup or self.key)).distinct(), batch_id - 1
            )
            return totals_table.commit(
                batch_id,
                _aggregate_measures(
                    previous_totals.unionByName(increments), self.key, self.measures
                ),
            )

    def _store_finished(
        self, updated_totals: DataFrame, batch_id: int, output_dir: str
    ) -> None:
        if self.finish:
            output_df = self.finish(updated_totals)
            output_table = _open_state_table(
                updated_totals.sparkSession,
                output_dir,
                "finished",
                output_df.schema,
                self.regroup,
            )
            affected_keys = updated_totals.select(*self.regroup).distinct()
            output_table.commit(
                batch_id, output_df, replaced=affected_keys if batch_id > 0 else None
            )

    def _totals(self, spark: SparkSession, output_dir: str) -> VersionedTable:
        schema = _aggregate_measures(
            self.contribute(empty_table(spark, schemas.BALL_RECORDS)),
            self.key,
            self.measures,
        ).schema
        return _open_state_table(
            spark, output_dir, "totals", schema, self.key, self.buckets
        )


@dataclass(frozen=True, kw_only=True)
class BallByBallTable(LiveTable):
    """A live table that stores every ball, keyed by ``regroup`` (a group within a match) and ``ball_seq``.

    Each ball is stored with the ``running`` totals of its group's measures, so ``finish`` does not need
    to sort again. A single shuffle by group serves both deduplication and the running totals.
    """

    running: Mapping[str, WindowStep]

    def _add(
        self,
        batch_df: DataFrame,
        seen_bitmap: DataFrame,
        totals_table: VersionedTable,
        batch_id: int,
    ) -> DataFrame:
        if batch_id == 0:
            return self._rewrite_groups(batch_df, totals_table, batch_id)
        feed = BallFeed(batch_df)
        # Deduplicate first: an oversized match may be mostly duplicates, which the join would send to one task.
        records = feed.unordered(*self.columns) if feed.outsize_matches else batch_df
        with cached(seen_bitmap):
            # Materialize the bitmap so Spark knows its size and shuffles the records only if it can't broadcast it.
            seen_bitmap.count()
            with cached(
                _filter_unseen_records(records, seen_bitmap)
            ) as new_records, defaults(batch_df.sparkSession, _NO_COALESCE_CONF):
                return self._rewrite_groups(new_records, totals_table, batch_id)

    def _rewrite_groups(
        self, records: DataFrame, totals_table: VersionedTable, batch_id: int
    ) -> DataFrame:
        """Rewrite each group affected by the new ``records`` with both its new and existing balls."""
        affected_keys = self.contribute(records).select(*self.regroup)
        existing_dfs = (
            [totals_table.lookup(affected_keys.distinct(), batch_id - 1)]
            if batch_id > 0
            else []
        )
        group_keys = union_all(
            df.select(*self.regroup) for df in (affected_keys, *existing_dfs)
        )
        row_count, max_match_rows = (
            group_keys.groupBy("match_id")
            .count()
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        ordered_groups = OrderedGroups.measured(
            group_keys,
            self.regroup,
            ["ball_seq", *self.measures],
            at_most=max_match_rows,
        )
        if not ordered_groups.large:
            num_partitions = get_task_count(
                records.sparkSession, _SIZE_MULTIPLIER * row_count
            )
            records, *existing_dfs = (
                df.repartition(num_partitions, *self.regroup)
                for df in (records, *existing_dfs)
            )
        new_balls = self.contribute(BallFeed(records).unordered(*self.columns))
        balls = union_all(
            df.select(*self.key, *self.measures) for df in (new_balls, *existing_dfs)
        )
        return totals_table.commit(batch_id, self._with_running(balls, ordered_groups))

    def _with_running(
        self, balls: DataFrame, ordered_groups: OrderedGroups
    ) -> DataFrame:
        """Add running totals. Distinct records sharing a ``ball_seq`` count as one ball, so only the last gets them."""
        annotated = ordered_groups.annotate(
            balls, _next_seq=lead("ball_seq"), **self.running
        )
        is_last = ~F.col("_next_seq").eqNullSafe(F.col("ball_seq"))
        return annotated.select(
            *balls.columns,
            *(F.when(is_last, F.col(name)).alias(name) for name in self.running),
        )

    def _totals(self, spark: SparkSession, output_dir: str) -> VersionedTable:
        empty_df = empty_table(spark, super()._totals(spark, output_dir).schema)
        schema = self._with_running(
            empty_df,
            OrderedGroups.measured(empty_df, self.regroup, ["ball_seq"], at_most=0),
        ).schema
        return _open_state_table(spark, output_dir, "totals", schema, self.regroup)


def _open_state_table(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: StructType,
    key: Sequence[str],
    buckets: int = 0,
) -> VersionedTable:
    return VersionedTable(
        spark,
        storage.join(output_dir, name),
        schema,
        key,
        buckets=buckets,
        keeps_history=False,
    )


def _with_bitmap_position(records: DataFrame) -> DataFrame:
    """Add each record's position in its match's bitmap: the 64-bit ``word`` index and the single-bit mask ``bits``."""
    return records.withColumns(
        {
            "word": F.shiftright("ball_seq", 6),
            "bits": F.expr("shiftleft(1L, ball_seq & 63)"),
        }
    )


def _filter_unseen_records(records: DataFrame, seen_bitmap: DataFrame) -> DataFrame:
    """Return the records whose bit is not set in ``seen_bitmap``."""
    joined_df = _with_bitmap_position(records).join(
        seen_bitmap.withColumnRenamed("bits", "earlier"), _BITMAP_WORD_KEY, "left"
    )
    return joined_df.filter("earlier IS NULL OR earlier & bits = 0").select(
        *records.columns
    )


def _aggregate_measures(
    df: DataFrame, key: Sequence[str], measures: Measures
) -> DataFrame:
    return df.groupBy(*key).agg(
        *(agg_func(name).alias(name) for name, agg_func in measures.items())
    )
