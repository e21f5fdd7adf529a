"""Skew-tolerant window functions (running totals, lag and lead) over ordered groups of any size.

A window function processes each group in a single task, which fails when one team or player
accounts for much of a large table. ``OrderedGroups`` uses a regular window for groups known to be
small. The remaining rows are globally sorted and split into equal-sized blocks. Each block is
processed independently, using a few rows replicated from adjacent blocks and the totals of the
preceding blocks. Both strategies produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from longstop.operators.groups import LargeGroups, group_limit, large_groups
from longstop.operators.joins import salted_join
from longstop.operators.numbering import number_rows


@dataclass(frozen=True)
class WindowStep:
    """A window calculation over ``value``, with the number of preceding and following rows it needs."""

    value: Column
    evaluate: Callable[[Column, WindowSpec], Column]
    looks_back: int = 0
    looks_ahead: int = 0
    is_cumulative: bool = False
    whole_group: Callable[[Column], Column] | None = None


def running_sum(value: Column | str, data_type: str = "long") -> WindowStep:
    """Sum an integer or boolean, cast to SQL type ``data_type``, over the current and all preceding rows."""
    return WindowStep(
        _summand(value, data_type),
        lambda v, window: _cumulative_sum(v, window, 0),
        is_cumulative=True,
    )


def exclusive_running_sum(value: Column | str) -> WindowStep:
    """Sum an integer or boolean over all preceding rows, excluding the current row."""
    return WindowStep(
        _summand(value),
        lambda v, window: _cumulative_sum(v, window, -1),
        is_cumulative=True,
    )


def trailing_sum(
    count: int, value: Column | str, data_type: str = "long"
) -> WindowStep:
    """Sum an integer or boolean, cast to SQL type ``data_type``, over the ``count`` rows before the current row."""

    def evaluate(v: Column, window: WindowSpec) -> Column:
        # Subtract running sums: Spark updates them incrementally, but recomputes a sliding frame for every row.
        return _cumulative_sum(v, window, -1) - _cumulative_sum(v, window, -count - 1)

    return WindowStep(_summand(value, data_type), evaluate, looks_back=count)


def place() -> WindowStep:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def previous(value: Column | str, offset: int = 1) -> WindowStep:
    """Return the value ``offset`` rows earlier in the group (lag), or null if there is no such row."""
    return WindowStep(
        _to_column(value),
        lambda v, window: F.lag(v, offset).over(window),
        looks_back=offset,
    )


def lead(value: Column | str) -> WindowStep:
    """Return the next row's value, or null for the last row of a group."""
    return WindowStep(
        _to_column(value), lambda v, window: F.lead(v).over(window), looks_ahead=1
    )


def group_aggregate(
    aggregate: Callable[[Column], Column], value: Column | str
) -> WindowStep:
    """Apply an aggregate, such as sum or min, over all rows of the group."""

    def evaluate(v: Column, window: WindowSpec) -> Column:
        return aggregate(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowStep(_to_column(value), evaluate, whole_group=aggregate)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted within each group by ``order``, which must not have ties.

    ``large`` identifies, by some or all of the keys, the groups that may be too large for a single task.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    large: LargeGroups

    @classmethod
    def measured(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        at_most: int | None = None,
    ) -> OrderedGroups:
        """Create an instance from the group sizes in ``rows``, valid for any table with no more rows per key.

        Counting is skipped if ``at_most``, a known upper bound on group size, fits in a single task.
        """
        fits_in_one_task = at_most is not None and at_most <= group_limit(
            rows.sparkSession
        )
        return cls(
            keys,
            order,
            LargeGroups() if fits_in_one_task else large_groups(rows, *keys),
        )

    def annotate(self, rows: DataFrame, **steps: WindowStep) -> DataFrame:
        """Add one column for each window step."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        window_columns = {
            name: step.evaluate(step.value, window) for name, step in steps.items()
        }
        if not self.large:
            return rows.withColumns(window_columns)
        regular_df, skewed_df = self.large.split(rows)
        return regular_df.withColumns(window_columns).unionByName(
            self._annotate_in_blocks(skewed_df, steps)
        )

    def number_stretches(
        self, rows: DataFrame, value: str, name: str, **steps: WindowStep
    ) -> DataFrame:
        """Number each group's streaks of equal ``value`` from 1 (gaps and islands), and apply any extra steps."""
        value_struct = F.struct(value)
        lagged_df = self.annotate(rows, _previous=previous(value_struct), **steps)
        is_streak_start = ~value_struct.eqNullSafe(F.col("_previous"))
        return self.annotate(lagged_df, **{name: running_sum(is_streak_start)}).drop(
            "_previous"
        )

    def _annotate_in_blocks(
        self, rows: DataFrame, steps: dict[str, WindowStep]
    ) -> DataFrame:
        lookback = max(step.looks_back for step in steps.values())
        lookahead = max(step.looks_ahead for step in steps.values())
        # The square root keeps the number of blocks per group from outgrowing the block size.
        block_size = max(
            group_limit(rows.sparkSession),
            isqrt(self.large.largest),
            lookback,
            lookahead,
        )

        def get_block_id(offset: int) -> Column:
            return F.expr(f"(_position + {offset}) div {block_size}")

        input_df = rows.withColumns({name: step.value for name, step in steps.items()})
        numbered_df = number_rows(input_df, [*self.keys, *self.order], "_position")
        is_original_row = F.col("_block") == get_block_id(0)
        window = Window.partitionBy(*self.keys, "_block").orderBy("_position")
        window_columns = {
            name: step.evaluate(
                (
                    F.when(is_original_row, F.col(name))
                    if step.is_cumulative
                    else F.col(name)
                ),
                window,
            )
            for name, step in steps.items()
        }
        result = (
            numbered_df.withColumn(
                "_block",
                F.explode(F.sequence(get_block_id(-lookahead), get_block_id(lookback))),
            )
            .withColumns(window_columns)
            .filter(is_original_row)
        )
        cumulative_columns = [
            name for name, step in steps.items() if step.is_cumulative
        ]
        if cumulative_columns:
            prefix_sums = self._carried(
                numbered_df.withColumn("_block", get_block_id(0)), cumulative_columns
            )
            result = result.join(
                prefix_sums, [*self.keys, "_block"], "left"
            ).withColumns(
                {
                    name: F.col(name) + _null_to_zero(F.col("_carried")[name])
                    for name in cumulative_columns
                }
            )
        agg_exprs = {
            name: step.whole_group(F.col(name)).alias(name)
            for name, step in steps.items()
            if step.whole_group
        }
        if agg_exprs:
            aggregated_df = numbered_df.groupBy(*self.keys).agg(*agg_exprs.values())
            result = salted_join(
                result.drop(*agg_exprs),
                aggregated_df,
                list(self.keys),
                sized_by=numbered_df,
            )
        return result.select(*input_df.columns)

    def _carried(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Return each group's running totals at the start of every block after its first."""
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_totals = df.groupBy(*self.keys, "_block").agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        prefix_sums = F.struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in columns)
        ).alias("_carried")
        return block_totals.select(*self.keys, "_block", prefix_sums).filter(
            F.col("_carried")[columns[0]].isNotNull()
        )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _summand(value: Column | str, data_type: str = "long") -> Column:
    return _null_to_zero(_to_column(value).cast(data_type))


def _null_to_zero(column: Column) -> Column:
    return F.coalesce(column, F.lit(0))


def _cumulative_sum(value: Column, window: WindowSpec, frame_end: int) -> Column:
    return _null_to_zero(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, frame_end))
    )
