"""Shard rows along a Hilbert curve over several columns, so that a filter on any of them skips most files.

Each dimension is quantised into equal-frequency bins. Rows are sorted by the Hilbert index of their cell and split
into contiguous ranges. The curve preserves locality, so each shard covers a narrow range of values in every
dimension. Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from longstop.llm.corpus import nest_with_key
from longstop.llm.expressions import count_at_most, let
from longstop.llm.offsets import with_offsets
from longstop.operators.actions import run_concurrently
from longstop.sources.storage import Checkpoints

LEVEL_BITS = 8

_SHARD_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = LEVEL_BITS,
    size: str | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position within its shard.

    Shard row counts differ by at most one, regardless of how many rows share a cell. Dimensions can be string,
    numeric or temporal columns, and nulls sort first. Rows within a cell are ordered deterministically by a hash of
    ``doc_id``, which may be null. Duplicate rows each get their own slot.

    Only the id and dimension columns are read to compute the partition boundaries and row offsets. Full rows are
    then shuffled once, into their range partition. Long texts may cluster on one part of the curve and cause skew,
    so if a ``size`` column is given, partitions are balanced by size instead of row count.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Sharding needs at least one shard, and a curve index of 1 to 63 bits."
        )
    spark = rows.sparkSession
    coordinates = run_concurrently(
        spark, *(partial(quantised, rows, name, bits) for name in dimensions)
    )
    sort_key = F.array(hilbert_index(coordinates, bits), F.xxhash64("doc_id"))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = _compute_quantile_bins(rows, sort_key, num_partitions, size)
    offsets = list(accumulate((partition.rows for partition in partitions), initial=0))
    total_rows = offsets[-1] or 1

    window = Window.partitionBy("stretch").orderBy("key", F.xxhash64(F.to_json("row")))
    partition_offset = F.get(F.lit(offsets), "stretch").cast("long")
    sharded_df = (
        nest_with_key(rows, sort_key)
        .withColumn(
            "stretch",
            count_at_most(
                [partition.least for partition in partitions[1:]], F.col("key")
            ),
        )
        .repartitionById(num_partitions, "stretch")
        .withColumn("place", partition_offset + F.row_number().over(window) - 1)
        .withColumn("shard", F.expr(f"int(place * {num_shards} div {total_rows})"))
    )
    slot = F.expr(
        f"place - (shard * {total_rows}L + {num_shards - 1}) div {num_shards}"
    ).alias("slot")
    input_columns = (
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in _SHARD_COLUMNS
    )
    return sharded_df.select(
        *input_columns, F.col("key")[0].alias("curve_index"), "shard", slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` as a new Parquet dataset partitioned by shard, and read it back.

    Each task writes its own partition, so a large shard spans multiple files, each a contiguous range of the curve.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension min/max statistics, which readers use for pruning."""
    agg_funcs = {"min": F.min, "max": F.max}
    bounds = (
        func(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, func in agg_funcs.items()
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def quantised(rows: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value of ``dimension`` to a bin in ``[0, 2 ** bits)`` by its exact midpoint percentile rank."""
    bins = [
        bin_
        for bin_ in _compute_quantile_bins(rows, F.col(dimension), 1 << bits)
        if bin_.least is not None
    ]
    bin_index = count_at_most([bin_.least for bin_ in bins], F.col(dimension))
    return F.get(F.lit([0, *(bin_.part for bin_ in bins)]), bin_index)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute a cell's Hilbert index using Skilling's method ("Programming the Hilbert curve", 2004).

    Starting from the most significant bit, the lower bits are inverted or swapped to match the orientation of their
    sub-cube. Interleaving the resulting bits gives the Gray code of the index.
    """
    num_axes = len(coordinates)
    steps = F.sequence(F.lit(0), F.lit(bits * num_axes - 1))
    masks = F.lit(
        [1 << bit for bit in reversed(range(bits)) for _ in range(num_axes)]
    ).cast("array<long>")

    def is_bit_set(cell: Column, step: Column) -> Column:
        return cell[step % num_axes].bitwiseAND(masks[step]) != 0

    def reorient(cell: Column, step: Column) -> Column:
        axis, low_mask = step % num_axes, masks[step] - 1
        swap_mask = cell[0].bitwiseXOR(cell[axis]).bitwiseAND(low_mask)
        inverted = F.transform(
            cell, lambda x, i: F.when(i == 0, x.bitwiseXOR(low_mask)).otherwise(x)
        )
        swapped = F.transform(
            cell,
            lambda x, i: F.when(
                (i == 0) | (i == axis), x.bitwiseXOR(swap_mask)
            ).otherwise(x),
        )
        return F.when(is_bit_set(cell, step), inverted).otherwise(swapped)

    def decode_gray_code(cell: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + (index + is_bit_set(cell, step).cast("long")) % 2

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    return let(
        F.aggregate(steps, F.array(*coordinates).cast("array<long>"), reorient),
        decode_gray_code,
    )


def _compute_quantile_bins(
    rows: DataFrame, value: Column, num_bins: int, size: str | None = None
) -> list[Row]:
    """Split the sorted values into at most ``num_bins`` bins, balanced by row count or by ``size`` if given.

    Equal values share a bin. Each result holds the bin index (``part``), minimum (``least``) and row count (``rows``).
    """
    weight = F.greatest(F.col(size).try_cast("int"), F.lit(1)) if size else F.lit(1)
    by_value = rows.select(value.alias("value"), weight.alias("weight")).groupBy(
        "value"
    )
    counts_df, metrics = Checkpoints(rows.sparkSession, "values").save_and_measure(
        by_value.agg(F.count("*").alias("rows"), F.sum("weight").alias("weight")),
        weight=F.sum("weight"),
    )
    bin_index = F.floor(
        (F.col("offset") + F.col("weight") / 2) / (metrics["weight"] or 1) * num_bins
    ).alias("part")
    by_bin = with_offsets(counts_df, ["value"], F.col("weight")).groupBy(bin_index)
    return sorted(
        by_bin.agg(F.min("value").alias("least"), F.sum("rows").alias("rows")).collect()
    )
