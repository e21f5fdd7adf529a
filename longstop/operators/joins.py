"""Joins optimised for skewed keys and wide rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It misses
the common case of joining a DataFrame to its own aggregate, which is already partitioned by the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.operators.groups import group_limit, large_groups

_MAX_SALTS = 10_000
_BITMAP_WORDS = 1 << 22


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting hot keys. Supports inner, left, semi and anti joins.

    Hot keys are detected from ``sized_by`` (a cheaper table with a similar key distribution) if given,
    otherwise from ``df``. With no hot keys, this is a plain join. The salt is a hash of the row, so
    partitioning is deterministic across task retries.
    """
    hot_keys = large_groups(df if sized_by is None else sized_by, *keys)
    if not hot_keys:
        return df.join(lookup, keys, how)
    salt_count = F.least(
        F.ceil(F.col("_size") / group_limit(df.sparkSession)), F.lit(_MAX_SALTS)
    ).alias("_salts")

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(hot_keys.sizes.select(*keys, salt_count), keys, "left").fillna(
            1, ["_salts"]
        )

    salted_df = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), "_salts")
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_df.join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Keep rows whose sequential ID in ``id_col`` is in ``ids``, prefiltering so few unmatched wide rows are shuffled."""
    candidates, _ = split_by_ids(df, ids, id_col)
    return candidates.join(ids, id_col, "left_semi")


def split_by_ids(
    df: DataFrame, ids: DataFrame, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose sequential ID in ``id_col`` may be in ``ids`` and rows whose ID definitely is not.

    Broadcasts a bitmap of at most ``_BITMAP_WORDS`` words to avoid shuffling ``df``. False positives are
    possible: IDs about 268 million apart share a bit, and null or non-numeric IDs map to the bit for 0.
    """
    id_expr = f"coalesce(try_cast({id_col} AS long), 0)"
    word_index = F.expr(f"pmod({id_expr} >> 6, {_BITMAP_WORDS})")
    bit_mask = F.expr(f"1L << int({id_expr} & 63)")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == bitmap["_word"]) & (
        bit_mask.bitwiseAND(bitmap["_bits"]) != 0
    )
    return tuple(
        df.join(F.broadcast(bitmap), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )
