"""Stratified sampling of whole matches, to build a smaller archive for experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.functions.cricket import match_year
from longstop.operators.ordered import OrderedGroups, place

STRATIFY_COLUMNS = ["match_year", "is_dls"]


def sample_matches_stratified(
    matches: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / downsample_factor)`` matches per year and DLS flag.

    The matches with the lowest id hashes are selected, so the sample is deterministic for a given
    seed and independent of the storage layout. Adds ``match_year`` and ``stratum_size`` columns.
    """
    matches_with_year = matches.withColumn("match_year", match_year("date"))
    stratum_sizes = matches_with_year.groupBy(*STRATIFY_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    hash_order = OrderedGroups.measured(
        matches_with_year,
        STRATIFY_COLUMNS,
        [F.xxhash64(F.lit(seed), "match_id"), "match_id"],
    )
    # Safe to broadcast: there are at most two strata per calendar year.
    ranked = hash_order.annotate(matches_with_year, lot=place()).join(
        F.broadcast(stratum_sizes), STRATIFY_COLUMNS
    )
    return ranked.filter(
        (F.col("lot") - 1) * downsample_factor < F.col("stratum_size")
    ).drop("lot")
