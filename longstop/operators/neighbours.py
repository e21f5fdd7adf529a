"""Approximate nearest neighbour search for low-dimensional points with integer coordinates.

Points are sorted along several randomly rotated and shifted space-filling curves (Z-order), and
each curve is split into equal-sized blocks. Nearby points share a block on most curves, so searching
each block independently finds nearly all true neighbours. The cost grows linearly rather than
quadratically with the number of points, and dense regions do not cause task skew.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from longstop.operators.joins import salted_join
from longstop.operators.numbering import number_rows
from longstop.sources.storage import materialize


def nearest_neighbours(
    points: DataFrame, k: int, num_curves: int = 6, block_rows: int = 512
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours of each ``(id, point)`` as ``(id, place, neighbour, distance)``.

    Distances are exact and Euclidean, with ties broken by the smaller ID. Identical points always match
    each other. Increasing ``num_curves`` or ``block_rows`` improves recall.
    """
    points = materialize(points, "points")
    # Fetch one extra candidate, because the self-match is removed at the end.
    num_candidates = k + 1
    distinct_points = materialize(
        _group_identical_points(points, num_candidates), "sites"
    )
    num_distinct = distinct_points.count()
    num_blocks = max(1, num_distinct // max(block_rows, num_candidates))
    replicated = distinct_points.withColumn(
        "line", F.explode(F.sequence(F.lit(1), F.lit(num_curves)))
    )
    keyed = replicated.withColumn("key", _z_order_key("line", "point"))
    position = (F.col("position") - 1) % max(num_distinct, 1)
    candidates = (
        number_rows(keyed, ["line", "key", "point"], "position")
        .select(
            "line",
            F.floor(position / max(num_distinct, 1) * num_blocks).alias("block"),
            "point",
            "ids",
        )
        # The search is CPU-heavy for its input size, so set the partition count explicitly to prevent AQE coalescing.
        .repartition(
            int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "line",
            "block",
        )
        .groupBy("line", "block")
        .applyInPandas(
            _make_block_search(num_candidates),
            "point array<long>, distances array<double>, neighbours array<string>",
        )
    )
    merged = F.array_distinct(
        F.flatten(F.collect_list(F.arrays_zip("distances", "neighbours")))
    )
    nearest = candidates.groupBy("point").agg(
        F.slice(F.sort_array(merged), 1, num_candidates).alias("nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda entry: entry["neighbours"] != F.col("id")), 1, k
    )
    return (
        salted_join(points, nearest, ["point"])
        .select("id", F.posexplode(neighbours).alias("index", "entry"))
        .select(
            "id",
            (F.col("index") + 1).alias("place"),
            "entry.neighbours",
            "entry.distances",
        )
        .toDF("id", "place", "neighbour", "distance")
    )


def _group_identical_points(points: DataFrame, max_ids: int) -> DataFrame:
    """Deduplicate points, collecting the smallest ``max_ids`` IDs of each. Larger IDs would always lose the tie-break."""
    # Spark pushes the rank limit down into each task before the shuffle.
    ranked = points.withColumn(
        "rank", F.row_number().over(Window.partitionBy("point").orderBy("id"))
    )
    return (
        ranked.where(F.col("rank") <= max_ids)
        .groupBy("point")
        .agg(F.collect_list("id").alias("ids"))
    )


# The UDFs are nested so that they are pickled by value and executors don't need this package installed.


def _z_order_key(curve_col: str, point_col: str) -> Column:
    @F.pandas_udf("binary")
    def encode_z_order(curve_ids: pd.Series, points: pd.Series) -> pd.Series:
        coordinates = np.stack(points).astype(float)
        num_rows, num_dims = coordinates.shape
        for seed in curve_ids.unique():
            rng = np.random.default_rng(seed)
            mask = (curve_ids == seed).to_numpy()
            rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
            coordinates[mask] = coordinates[mask] @ rotation + rng.uniform(
                2**30, 3 * 2**30, num_dims
            )
        coordinate_bytes = (
            coordinates.clip(0, 2**32 - 1)
            .astype(">u4")
            .view(np.uint8)
            .reshape(num_rows, num_dims, 4)
        )
        interleaved = (
            np.unpackbits(coordinate_bytes, axis=2)
            .transpose(0, 2, 1)
            .reshape(num_rows, -1)
        )
        return pd.Series([row.tobytes() for row in np.packbits(interleaved, axis=1)])

    return encode_z_order(curve_col, point_col)


def _make_block_search(num_candidates: int):
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        coordinates = np.stack(block["point"]).astype(float)
        candidates = block["ids"].explode().sort_values()
        ids = candidates.to_numpy()
        candidate_coordinates = coordinates[candidates.index]
        squared_distances = np.zeros((len(coordinates), len(candidate_coordinates)))
        for query_values, candidate_values in zip(
            coordinates.T, candidate_coordinates.T
        ):
            squared_distances += (query_values[:, None] - candidate_values) ** 2
        nearest_idx = np.empty((len(coordinates), min(num_candidates, len(ids))), int)
        # For small k, repeatedly masking the minimum is faster than sorting, and argmin breaks ties by the smaller ID.
        for rank in range(nearest_idx.shape[1]):
            nearest_idx[:, rank] = squared_distances.argmin(axis=1)
            squared_distances[np.arange(len(nearest_idx)), nearest_idx[:, rank]] = (
                np.inf
            )
        distances = np.linalg.norm(
            coordinates[:, None] - candidate_coordinates[nearest_idx], axis=2
        )
        return pd.DataFrame(
            {
                "point": block["point"],
                "distances": list(distances),
                "neighbours": list(ids[nearest_idx]),
            }
        )

    return search_block
