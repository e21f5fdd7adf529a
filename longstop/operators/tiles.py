"""2D edge partitioning, so iterative jobs can join new node values without reshuffling the edges.

A regular join reshuffles all edges once the values are too large to broadcast. Here the edges are
partitioned once into a square grid of tiles, by the hash of each endpoint, and cached on the
executors. A node's edges then fall in one row or column of the grid. Its value is replicated only
to those tiles, and a per-node sum receives at most one partial aggregate from each. This also
distributes the edges of high-degree nodes across tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstop.operators.actions import cached
from longstop.operators.sizing import get_task_count

# Edge rows are narrow and sorted only once, so a task can handle more of them. Fewer tiles mean less value replication.
_EDGES_PER_ROW = 4


@dataclass(frozen=True)
class TiledEdges:
    """Edges (``links``) with endpoint columns ``ends``, partitioned into a ``side`` by ``side`` grid."""

    links: DataFrame
    ends: tuple[str, str]
    side: int

    def join(self, node_values: DataFrame, join_key: str) -> DataFrame:
        """Inner join the edges to ``node_values`` on one of the endpoint columns, shuffling only the values."""
        bucket_stride, replica_stride = (
            (self.side, 1) if join_key == self.ends[0] else (1, self.side)
        )
        first_tile = _hash_bucket(join_key, self.side) * bucket_stride
        tile_ids = F.sequence(
            first_tile,
            first_tile + (self.side - 1) * replica_stride,
            F.lit(replica_stride),
        )
        replicated_values = node_values.withColumn(
            "_tile", F.explode(tile_ids)
        ).repartitionById(self.side**2, "_tile")
        return self.links.join(
            replicated_values.hint("merge"), ["_tile", join_key]
        ).drop("_tile")


@contextmanager
def tiled(links: DataFrame, first: str, second: str) -> Iterator[TiledEdges]:
    """Partition ``links`` into tiles and cache them within the context, pre-sorted for joins on ``first``."""
    grid_size = ceil(
        sqrt(get_task_count(links.sparkSession, links.count() // _EDGES_PER_ROW))
    )
    tiled_df = links.withColumn(
        "_tile",
        _hash_bucket(first, grid_size) * grid_size + _hash_bucket(second, grid_size),
    )
    with cached(
        tiled_df.repartitionById(grid_size**2, "_tile").sortWithinPartitions(
            "_tile", first
        )
    ) as cached_df:
        # Spark only knows a cached table's partitioning and sort order once the cache is materialized.
        cached_df.count()
        yield TiledEdges(cached_df, (first, second), grid_size)


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")
