"""Near-duplicate detection using SimHash, with an exact Hamming distance search over fingerprints.

Each fingerprint is embedded as the bit counts of its segments. Flipping a bit changes one count by one, so the
Manhattan distance between embeddings is a lower bound on the Hamming distance. Embeddings within distance d differ
in at most d coordinates. With the coordinates split into d + k groups and one grid per combination of k groups,
they therefore share a cell in at least one grid. Candidate pairs in a cell are filtered by Manhattan distance, then
verified by Hamming distance. Every k finds the same pairs; k grows with the corpus just enough to keep false
candidates rare.

Fingerprints are deduplicated before the search. Skewed cells are split into tiles that are compared in separate
tasks, and each task emits only spanning edges. This preserves connectivity without any task holding a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from longstop.llm.batches import with_derived_columns, make_text_derived_column
from longstop.llm.corpus import (
    nest_with_key,
    broadcast_if_small,
    document_key,
    deduplicate_by_key,
)
from longstop.operators.graphs import connected_components
from longstop.operators.joins import salted_join
from longstop.sources.storage import Checkpoints, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_POINTS = 256
LINKS_PER_TASK = 1_000_000

_SEGMENT_BITS = 2
# Probability that two random segments have the same bit count.
_EQUAL_BY_CHANCE = 3 / 8
_STRANGERS_PER_CELL = 32
_MOST_GRIDS = 256
_HASHES_AT_ONCE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, the ``kept`` flag and ``key`` for every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge. Each connected component is identified by
    its smallest id, which is the document kept. Null ids sort last. Texts without words have fingerprint 0 and are
    matched like any other. Duplicate rows get the same result.
    """
    fingerprint_col = make_text_derived_column(
        "fingerprint", "long", lambda text: fingerprint(text, shingle_words)
    )
    fingerprints = materialize(
        with_derived_columns(
            docs.select(document_key().alias("key"), "text"),
            fingerprint_col,
            drop=["text"],
        ),
        "prints",
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("is_unnamed"), "key")
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "points",
    )

    roots = link_fingerprints(points.select("fingerprint"), max_distance).toDF(
        "fingerprint", "root"
    )
    members = points.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members = materialize(members, "members")
    canonical_keys = materialize(
        members.groupBy("root").agg(F.min("first")["key"].alias("head")), "heads"
    )
    canonical_lookup = salted_join(
        members.drop("first"), canonical_keys, ["root"]
    ).drop("root")
    return salted_join(fingerprints, canonical_lookup, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
        (F.col("key") == F.col("head")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy("key", "kept").agg(F.count("*").alias("found"))
    return deduplicate_by_key(nest_with_key(docs, document_key()), key_counts)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than a shingle counts as one.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, num_hashes = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _HASHES_AT_ONCE), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(chunk)
    return np.packbits(2 * bit_counts > num_hashes).view(np.int64).item()


def link_fingerprints(
    points: DataFrame,
    max_distance: int,
    tile_points: int = TILE_POINTS,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Cluster distinct fingerprints and return ``(node, root)`` for non-root nodes. The root is the cluster minimum."""
    partition_cols = "cell", "tile_pair"
    grid_masks = build_grid_masks(max_distance, points.count())
    partitioned = (
        _assign_tile_pairs(points, grid_masks, tile_points)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            edges
            for rows in _rebatch_by_tile_pair(batches)
            for edges in _find_close_pairs(rows, max_distance)
        )
        return _reduce_to_spanning_edges(edge_batches, links_per_task)

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_to_spanning_edges(
            (np.array(batch.columns) for batch in batches), links_per_task
        )

    schema = "node long, root long"
    embeddings = partitioned.select(
        *partition_cols, "fingerprint", embedding(F.col("fingerprint"))
    )
    edges, metrics = Checkpoints(points.sparkSession, "links").save_and_measure(
        embeddings.mapInArrow(find_edges, schema).distinct(), rows=F.count("*")
    )
    # Merge components within each task first to reduce the work of the global connected components passes.
    coalesced_edges = edges.coalesce(metrics["rows"] // links_per_task + 1)
    return connected_components(coalesced_edges.mapInArrow(reduce_edges, schema))


def embedding(bits: Column) -> Column:
    """Replace each two-bit segment with its unary-encoded bit count.

    With this encoding, the Manhattan distance between two embeddings is the bit count of their XOR.
    """
    low_bit_mask = sum(1 << start for start in range(0, 64, _SEGMENT_BITS))
    low = bits.bitwiseAND(low_bit_mask)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(low_bit_mask)
    return (
        F.shiftleft(low.bitwiseAND(high), 1)
        .bitwiseOR(low)
        .bitwiseOR(high)
        .alias("embedding")
    )


def build_grid_masks(max_distance: int, num_points: int) -> list[int]:
    """Return one signed bitmask per grid, selecting that grid's coordinates from the embedding.

    Finer grids have fewer points per cell, but more grids are needed: at distance 3, ten for a million points and
    56 for ten billion.
    """
    starts = range(0, 64, _SEGMENT_BITS)

    def is_too_coarse(groups_per_grid: int) -> bool:
        num_coordinates = (
            len(starts) * groups_per_grid / (groups_per_grid + max_distance)
        )
        return num_points * _EQUAL_BY_CHANCE**num_coordinates > _STRANGERS_PER_CELL

    # With one group per grid, the most likely cell alone would hold one in every few hundred points.
    groups_per_grid = 2
    while (
        is_too_coarse(groups_per_grid)
        and 1 < comb(groups_per_grid + 1 + max_distance, max_distance) <= _MOST_GRIDS
    ):
        groups_per_grid += 1
    group_masks = [0] * (groups_per_grid + max_distance)
    for index, start in enumerate(starts):
        group_masks[index % len(group_masks)] |= ((1 << _SEGMENT_BITS) - 1) << start
    masks = [sum(subset) for subset in combinations(group_masks, groups_per_grid)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tile_pairs(
    points: DataFrame, grid_masks: list[int], tile_points: int
) -> DataFrame:
    """Assign each point a cell in every grid. In skewed cells, replicate it to each tile pair that includes its tile.

    For very large cells, tile size grows with the square root of cell size to limit both task size and replication.
    """
    masks = points.select("fingerprint", F.explode(F.lit(grid_masks)).alias("mask"))
    cell = F.xxhash64("mask", embedding(F.col("fingerprint")).bitwiseAND(F.col("mask")))
    cells = masks.select(cell.alias("cell"), "fingerprint")
    uncapped_tiles = F.count("*") / tile_points
    tile_counts = cells.groupBy("cell").agg(
        F.ceil(F.least(uncapped_tiles, 4 * F.sqrt(uncapped_tiles))).alias("tiles")
    )
    skewed_cells, metrics = Checkpoints(points.sparkSession, "cells").save_and_measure(
        tile_counts.filter("tiles > 1"), rows=F.count("*")
    )
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles")
    other_tile = F.col("other")
    tile_pair = F.least(tile, other_tile) * F.col("tiles") + F.greatest(
        tile, other_tile
    )
    return (
        cells.join(broadcast_if_small(skewed_cells, metrics["rows"]), "cell", "left")
        .fillna(1, ["tiles"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("cell", tile_pair.alias("tile_pair"), "fingerprint")
    )


def _rebatch_by_tile_pair(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into arrays of columns so that no tile pair spans two batches."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffer, np.array(batch.columns)])
        is_last_group = (rows[:2] == rows[:2, -1:]).all(axis=0)
        yield rows[:, ~is_last_group]
        buffer = rows[:, is_last_group]
    yield buffer


def _find_close_pairs(rows: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield pairs within ``max_distance`` in each cell and tile pair, comparing sorted rows at increasing offsets."""
    cell, tile_pair, fingerprints, embeddings = rows
    left = np.arange(len(cell))
    for offset in count(1):
        left = left[left + offset < len(cell)]
        left = left[
            (cell[left] == cell[left + offset])
            & (tile_pair[left] == tile_pair[left + offset])
        ]
        if not len(left):
            return
        candidates = left[
            _hamming_distance(embeddings[left], embeddings[left + offset])
            <= max_distance
        ]
        verified = candidates[
            _hamming_distance(
                fingerprints[candidates], fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        yield np.array([fingerprints[verified], fingerprints[verified + offset]])


def _hamming_distance(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.bitwise_count((first ^ second).view(np.uint64))


def _reduce_to_spanning_edges(
    edge_batches: Iterable[np.ndarray], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges that preserve connectivity, buffering about ``flush_threshold`` edges at a time."""
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= flush_threshold:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each non-root node to the smallest node in its component, using tree hooking and pointer jumping."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
