"""Test SimHash near-duplicate detection against brute-force pairwise comparison."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from longstop.llm import corpus, queries, simhash
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    assert_extra_columns_preserved,
    make_document,
    make_documents_df,
    generate_prose,
    read_texts,
    make_invalid_documents,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        format(xxh64_intdigest(shingle.encode(), 42), "064b") for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def components(fingerprints, max_distance):
    """Map each ID to the smallest ID in its connected component, linking fingerprints by Hamming distance."""
    roots = {}
    for start in sorted(fingerprints):
        frontier = [] if start in roots else [start]
        while frontier:
            node = frontier.pop()
            neighbors = (
                i
                for i, bits in fingerprints.items()
                if (bits ^ fingerprints[node]).bit_count() <= max_distance
            )
            unvisited = [neighbor for neighbor in neighbors if neighbor not in roots]
            roots |= dict.fromkeys(unvisited, start)
            frontier += unvisited
    return roots


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_texts(corpus_dir).items()
    }
    roots = components(fingerprints, 3)
    expected = [
        (doc_id, f"{bits:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_embedding_preserves_manhattan_distance_of_segment_popcounts(spark):
    rng = random.Random(0)
    pairs = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(50)]
    pairs_df = spark.createDataFrame(
        [(to_signed_int64(a), to_signed_int64(b)) for a, b in pairs], "a long, b long"
    )
    distances_df = pairs_df.select(
        F.bit_count(
            simhash.embedding(F.col("a")).bitwiseXOR(simhash.embedding(F.col("b")))
        )
    )
    assert [row[0] for row in distances_df.collect()] == [
        sum(
            abs((a >> shift & 3).bit_count() - (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        for a, b in pairs
    ]


@pytest.mark.parametrize(
    "points, grids", [(0, 10), (10**6, 10), (10**8, 20), (10**10, 56), (10**15, 220)]
)
def test_any_three_bit_flips_are_ignored_by_at_least_one_grid_mask(points, grids):
    masks = simhash.build_grid_masks(3, points)
    assert len(masks) == grids and simhash.build_grid_masks(0, points) == [-1]
    for positions in itertools.combinations(range(64), 3):
        flips = sum(1 << position for position in positions)
        assert any(not mask & flips for mask in masks)


@pytest.mark.parametrize(
    "max_distance, tile_points, links_per_task", [(3, 20, 100), (5, 256, 10**6)]
)
def test_finds_components_in_chains_and_dense_clusters(
    spark, configure, monkeypatch, max_distance, tile_points, links_per_task
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(simhash, "_STRANGERS_PER_CELL", 0.001)
    rng = random.Random(max_distance)

    def flip_random_bits(bits, count, width=64):
        return bits ^ sum(1 << position for position in rng.sample(range(width), count))

    chain, cluster_center = [0], rng.getrandbits(64)
    for _ in range(200):
        chain.append(flip_random_bits(chain[-1], max_distance + (rng.random() < 0.2)))
    # The last two fingerprints have identical embeddings but a large Hamming distance.
    points = {
        *chain,
        *(flip_random_bits(cluster_center, 4, width=30) for _ in range(300)),
        int("01" * 32, 2),
        int("10" * 32, 2),
    }
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(bits),) for bits in points], "fingerprint long"
    )
    roots = components({to_signed_int64(bits): bits for bits in points}, max_distance)
    links_df = simhash.link_fingerprints(
        fingerprints_df, max_distance, tile_points, links_per_task
    )
    assert_same_rows(
        links_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_prose(random.Random(2), 5000)
    rows = [
        *make_invalid_documents(),
        make_document(9, long_text),
        make_document(8, long_text.upper() + " again"),
        make_document(4, " "),
    ]
    deduped_df = simhash.drop_near_duplicates(
        make_documents_df(spark, rows, clashing=True)
    )
    assert_extra_columns_preserved(deduped_df)
    assert_same_rows(
        deduped_df.select("doc_id"), [(1,), (2,), (2,), (None,), (3,), (8,)]
    )
