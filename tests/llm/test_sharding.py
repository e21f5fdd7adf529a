"""Test Hilbert sharding: curve indexing, balanced row counts and data skipping."""

import math
import zlib
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from longstop.llm import queries, sharding
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    read_texts,
    make_invalid_documents,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


def test_assigns_all_documents_to_balanced_shards(spark, corpus_dir):
    rows = queries.hilbert_shards(spark, corpus_dir).collect()
    contents = {
        doc_id: text.encode() for doc_id, text in read_texts(corpus_dir).items()
    }
    assert_same_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in rows
        ],
        [
            (doc_id, len(content) + 16, zlib.crc32(content), "rows", None)
            for doc_id, content in contents.items()
        ],
    )
    assert_balanced_and_contiguous(rows, queries.NUM_SHARDS)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    coordinates = [
        F.shiftright("id", axis * bits) % (1 << bits) for axis in range(axes)
    ]
    grid_df = spark.range(1 << axes * bits)
    cells = sorted(
        grid_df.select(
            sharding.hilbert_index(coordinates, bits), *coordinates
        ).collect()
    )
    assert [cell[0] for cell in cells] == list(range(len(cells)))
    assert all(
        math.dist(cell[1:], next_cell[1:]) == 1 for cell, next_cell in pairwise(cells)
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path, as_if_huge):
    day_expr = "date_add('2020-01-01', int(id / 64)) AS day"
    input_df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS skewed", day_expr
    )
    sharded_df = sharding.assign_shards(input_df, ["skewed", "day"], 16)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    bounds_df = sharding.compute_shard_bounds(
        sharding.write_shards(sharded_df, str(tmp_path / "shards")), ["skewed", "day"]
    )
    assert (
        bounds_df.filter(
            "rows = 256 AND exp(20) BETWEEN min_skewed AND max_skewed"
        ).count()
        == 4
    )
    assert (
        bounds_df.filter(
            "rows = 256 AND '2020-02-10' BETWEEN min_day AND max_day"
        ).count()
        == 4
    )


def test_invalid_rows_in_same_cell_are_balanced_across_shards(spark, as_if_huge):
    docs = make_documents_df(spark, make_invalid_documents(), clashing=True).withColumn(
        "SHARD", F.lit("old")
    )
    sharded_df = sharding.assign_shards(docs, ["source", "value"], 3)
    assert_balanced_and_contiguous(sharded_df.collect(), 3)
    assert_extra_columns_preserved(sharded_df.drop("curve_index", "shard", "slot"))
