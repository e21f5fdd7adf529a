"""Tests that compare the generic operators with brute-force reference implementations."""

import math
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from longstop.operators import groups, ordered
from longstop.operators.fixed_point import solve
from longstop.operators.graphs import connected_components, resolve_chains
from longstop.operators.joins import salted_join, split_by_ids, filter_by_ids
from longstop.operators.neighbours import nearest_neighbours
from longstop.operators.numbering import number_rows
from tests.helpers import assert_same_rows, collect_sorted_rows


def test_rows_are_numbered_without_gaps(spark, as_if_huge):
    numbered_df = number_rows(spark.range(0, 3000, 3, 5), [F.desc("id")], "n")
    assert_same_rows(
        numbered_df, [(value, n) for n, value in enumerate(range(2997, -1, -3), 1)]
    )


@pytest.mark.parametrize("most_broadcast", [1, 1000])
def test_only_large_groups_use_global_sort(
    spark, configure, monkeypatch, most_broadcast
):
    configure(groups.GROUP_LIMIT_SETTING, "10")
    monkeypatch.setattr(groups, "_MOST_BROADCAST_GROUPS", most_broadcast)
    df = spark.range(100).withColumn(
        "key", F.when(F.col("id") < 40, F.col("id") % 2).otherwise(F.col("id"))
    )
    with mock.patch.object(
        ordered, "number_rows", wraps=number_rows
    ) as mock_number_rows:
        numbered_df = ordered.OrderedGroups.measured(df, ["key"], ["id"]).annotate(
            df, place=ordered.place()
        )
    assert mock_number_rows.call_args.args[0].count() == 40
    assert_same_rows(
        numbered_df.drop("key"),
        [(value, value // 2 + 1 if value < 40 else 1) for value in range(100)],
    )


def test_filter_by_ids_handles_bitmap_collisions(spark, as_if_huge):
    ids = [-1, 0, 63, 64, 1 << 28, (1 << 28) + 63, -(1 << 63)]
    df, ids_df = (
        spark.createDataFrame(zip(values), "id long") for values in (ids, ids[::2])
    )
    assert_same_rows(filter_by_ids(df, ids_df, "id"), list(zip(ids[::2])))


@pytest.mark.parametrize("limit", [1, 40, 10_000])
def test_window_operations_on_skewed_groups(spark, configure, limit):
    configure(groups.GROUP_LIMIT_SETTING, str(limit))
    rng = random.Random(limit)
    values_by_key = {
        key: [rng.choice([None, -2, 0, 5]) for _ in range(size)]
        for key, size in enumerate([1, 400, 2, 30, 1, 90])
    }
    rows = [
        (key, idx, value)
        for key, values in values_by_key.items()
        for idx, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, at int, value int"
    )

    result_df = ordered.OrderedGroups.measured(df, ["key"], ["at"]).number_stretches(
        df,
        "value",
        "stretch",
        place=ordered.place(),
        through=ordered.running_sum("value"),
        before=ordered.exclusive_running_sum("value"),
        last_25=ordered.trailing_sum(25, "value"),
        two_back=ordered.previous("value", 2),
        ahead=ordered.lead("value"),
        last=ordered.group_aggregate(F.max, "at"),
    )

    def build_expected_row(key, idx, value):
        values = values_by_key[key]
        totals = (
            sum(filter(None, frame))
            for frame in (
                values[: idx + 1],
                values[:idx],
                values[max(idx - 25, 0) : idx],
            )
        )
        run_number = 1 + sum(values[i] != values[i + 1] for i in range(idx))
        lag_and_lead = [None, None, *values][idx], [*values, None][idx + 1]
        return (
            key,
            idx,
            value,
            idx + 1,
            *totals,
            *lag_and_lead,
            len(values) - 1,
            run_number,
        )

    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, as_if_huge, how):
    df = spark.range(3000).withColumn(
        "key",
        F.when(F.col("id") % 3 > 0, F.nullif(F.col("id") % 900, F.lit(5))).otherwise(0),
    )
    lookup_df = df.filter("key % 2 = 0").groupBy("key").agg(F.count("*").alias("size"))
    joined_df = salted_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert (
        len(
            {
                partition_id
                for key, partition_id in joined_df.select(
                    "key", F.spark_partition_id()
                ).collect()
                if key == 0
            }
        )
        > 4
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark, configure):
    configure(groups.GROUP_LIMIT_SETTING, "50")
    nodes = random.Random(0).sample(range(1000), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    cycle = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (5000, 5000),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int")), expected
    )


def test_resolve_chains_finds_terminal_node_or_cycle(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:100]
    tail = nodes[100:170]
    cycle = nodes[170:202]
    random_nodes = nodes[202:]
    edges = dict(
        [*zip(chain, chain[1:]), *zip(tail + cycle, tail[1:] + cycle + cycle[:1])]
    )
    edges |= {node: rng.choice(random_nodes) for node in random_nodes[3:]} | {
        random_nodes[0]: random_nodes[0]
    }

    def traverse(start):
        path = [start]
        while edges.get(path[-1], path[-1]) not in path:
            path.append(edges[path[-1]])
        terminal_nodes = path[path.index(edges.get(path[-1], path[-1])) :]
        return start, min(terminal_nodes), len(terminal_nodes) > 1

    result_df = resolve_chains(
        spark.createDataFrame(list(edges.items()), "node int, next int")
    )
    assert_same_rows(result_df, [traverse(node) for node in {*edges, *edges.values()}])


def test_solver_raises_on_nan(spark):
    def nan_step(df):
        return df.withColumns({"proposal": F.lit(math.nan), "error": F.lit(math.nan)})

    with pytest.raises(ArithmeticError):
        solve(spark.range(3).withColumn("value", F.lit(0.0)), nan_step, 0.1)


def brute_force_neighbours(points, k):
    for point_id, point in points.items():
        candidates = sorted(
            (math.dist(point, other_point), other_id)
            for other_id, other_point in points.items()
            if other_id != point_id
        )
        yield from (
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(candidates[:k], 1)
        )


@pytest.mark.parametrize("size", [1, 3, 60])
def test_nearest_neighbours_is_exact_for_few_or_duplicate_points(spark, size):
    rng = random.Random(size)
    points = {
        str(i): [rng.choice([0, 0, 0, 3, -40]), rng.choice([0, 0, 4])]
        for i in range(size)
    }
    neighbours_df = nearest_neighbours(
        spark.createDataFrame(list(points.items()), "id string, point array<long>"), 5
    )
    assert_same_rows(neighbours_df, list(brute_force_neighbours(points, 5)))


def test_nearest_neighbours_approximates_brute_force_with_many_blocks(spark):
    rng = random.Random(0)
    random_walks = ([rng.randrange(30) for _ in range(10)] for _ in range(1500))
    points = {
        str(i): [sum(walk[: step + 1]) for step in range(10)]
        for i, walk in enumerate(random_walks)
    }
    df = spark.createDataFrame(list(points.items()), "id string, point array<long>")
    actual = collect_sorted_rows(nearest_neighbours(df, 5, block_rows=32))

    exact_distances = {
        (point_id, rank): distance
        for point_id, rank, _, distance in brute_force_neighbours(points, 5)
    }
    assert {row[:2] for row in actual} == set(exact_distances)
    assert len(
        {
            (point_id, other_id)
            for point_id, _, other_id, _ in actual
            if point_id != other_id
        }
    ) == len(exact_distances)
    assert all(
        distance == pytest.approx(math.dist(points[point_id], points[other_id]))
        for point_id, _, other_id, distance in actual
    )
    assert sum(
        distance <= 1.25 * exact_distances[point_id, rank]
        for point_id, rank, _, distance in actual
    ) >= 0.9 * len(actual)


def test_split_by_ids_has_no_false_negatives(spark, as_if_huge):
    listed_ids = [None, -1, 63, 64, 2**63 - 5]
    colliding_ids = [0, 63 + 2**28]
    other_ids = [1, 62, 65, -2]
    df = spark.createDataFrame(
        [(i, "own") for i in listed_ids + colliding_ids + other_ids],
        "id long, _word string",
    )
    candidates_df, unmatched_df = split_by_ids(
        df, spark.createDataFrame(zip(listed_ids * 2), "id long"), "id"
    )
    assert_same_rows(candidates_df, [(i, "own") for i in listed_ids + colliding_ids])
    assert_same_rows(unmatched_df, [(i, "own") for i in other_ids])
