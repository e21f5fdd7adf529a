"""Validate sketches, stratified sampling and innings similarity search against exact results."""

import bisect
import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from longstop.features import queries, sketches
from longstop.features.sampling import sample_matches_stratified
from longstop.functions.sql import is_not_blank
from longstop.sources.tables import load_base_tables, load_deliveries
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

SCOPES = f"unnest(if({is_not_blank('venue')}, ['', venue], [''])) AS ground"


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_approx_counts_match(result_df, data_dir):
    exact = run_sql(
        f"""SELECT ground, count(*) // 2, count(DISTINCT player) FILTER ({is_not_blank("player")}),
            count(DISTINCT (batsman, bowler)) FILTER ({is_not_blank("batsman")} AND {is_not_blank("bowler")})
        FROM (SELECT *, unnest([batsman, bowler]) AS player FROM (SELECT *, {SCOPES} FROM stored_deliveries))
        WHERE innings > 0 GROUP BY 1""",
        data_dir,
    )
    estimates = {row.venue: row for row in result_df.collect()}
    assert len(estimates) == exact.num_rows
    for venue, balls, players, pairings in collect_sorted_rows(exact):
        assert (estimates[venue].scope, estimates[venue].balls) == (
            "venue" if venue else "all",
            balls,
        )
        assert abs(estimates[venue].players - players) <= 0.05 * players + 1
        assert abs(estimates[venue].pairings - pairings) <= 0.05 * pairings + 1


def test_approx_distinct_players_within_tolerance(spark, folder):
    assert_approx_counts_match(queries.approx_distinct_players(spark, folder), folder)


def test_merges_sketches_from_incremental_loads(spark, data_dir):
    deliveries_df = load_deliveries(spark, data_dir)
    batch_sketches = (
        sketches.player_sketches(deliveries_df.filter(predicate))
        for predicate in ("over < 8", "over >= 8")
    )
    assert_approx_counts_match(
        sketches.estimate_distinct_players(
            sketches.merge_player_sketches(*batch_sketches)
        ),
        data_dir,
    )


def test_approx_quantiles_within_rank_tolerance(spark, folder):
    exact = run_sql(
        f"""SELECT ground, innings, list(total ORDER BY total) FROM (
            SELECT *, {SCOPES}
            FROM (SELECT match_id, innings, sum(runs)::BIGINT AS total FROM stored_deliveries GROUP BY ALL)
            LEFT JOIN stored_matches USING (match_id) WHERE innings IN (1, 2)) GROUP BY 1, 2""",
        folder,
    )
    estimates = {
        (row.venue, row.innings): row
        for row in queries.approx_innings_quantiles(spark, folder).collect()
    }
    assert len(estimates) == exact.num_rows
    for venue, innings, totals in collect_sorted_rows(exact):
        row, n = estimates[venue, innings], len(totals)
        assert (row.scope, row.innings_count) == ("venue" if venue else "all", n)
        for name, probability in sketches.QUANTILES.items():
            ranks = range(
                bisect.bisect_left(totals, row[name]) + 1,
                bisect.bisect_right(totals, row[name]) + 1,
            )
            assert any(abs(rank - probability * n) <= 0.01 * n + 1 for rank in ranks)


def test_frequent_player_estimates_within_tolerance(spark, folder):
    sql = """SELECT role, player, count(*) FROM (
        SELECT unnest(['bat', 'bowl']) AS role, unnest([batsman, bowler]) AS player
        FROM stored_deliveries WHERE innings > 0)
        GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in collect_sorted_rows(run_sql(sql, folder))}
    total = sum(exact.values()) // 2
    estimates = {
        row[:2]: row for row in queries.approx_busiest_players(spark, folder).collect()
    }
    assert (
        estimates.keys()
        >= {
            key
            for key, balls in exact.items()
            if balls >= 0.002 * total and key[1].strip()
        }
        != set()
    )
    for key, row in estimates.items():
        assert (
            row.player.strip()
            and row.total_balls == total
            and exact[key] >= 0.001 * total
        )
        assert abs(row.estimated_balls - exact[key]) <= 0.0005 * total


def test_finds_frequent_players_when_cardinality_exceeds_sketch_capacity(spark):
    row_id, total = F.col("id"), 600_000
    batsman = (
        F.when(row_id % 500 == 0, "busy")
        .when(row_id % 1250 == 1, "less busy")
        .otherwise(row_id.cast("string"))
    )
    deliveries_df = spark.range(total).select(
        F.lit(1).alias("innings"), batsman.alias("batsman"), F.lit(" ").alias("bowler")
    )
    (row,) = sketches.estimate_frequent_players(deliveries_df).collect()
    assert (
        row[:2] == ("bat", "busy")
        and abs(row.estimated_balls - 0.002 * total) <= 0.0005 * total
    )


def test_samples_ten_percent_of_each_stratum_as_whole_matches(spark, folder, tmp_path):
    sample_df = queries.sample_matches_by_year(spark, folder, str(tmp_path))
    population_table = run_sql(
        """SELECT match_id, coalesce(year(m.date), 0) AS y, m.is_dls, count(*) OVER (PARTITION BY y, m.is_dls),
            count(runs), coalesce(sum(runs), 0)::BIGINT
        FROM stored_matches m LEFT JOIN stored_deliveries USING (match_id) GROUP BY 1, 2, 3""",
        folder,
    )
    sample = collect_sorted_rows(sample_df)
    population = collect_sorted_rows(population_table)
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert collections.Counter(row[1:3] for row in sample) == {
        row[1:3]: math.ceil(row[3] / 10) for row in population
    }
    runs = [row[-1] for row in population]
    assert abs(np.mean([row[-1] for row in sample]) - np.mean(runs)) <= 5 * np.std(
        runs
    ) / math.sqrt(len(sample))
    for output_df, source_df in zip(
        load_base_tables(spark, tmp_path), load_base_tables(spark, folder)
    ):
        assert_same_rows(
            output_df,
            source_df.filter(F.col("match_id").isin([row[0] for row in sample])),
        )


def test_sample_is_independent_of_partitioning(spark, data_dir, request):
    matches_df, _ = load_base_tables(spark, data_dir)
    baseline = collect_sorted_rows(sample_matches_stratified(matches_df))
    request.getfixturevalue("as_if_huge")
    assert (
        collect_sorted_rows(sample_matches_stratified(matches_df.repartition(5)))
        == baseline
        != collect_sorted_rows(sample_matches_stratified(matches_df, seed=1))
    )


def test_sampling_rejects_overwriting_source_archive(spark, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        queries.sample_matches_by_year(spark, tmp_path, tmp_path)


def test_similar_innings_approximates_exact_nearest_neighbors(spark, folder):
    curve_sql = ", ".join(
        f'sum(if("over" < {over_cutoff}, runs, 0))::BIGINT'
        for over_cutoff in [*range(2, 20, 2), 2**62]
    )
    curves = dict(
        collect_sorted_rows(
            run_sql(
                f"SELECT match_id, [{curve_sql}] FROM stored_deliveries WHERE innings = 1 GROUP BY 1",
                folder,
            )
        )
    )
    vectors = np.array(list(curves.values()))
    exact_distances = {
        match_id: np.sort(np.linalg.norm(vectors - vector, axis=1))
        for match_id, vector in curves.items()
    }
    neighbors = collect_sorted_rows(queries.similar_innings(spark, folder))
    assert {row[:2] for row in neighbors} == {
        (match_id, rank) for match_id in curves for rank in range(1, 6)
    }
    assert all(
        match_id != neighbor_id
        and math.isclose(distance, math.dist(curves[match_id], curves[neighbor_id]))
        for match_id, _, neighbor_id, distance in neighbors
    )
    assert (
        np.mean(
            [
                distance <= 1.25 * exact_distances[match_id][rank]
                for match_id, rank, _, distance in neighbors
            ]
        )
        >= 0.9
    )
