"""Test that a larger feed increases task count rather than task size, without changing results."""

import re
from unittest import mock

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from longstop.catalog import QUERIES
from longstop.feed import scorecards
from longstop.feed.balls import load_feed
from longstop.models.next_ball import predict_next_ball_probabilities
from longstop.operators.sizing import TASK_ROWS_SETTING
from longstop.ratings import adjusted, duels
from longstop.sources.tables import load
from tests.helpers import NOON, collect_sorted_rows, write_tables

MATCHES, BALLS, TASK_ROWS = 400, 20, 200


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    # Synthetic matches: one run per ball, with wickets on balls 9 and 10.
    records = [
        {
            "match_id": match,
            "ball_seq": ball,
            "innings": 1,
            "striker": f"batter {ball}",
            "bowler": f"bowler {match % 50}",
            "runs_off_bat": 1,
            "wicket_type": "bowled" if ball in (9, 10) else None,
            "player_dismissed": f"batter {ball}" if ball in (9, 10) else None,
            "received_at": NOON,
        }
        for match in range(MATCHES)
        for ball in range(1, BALLS + 1)
    ]
    sheets = [
        {"match_id": match, "match_date": NOON.date().replace(year=2019 + match % 4)}
        for match in range(MATCHES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("season"),
        ball_records=records + records[::7],
        match_sheets=sheets,
    )


@pytest.fixture
def feed(spark, season_dir, configure):
    """Return a feed that is far too large for the session's shuffle partition count."""
    configure("spark.sql.shuffle.partitions", "2")
    configure(TASK_ROWS_SETTING, str(TASK_ROWS))
    return load_feed(spark, season_dir)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_sort_task_size_is_independent_of_session_shuffle_partitions(spark, feed):
    assert max_partition_rows(feed.balls("innings")) <= 3 * TASK_ROWS
    assert (
        max_partition_rows(
            feed.joined(spark.range(MATCHES).toDF("match_id"), "left_semi").balls()
        )
        <= 3 * TASK_ROWS
    )
    streaks_df = scorecards.wicket_streaks(feed).select(
        "match_id", "first_seq", "last_seq", "wickets"
    )
    assert sorted(collect_sorted_rows(streaks_df)) == [
        (match, 9, 10, 2) for match in range(MATCHES)
    ]


def test_model_fits_all_training_rows_in_bounded_partitions(
    spark, feed, season_dir, tmp_path
):
    original_fit = LogisticRegression.fit
    partition_sizes = []

    def fit_spy(estimator, train_df):
        partition_sizes.extend(
            row["count"]
            for row in train_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, train_df)

    with mock.patch.object(LogisticRegression, "fit", fit_spy):
        predictions_df = predict_next_ball_probabilities(
            feed, load(spark, season_dir, "match_sheets"), tmp_path
        )
    holdout_count = MATCHES * BALLS // 4
    neutral_example_count = 4
    assert max(partition_sizes) <= TASK_ROWS
    assert (sum(partition_sizes), predictions_df.count()) == (
        3 * holdout_count + neutral_example_count,
        holdout_count,
    )


def test_only_partnership_start_and_end_rows_are_sorted_twice(feed):
    dataframe_cls = type(feed.records)
    with mock.patch.object(
        dataframe_cls, "groupBy", autospec=True, side_effect=dataframe_cls.groupBy
    ) as group_by_spy:
        partnerships_df = scorecards.partnerships(feed)
    assert {row.ball_seq for row in group_by_spy.call_args.args[0].collect()} == {
        1,
        9,
        10,
        11,
        20,
    }
    counts_df = partnerships_df.groupBy(
        "stand", "batter_a", "runs", "balls", "team_score", "player_out"
    ).count()
    assert sorted(collect_sorted_rows(counts_df)) == [
        (1, "batter 1", 9, 9, 9, "batter 9", MATCHES),
        (2, "batter 10", 1, 1, 10, "batter 10", MATCHES),
        (3, "batter 11", 10, 10, 20, None, MATCHES),
    ]


@pytest.mark.parametrize(
    "name, module, joins",
    [("player_duel_rank", duels, 1), ("opponent_adjusted_ratings", adjusted, 2)],
)
def test_solver_iteration_does_not_shuffle_cached_duels(
    spark, odd_dir, configure, capsys, name, module, joins
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_one_iteration(initial_df, update_fn, tolerance):
        update_fn(initial_df).explain()
        return initial_df

    with mock.patch.object(module, "solve", explain_one_iteration):
        QUERIES[name](spark, odd_dir)
    plan_operators = " ".join(
        re.findall("Join|Exchange|InMemoryTableScan", capsys.readouterr().out)
    )
    assert plan_operators.count("Join InMemoryTableScan") == joins
