"""Tests for the tables that feed jobs write in addition to the rows they return."""

from longstop.features.core import innings_features
from longstop.feed.queries import normalize_ball_records, quarantine_ball_records
from longstop.feed.sql import WITH_FEED
from longstop.sources.tables import load
from longstop.teams import facts
from longstop.teams.queries import publish_ball_facts
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def test_clean_and_quarantined_union_equals_deduplicated_feed(spark, odd_dir, tmp_path):
    quarantine_ball_records(spark, odd_dir, tmp_path)
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{status}_ball_records.parquet")
        for status in ("clean", "quarantined")
    )
    assert clean_df.count() and quarantined_df.count()
    assert_same_rows(
        clean_df.unionByName(quarantined_df.drop("reasons")),
        load(spark, odd_dir, "ball_records").distinct(),
    )


def test_feature_job_accepts_normalized_feed(spark, odd_dir):
    totals_df = innings_features(normalize_ball_records(spark, odd_dir)).select(
        "match_id", "innings", "runs"
    )
    assert_same_rows(
        totals_df,
        run_sql(
            WITH_FEED + "SELECT match_id::TEXT, innings, runs FROM scores", odd_dir
        ),
    )


def test_dimension_tables_have_one_row_per_referenced_key(
    spark, odd_dir, tmp_path, monkeypatch
):
    # Lower the limit so that some squads are too large for a map lookup.
    monkeypatch.setattr(facts, "_MOST_NAMES_IN_A_MAP", 9)
    published_df = publish_ball_facts(spark, odd_dir, tmp_path)
    assert_matches_sql(published_df, "publish_ball_facts", odd_dir)
    columns = published_df.toArrow().to_pydict()
    foreign_keys = {
        "players": facts.ROLES.values(),
        "teams": ["batting_team", "bowling_team"],
        "matches": ["match_id"],
    }
    for dimension, key_columns in foreign_keys.items():
        dimension_keys = [
            row[0]
            for row in collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/fact_{dimension}.parquet")
            )
        ]
        assert sorted(dimension_keys) == sorted(
            {value for column in key_columns for value in columns[column]} - {None}
        )

    unidentified = set(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/unidentified_names.parquet")
        )
    )
    strikers_df = (
        load(spark, odd_dir, "ball_records")
        .join(published_df, ["match_id", "ball_seq"])
        .filter("striker = 'Asha'")
    )
    assert {
        ((row.match_id, "asha") in unidentified, row.striker_id is None)
        for row in strikers_df.collect()
    } == {(True, True), (False, False)}
