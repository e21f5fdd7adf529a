"""Test that interrupted batch jobs recover on restart."""

from pathlib import Path

import pytest

from longstop.plans import chain, ingest
from longstop.plans.backfill import list_completed_years, read_backfill, run_backfill
from longstop.sources.tables import load
from tests.helpers import (
    Stopped,
    assert_matches_sql,
    make_ball_line,
    make_match_file,
    inject_failure,
)

ALL_CHECKS_PASSED = [True, True, True]


def list_part_files(folder):
    return sorted(path.name for path in Path(folder).glob("part-*"))


def collect_check_results(report_df):
    return [row.ok for row in report_df.collect()]


@pytest.fixture
def raw_dir(tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "1.csv").write_bytes(
        make_match_file(make_ball_line(runs=4, ending='1,,,,,"",""'))
    )
    return tmp_path / "raw"


def read_match_totals(spark, folder):
    return sorted(
        map(
            tuple,
            load(spark, folder, "match_features")
            .select("match_id", "total_runs", "total_wickets")
            .collect(),
        )
    )


def test_pipeline_is_consistent_after_failure_between_base_table_writes(
    spark, raw_dir, tmp_path
):
    chain.run_pipeline(spark, raw_dir, tmp_path)
    (raw_dir / "2.csv").write_bytes(b"")
    with inject_failure(
        ingest, "save", when=lambda df, folder, name: name == "matches"
    ), pytest.raises(Stopped):
        chain.run_pipeline(spark, raw_dir, tmp_path)
    assert (
        collect_check_results(chain.run_pipeline(spark, raw_dir, tmp_path))
        == ALL_CHECKS_PASSED
    )
    assert read_match_totals(spark, tmp_path) == [("1", 4, 1), ("2", 0, 0)]

    chain.run_pipeline(spark, raw_dir, tmp_path, corrected=True)
    assert read_match_totals(spark, tmp_path) == [("1", 4, 0), ("2", 0, 0)]


def test_backfill_skips_completed_years_and_rewrites_incomplete_partition(
    spark, odd_dir, tmp_path
):
    assert run_backfill(spark, odd_dir, tmp_path, stop_after=2) == [0, 2020]
    completed_files = list_part_files(tmp_path / "match_year=2020")
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "match_year=2021").mkdir()
    (tmp_path / "match_year=2021" / "part-00000.parquet").write_bytes(b"PAR1")
    assert list_completed_years(spark, tmp_path) == [0, 2020]
    assert {row.match_year for row in read_backfill(spark, tmp_path).collect()} == {
        0,
        2020,
    }

    assert run_backfill(spark, odd_dir, tmp_path)[0] == 2021
    assert run_backfill(spark, odd_dir, tmp_path) == []
    rewritten_files = list_part_files(tmp_path / "match_year=2021")
    assert run_backfill(spark, odd_dir, tmp_path, years=[2021, 1999]) == [1999, 2021]
    assert list_part_files(tmp_path / "match_year=2021") != rewritten_files
    assert list_part_files(tmp_path / "match_year=2020") == completed_files
    assert_matches_sql(
        read_backfill(spark, tmp_path), "backfill_innings_by_year", odd_dir
    )
