"""Test streaming queries with out-of-order micro-batches, mid-batch failures and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from longstop import schemas
from longstop.ingest.queries import ball_records_from_match_files
from longstop.operators.groups import GROUP_LIMIT_SETTING
from longstop.operators.sizing import TASK_ROWS_SETTING
from longstop.sources import revisions
from longstop.sources.revisions import VersionedTable
from longstop.sources.tables import empty_table, load, save, write_table
from longstop.streaming import files, live
from longstop.streaming.runtime import stream_table
from tests.helpers import (
    NOON,
    make_arrow_table,
    assert_matches_sql,
    make_ball_line,
    make_match_file,
    collect_sorted_rows,
    inject_failure,
)


def split_into_files(data_dir, table_name, output_dir, num_files=3):
    """Randomly split a table's rows across several Parquet files."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    permutation = random.Random(0).sample(range(table.num_rows), table.num_rows)
    output_dir.mkdir()
    for part in range(num_files):
        pq.write_table(
            table.take(permutation[part::num_files]),
            output_dir / f"{part}.parquet",
            coerce_timestamps="us",
        )
    return str(output_dir)


def fail_then_resume(start_query, failure_context):
    with failure_context, pytest.raises(StreamingQueryException, match="Stopped"):
        start_query().awaitTermination()
    resumed_query = start_query()
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]


def fail_after_second_commit():
    return inject_failure(
        VersionedTable,
        "commit",
        when=lambda table, revision, *_, **__: revision == 1,
        after=True,
    )


@pytest.mark.parametrize(
    "kind",
    [
        "live_scoreboard",
        "player_features",
        "scoring_windows",
        "play_sessions",
        "batting_milestones",
        "feed_lateness",
    ],
)
def test_live_tables_match_sql_after_restart(spark, odd_dir, tmp_path, kind):
    sheets_df = load(spark, odd_dir, "match_sheets")
    table = (
        live.build_scoreboard_table(sheets_df)
        if kind == "live_scoreboard"
        else getattr(live, kind)()
    )
    stream_df = stream_table(
        spark,
        split_into_files(odd_dir, "ball_records", tmp_path / "in"),
        schemas.BALL_RECORDS,
        1,
    )
    fail_then_resume(
        lambda: table.start(stream_df, tmp_path), fail_after_second_commit()
    )
    assert_matches_sql(table.read(spark, tmp_path), f"stream_{kind}", odd_dir)


def test_match_features_upsert_latest_file_version(spark, odd_dir, tmp_path):
    drops_df = stream_table(
        spark,
        split_into_files(odd_dir, "match_file_drops", tmp_path / "in"),
        schemas.MATCH_FILE_DROPS,
        1,
    )
    fail_then_resume(
        lambda: files.start_match_features(drops_df, tmp_path),
        fail_after_second_commit(),
    )
    assert_matches_sql(
        files.read_match_features(spark, tmp_path),
        "stream_upsert_match_features",
        odd_dir,
    )


def test_streaming_ingest_matches_batch_ingest(spark, odd_dir, tmp_path):
    stream_df = stream_table(
        spark,
        split_into_files(odd_dir, "match_files", tmp_path / "in"),
        schemas.MATCH_FILES,
        1,
    )
    failure_between_writes = inject_failure(
        files,
        "write_table",
        when=lambda df, path: path.endswith("matches.parquet/batch=1"),
    )
    fail_then_resume(
        lambda: files.start_ingest(stream_df, tmp_path), failure_between_writes
    )
    matches_df, deliveries_df = files.read_ingested(spark, tmp_path)
    assert_matches_sql(matches_df, "ingest_matches", odd_dir)
    assert_matches_sql(deliveries_df, "ingest_deliveries", odd_dir)


def test_files_are_ingested_exactly_once_regardless_of_mtime_name_or_size(
    spark, tmp_path
):
    (tmp_path / "raw").mkdir()
    match_ids_by_mtime = {
        1_600_000_000: [],
        1_700_000_000: ["1", "_2"],
        1_000_000_000: [".3", "4", "5 b"],
        0: [],
    }
    for mtime, match_ids in match_ids_by_mtime.items():
        for path in (tmp_path / "raw" / f"{match_id}.csv" for match_id in match_ids):
            path.write_bytes(
                b"" if path.stem == "4" else make_match_file(make_ball_line())
            )
            os.utime(path, (mtime, mtime))
        files.ingest_arrivals(spark, tmp_path / "raw", tmp_path)
    for df in files.read_ingested(spark, tmp_path):
        assert collect_sorted_rows(df.select("match_id")) == [
            (".3",),
            ("1",),
            ("4",),
            ("5 b",),
            ("_2",),
        ]


def test_ingest_polls_directory_until_query_is_stopped(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    with ThreadPoolExecutor() as pool:
        ingest_future = pool.submit(
            files.ingest_arrivals, spark, tmp_path / "raw", tmp_path, "1 second"
        )
        try:
            for count, name in enumerate(["1.csv", "_2.csv"], 1):
                (tmp_path / "raw" / name).touch()
                deadline = time.monotonic() + 120
                while files.read_ingested(spark, tmp_path)[0].count() < count:
                    assert time.monotonic() < deadline and not ingest_future.done()
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
        ingest_future.result()


def test_scoreboard_stays_materialized_across_rollup_and_restart(
    spark, odd_dir, tmp_path
):
    table = live.build_scoreboard_table(load(spark, odd_dir, "match_sheets"))
    stream_df = stream_table(
        spark,
        split_into_files(odd_dir, "ball_records", tmp_path / "in", 18),
        schemas.BALL_RECORDS,
        1,
    )
    rollup_failure = inject_failure(
        VersionedTable,
        "commit",
        when=lambda table, revision, *_, **__: revision == 16,
        after=True,
    )
    with rollup_failure, pytest.raises(StreamingQueryException, match="Stopped"):
        table.start(stream_df, tmp_path).awaitTermination()
    table.start(stream_df, tmp_path).awaitTermination()

    without_sheets_df = live.build_scoreboard_table(
        empty_table(spark, schemas.MATCH_SHEETS)
    ).read(spark, tmp_path)
    assert_matches_sql(without_sheets_df, "stream_live_scoreboard", odd_dir)
    assert (
        spark.read.parquet(f"{tmp_path}/finished/rollup=15").columns[:10]
        == without_sheets_df.columns
    )


def test_feed_lateness_counts_all_records_derived_from_match_files(
    spark, odd_dir, tmp_path
):
    records_df = save(
        ball_records_from_match_files(spark, odd_dir), tmp_path, "ball_records"
    )
    stream_df = stream_table(
        spark,
        split_into_files(tmp_path, "ball_records", tmp_path / "in"),
        schemas.BALL_RECORDS,
        1,
    )
    live.feed_lateness().start(stream_df, tmp_path).awaitTermination()
    daily_stats = live.feed_lateness().read(spark, tmp_path).collect()
    assert sum(row.records + row.repeats for row in daily_stats) == records_df.count()


def test_streaming_ingest_rejects_batch_output_directory(spark, empty_dir, tmp_path):
    save(load(spark, empty_dir, "stored_deliveries"), tmp_path, "deliveries")
    with pytest.raises(ValueError, match="batch ingest"):
        files.ingest_arrivals(spark, f"{empty_dir}/match_files.parquet", tmp_path)


def test_running_query_handles_duplicate_and_empty_batches(spark, tmp_path):
    (tmp_path / "in").mkdir()
    table = live.player_features()
    ball = {"match_id": 1, "ball_seq": 63, "innings": 1, "striker": "Asha", "extras": 2}
    query = table.start(
        stream_table(spark, tmp_path / "in", schemas.BALL_RECORDS),
        tmp_path,
        every="1 second",
    )
    try:
        for batch_id, rows in enumerate(
            [[ball], [ball], [], [{**ball, "ball_seq": -1}, ball]]
        ):
            pq.write_table(
                make_arrow_table("ball_records", rows), tmp_path / "next.parquet"
            )
            (tmp_path / "next.parquet").rename(tmp_path / "in" / f"{batch_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read(spark, tmp_path)) == [("Asha", 4, 2, 0, 0)]


def run_micro_batches(spark, table, folder, *batches):
    """Process each list of records as a micro-batch and yield the table's rows after each one."""
    (folder / "in").mkdir()
    for batch_id, records in enumerate(batches):
        rows = [
            {
                "match_id": 1,
                "innings": 1,
                "striker": "Asha",
                "received_at": NOON,
                **record,
            }
            for record in records
        ]
        pq.write_table(
            make_arrow_table("ball_records", rows),
            folder / "in" / f"{batch_id}.parquet",
        )
        table.start(
            stream_table(spark, folder / "in", schemas.BALL_RECORDS), folder
        ).awaitTermination()
        yield table.read(spark, folder).collect()


def test_late_record_updates_or_retracts_milestone(spark, tmp_path):
    sixes = [
        {"ball_seq": ball_seq, "runs_off_bat": 6} for ball_seq in range(1020, 1029)
    ]
    late_batches = [{"ball_seq": 2, "runs_off_bat": 2}], [
        {"ball_seq": 1, "runs_off_bat": -7}
    ]
    snapshots = run_micro_batches(
        spark, live.batting_milestones(), tmp_path, sixes, *late_batches
    )
    assert [[(row.ball_seq, row.score) for row in rows] for rows in snapshots] == [
        [(1028, 54)],
        [(1027, 50)],
        [],
    ]


@pytest.fixture
def written_plans():
    """The plan of every revision that is written, by a name such as ``totals/revision=0``."""
    plans = {}

    def write_spy(df, path):
        plans["/".join(Path(path).parts[-2:])] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return write_table(df, path)

    with mock.patch.object(revisions, "write_table", write_spy):
        yield plans


def make_sixes(*ball_seqs, **columns):
    return [
        {"ball_seq": ball_seq, "runs_off_bat": 6, **columns} for ball_seq in ball_seqs
    ]


def test_milestones_shuffle_and_sort_once_with_partitions_sized_to_input(
    spark, tmp_path, configure, written_plans
):
    configure(TASK_ROWS_SETTING, "3")
    count = spark.sparkContext.defaultParallelism + 10
    list(
        run_micro_batches(
            spark,
            live.batting_milestones(),
            tmp_path,
            make_sixes(*range(count)),
            make_sixes(0, count),
        )
    )
    first_plan = written_plans["totals/revision=0"]
    second_plan = written_plans["totals/revision=1"]
    assert first_plan.count("Exchange ") == first_plan.count("Sort ") == 1
    assert "Exchange " not in second_plan.partition("Union")[0]
    assert (
        f" {count}), REPARTITION_BY_NUM" in first_plan
        and f" {count + 1}), REPARTITION_BY_NUM" in second_plan
    )
    assert (
        "Window"
        not in written_plans["finished/revision=0"]
        + written_plans["finished/revision=1"]
    )


def test_partition_coalescing_is_disabled_during_state_lookup(spark, tmp_path):
    coalesce_settings = {}

    def write_spy(df, path):
        coalesce_settings[Path(path).parts[-2:]] = df.sparkSession.conf.get(
            "spark.sql.adaptive.coalescePartitions.enabled"
        )
        return write_table(df, path)

    with mock.patch.object(revisions, "write_table", write_spy):
        list(
            run_micro_batches(
                spark, live.batting_milestones(), tmp_path, make_sixes(1), make_sixes(2)
            )
        )
    assert (
        coalesce_settings["totals", "revision=1"],
        coalesce_settings["finished", "revision=1"],
    ) == ("false", "true")


def test_hot_key_is_deduplicated_before_shuffle(
    spark, tmp_path, configure, written_plans
):
    configure(GROUP_LIMIT_SETTING, "20")
    (rows,) = run_micro_batches(
        spark, live.batting_milestones(), tmp_path, make_sixes(*range(1, 10), *[1] * 50)
    )
    assert rows == [(1, 1, "Asha", 50, 9, 54, 9)]
    assert "REPARTITION" not in written_plans["totals/revision=0"]


@pytest.mark.parametrize("group_limit", ["3", "1000"])
def test_milestones_handle_blank_duplicate_and_conflicting_records(
    spark, tmp_path, configure, group_limit
):
    configure(GROUP_LIMIT_SETTING, group_limit)
    # The invalid records are synthetic.
    invalid_fields = [
        {"striker": None},
        {"striker": " \t"},
        {"innings": None},
        {"innings": 0},
    ]
    ignored = [
        {"ball_seq": 100 + i, "runs_off_bat": 60, **fields}
        for i, fields in enumerate(invalid_fields)
    ]
    conflicting = [
        {"ball_seq": 10, "runs_off_bat": 2},
        {"ball_seq": 10, "runs_off_bat": 3, "wides": 1},
    ]
    first_batch = [
        *make_sixes(*range(1, 9), 8),
        {"ball_seq": 9},
        *conflicting,
        *ignored,
    ]
    last_batch = [
        *make_sixes(9, 100),
        {"ball_seq": 11, "runs_off_bat": 47},
        *make_sixes(12, striker="Asha "),
    ]
    fifty = (1, 1, "Asha", 50, 10, 53, 10)
    hundred = (1, 1, "Asha", 100, 11, 100, 11)
    snapshots = run_micro_batches(
        spark, live.batting_milestones(), tmp_path, first_batch, [], last_batch
    )
    assert [sorted(rows) for rows in snapshots] == [[fifty], [fifty], [fifty, hundred]]


@pytest.mark.parametrize("name", ["match_id", "ball_seq"])
def test_milestones_fail_on_null_key(spark, tmp_path, name):
    with pytest.raises(StreamingQueryException, match="Null .* in the key"):
        list(
            run_micro_batches(
                spark,
                live.batting_milestones(),
                tmp_path,
                [{"ball_seq": 1, name: None}],
            )
        )


def test_milestones_resume_from_state_without_running_totals(spark, tmp_path):
    table = live.batting_milestones()
    snapshots = run_micro_batches(
        spark, table, tmp_path, make_sixes(*range(2, 10)), make_sixes(1, 2)
    )
    assert next(snapshots) == []
    state_df = spark.read.parquet(f"{tmp_path}/totals/revision=0").drop(
        "score", "balls_faced"
    )
    write_table(
        spark.createDataFrame(state_df.toArrow()), f"{tmp_path}/totals/revision=0"
    )
    assert next(snapshots) == [(1, 1, "Asha", 50, 9, 54, 9)]


def test_late_record_merges_two_sessions(spark, tmp_path):
    first, second, third = (
        {"ball_seq": minute, "bowled_at": NOON.replace(minute=minute)}
        for minute in (1, 11, 21)
    )
    snapshots = run_micro_batches(
        spark, live.play_sessions(), tmp_path, [first, third], [second, first]
    )
    assert [{(row.balls, row.break_seconds) for row in rows} for rows in snapshots] == [
        {(1, None), (1, 1200)},
        {(3, None)},
    ]
