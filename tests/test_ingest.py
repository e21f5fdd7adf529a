"""Ingest tests on handwritten files. All matches and malformed records are synthetic."""

import datetime
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from longstop import schemas
from longstop.catalog import QUERIES
from longstop.ingest.deliveries import build_matches_table, normalize_deliveries
from longstop.ingest.queries import ball_records_from_match_files, scan_match_records
from longstop.plans.chain import run_pipeline
from longstop.plans.ingest import export_in_order, compact_files, run_ingest
from longstop.sources.tables import load
from tests.helpers import (
    assert_matches_sql,
    make_ball_line,
    make_match_file,
    collect_sorted_rows,
    write_tables,
)

APRIL_5 = datetime.date(2017, 4, 5)
MAX_JIT_METHOD_BYTES = 8000
FILES = {
    "plain.csv": make_match_file(
        "version,1.6.0",
        "info,date,2017/04/05",
        'info,venue,"Park, East"',
        "info,method,DLS",
        make_ball_line(),
    ),
    "moved.csv": make_match_file(
        make_ball_line(),
        "info,venue,Z",
        make_ball_line(runs=2),
        "info,venue,A",
        make_ball_line(runs=3),
        "info,method,D/L",
    ),
    "header.csv": make_match_file(
        "info,date,2017/04/04",
        "info,date,2017-4-5",
        "info,venue,A, B",
        "info,venue,",
        make_ball_line(),
    ),
    "wickets.csv": make_match_file(
        "info,player,Reds,E Lewis",
        make_ball_line(runs=0, ending='1,,,,,"",""'),
        make_ball_line(runs=1, ending="1,,,,,stumped,Asha"),
        make_ball_line(runs=2, ending=",,,,,caught,Asha,,"),
        make_ball_line(runs=3),
    ),
    "tied.csv": make_match_file(
        make_ball_line(),
        make_ball_line(),
        "\tBALL ,3,0.1,Reds,Asha,Nim,Bo,6,",
        make_ball_line(innings="x"),
    ),
    "short.csv": make_match_file(
        "info,venue,Oval", "", "ball,3,0.1,Reds,Asha,Nim,Bo,1", "info,date,2017/04/05"
    ),
    "latin.csv": make_ball_line(batter="René").encode("latin-1"),
    "huge.csv": make_match_file(make_ball_line(runs=2**63 - 1, extras=1)),
    "empty 1+1%.v2.csv": b"",
    "_underscored.csv": make_match_file(make_ball_line(runs=2)),
    ".dotted.csv": make_match_file(make_ball_line(runs=3)),
    "a b+c%20.csv": make_match_file(make_ball_line()),
    "plain.csv.bak": make_match_file(make_ball_line()),
    "upper.CSV": make_match_file(make_ball_line()),
    "year=2020/nested.csv": make_match_file(make_ball_line()),
    "old/nested.csv": b"",
}


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("raw") / "match files", FILES)


@pytest.fixture(scope="module")
def ingested(spark, raw_dir, tmp_path_factory):
    """Run the ingest and return a lookup of sorted column values by output table and match ID."""
    output_dir = str(tmp_path_factory.mktemp("ingested") / "not yet there")
    run_ingest(spark, raw_dir, output_dir)
    tables = {
        name: load(spark, output_dir, name).collect()
        for name in ("deliveries", "matches", "rejects")
    }

    def get_values(table, match_id, *columns):
        match_rows = [row for row in tables[table] if match_id in (None, row.match_id)]
        return sorted(
            tuple(row[column] for column in columns) if columns else tuple(row)
            for row in match_rows
        )

    return get_values


def test_ingests_well_formed_file(ingested):
    metadata = ("Park, East", APRIL_5, True, False, False)
    assert ingested("deliveries", "plain") == [
        ("plain", 1, 0, 1, "Asha", "Bo", 1, 0, *metadata)
    ]
    assert ingested("matches", "plain") == [("plain", *metadata)]


def test_ingests_only_top_level_csv_files(ingested):
    expected = sorted(
        (name[:-4],) for name in FILES if name.endswith(".csv") and "/" not in name
    )
    assert ingested("matches", None, "match_id") == expected


def test_hidden_files_are_ingested_and_compacted(spark, raw_dir, ingested, tmp_path):
    assert ingested("deliveries", "_underscored", "runs") + ingested(
        "deliveries", ".dotted", "runs"
    ) == [(2,), (3,)]
    compact_files(spark, raw_dir, tmp_path)
    expected = {
        name: content
        for name, content in FILES.items()
        if name.endswith(".csv") and "/" not in name
    }
    assert dict(collect_sorted_rows(load(spark, tmp_path, "match_files"))) == expected


def test_overflowing_total_is_zero_and_does_not_affect_other_matches(spark, tmp_path):
    overflow_file = make_match_file(*[make_ball_line(batter="Cyr", runs="9e18")] * 2)
    input_dir = write_files(
        tmp_path / "raw", {"absurd.csv": overflow_file, "plain.csv": FILES["plain.csv"]}
    )
    assert all(row.ok for row in run_pipeline(spark, input_dir, tmp_path).collect())
    totals_df = load(spark, tmp_path, "match_features").select(
        "match_id", "total_runs", "balls"
    )
    assert collect_sorted_rows(totals_df) == [("absurd", 0, 2), ("plain", 1, 1)]


def test_ball_records_use_match_date_as_received_at_and_null_for_missing_extras(
    spark, raw_dir
):
    records = ball_records_from_match_files(spark, raw_dir).toArrow().to_pydict()
    assert {timestamp.date() for timestamp in records["received_at"]} == {
        APRIL_5,
        datetime.date(1970, 1, 1),
    }
    assert (set(records["wides"]), set(records["byes"])) == ({1, None}, {None})


def test_delivery_uses_preceding_header_and_match_uses_first_header(ingested):
    assert ingested("deliveries", "moved", "runs", "venue") == [
        (1, None),
        (2, "Z"),
        (3, "A"),
    ]
    assert ingested("matches", "moved", "venue", "is_dls") == [("Z", False)]


def test_header_uses_last_non_empty_value(ingested):
    assert ingested("matches", "header", "venue", "date") == [("A, B", APRIL_5)]


def test_default_mode_counts_extras_as_wickets_and_sets_dls_from_player_name(ingested):
    assert ingested("deliveries", "wickets", "runs", "wicket") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    assert ingested("matches", "wickets", "is_dls") == [(True,)]


def test_corrected_mode_fixes_wicket_and_dls_flags_for_single_file(
    spark, raw_dir, tmp_path
):
    run_ingest(spark, f"{raw_dir}/wickets.csv", tmp_path, corrected=True)
    assert collect_sorted_rows(
        load(spark, tmp_path, "deliveries").select("runs", "wicket")
    ) == [(0, 0), (1, 1), (2, 1), (3, 0)]
    assert collect_sorted_rows(
        load(spark, tmp_path, "matches").select("match_id", "is_dls")
    ) == [("wickets", False)]


def test_super_over_flags_whole_match_and_duplicates_are_kept(ingested):
    assert ingested("deliveries", "tied", "innings", "is_super_over") == [
        (0, True),
        (1, True),
        (1, True),
        (3, True),
    ]


def test_files_without_valid_deliveries_produce_placeholder_row(ingested):
    defaults = (0, 0, 0, "", "", 0, 0)
    assert ingested("deliveries", "short") == [
        ("short", *defaults, "Oval", APRIL_5, False, False, True)
    ]
    assert ingested("deliveries", "empty 1+1%.v2") == [
        ("empty 1+1%.v2", *defaults, None, None, False, False, True)
    ]


def test_malformed_input_is_reported_without_failing_job(ingested):
    assert ingested("rejects", None) == [
        ("latin", 0, "invalid_utf8", None),
        ("short", 3, "short_ball_row", 8),
    ]
    assert ingested("deliveries", "latin", "batsman") == [
        ("Ren\N{REPLACEMENT CHARACTER}",)
    ]
    assert ingested("deliveries", "huge", "runs") == [(0,)]


def test_scan_match_records_accepts_raw_folder_or_single_file(spark, raw_dir, tmp_path):
    single_file_df = scan_match_records(spark, f"{raw_dir}/short.csv")
    assert collect_sorted_rows(single_file_df.select("line_no")) == [(1,), (3,), (4,)]
    assert collect_sorted_rows(
        scan_match_records(spark, raw_dir).filter("match_id = 'short'")
    ) == collect_sorted_rows(single_file_df)
    with pytest.raises(FileNotFoundError, match="match_files"):
        scan_match_records(spark, tmp_path)


def test_missing_input_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_ingest(spark, tmp_path / "nowhere", tmp_path / "out")


def test_empty_input_folder_overwrites_output_with_empty_tables(
    spark, raw_dir, tmp_path
):
    (tmp_path / "empty").mkdir()
    run_ingest(spark, raw_dir, tmp_path / "out")
    for name, path in (
        run_ingest(spark, tmp_path / "empty", tmp_path / "out")._asdict().items()
    ):
        output_df = spark.read.parquet(path)
        assert (output_df.schema, output_df.count()) == (schemas.TABLES[name], 0)


def test_folder_and_match_files_table_produce_same_deliveries(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/match_files.parquet").to_pydict()
    run_ingest(
        spark,
        write_files(tmp_path / "raw", dict(zip(table["file_name"], table["content"]))),
        tmp_path,
    )
    assert_matches_sql(
        load(spark, tmp_path, "deliveries"), "ingest_deliveries", odd_dir
    )


def test_export_is_sorted_by_position_across_part_files(
    spark, odd_dir, tmp_path, as_if_huge
):
    export_in_order(spark, f"{odd_dir}/match_files.parquet", str(tmp_path / "export"))
    part_files = sorted(Path(tmp_path / "export").glob("part-*"))
    positions = [
        position
        for path in part_files
        for position in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(part_files) > 1 and positions == list(range(1, len(positions) + 1))


def test_normalize_deliveries_casts_to_schema(spark):
    raw_df = spark.createDataFrame(
        [
            (
                7,
                "x",
                3.9,
                None,
                "A",
                "B",
                None,
                2,
                " ",
                "Oval",
                "2017/04/05",
                None,
                True,
                None,
            )
        ],
        "match_id int, innings string, over double, ball int, batsman string, bowler string, "
        "runs_off_bat int, extras int, "
        "dismissal_kind string, venue string, date string, is_dls boolean, is_super_over boolean, is_abandoned boolean",
    )
    normalized_df = normalize_deliveries(raw_df)
    assert normalized_df.schema.simpleString() == schemas.DELIVERIES.simpleString()
    assert collect_sorted_rows(normalized_df) == [
        ("7", 0, 3, 0, "A", "B", 2, 0, "Oval", APRIL_5, False, True, False)
    ]


def test_build_matches_table_without_line_numbers_skips_blank_venues(spark):
    rows = [
        ("1", " ", None, False, False, False),
        ("1", "Oval", None, True, False, False),
        ("1", None, APRIL_5, False, False, False),
    ]
    assert collect_sorted_rows(
        build_matches_table(spark.createDataFrame(rows, schemas.MATCHES))
    ) == [("1", "Oval", APRIL_5, True, False, False)]


@pytest.mark.parametrize(
    "name", ["parse_raw_deliveries", "normalize_deliveries", "parse_ball_lines"]
)
def test_codegen_method_size_is_within_jit_limit(
    spark, odd_dir, configure, capsys, name
):
    configure("spark.sql.adaptive.enabled", "false")
    QUERIES[name](spark, odd_dir).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= MAX_JIT_METHOD_BYTES


def test_parse_raw_deliveries_handles_null_empty_and_duplicate_files(spark, tmp_path):
    malformed = make_match_file(
        make_ball_line(
            innings=" 2 ", position="1.2.3", batter=" ", runs="-3.9", extras="x"
        )
    )
    files = [
        ("odd.csv", malformed),
        ("odd.csv", malformed),
        (None, malformed),
        ("empty.csv", b""),
        ("null.csv", None),
    ]
    folder = write_tables(
        tmp_path,
        match_files=[
            {"file_name": name, "content": content} for name, content in files
        ],
    )
    delivery = ("odd", 1, 2, 1, 2, "", "Bo", -3, 0, "")
    placeholder = ("empty", 0, 0, 0, 0, "", "", 0, 0, "")
    assert [
        row[:10]
        for row in collect_sorted_rows(QUERIES["parse_raw_deliveries"](spark, folder))
    ] == [placeholder, delivery, delivery]


def test_parse_ball_lines_handles_null_empty_and_duplicate_files(spark, tmp_path):
    malformed = make_match_file(
        "ball,1,0.1",
        "ball,x,7,,,,,,",
        make_ball_line(batter="\tAsha ", ending="1e1,nan, 3,,-5, lbw ,Asha"),
    )
    files = [
        ("odd.csv", malformed),
        ("odd.csv", malformed),
        (None, malformed),
        ("empty.csv", b""),
        ("null.csv", None),
    ]
    folder = write_tables(
        tmp_path,
        match_files=[
            {"file_name": name, "content": content} for name, content in files
        ],
    )
    blank_row = ("odd", 2, 0, 0, 0, "", "", "", "", 0, 0, 0, 0, 0, 0, 0, "", "")
    trimmed_row = (
        "odd",
        3,
        1,
        0,
        1,
        "Reds",
        "Asha",
        "Nim",
        "Bo",
        1,
        0,
        10,
        0,
        3,
        0,
        -5,
        "lbw",
        "Asha",
    )
    assert collect_sorted_rows(QUERIES["parse_ball_lines"](spark, folder)) == [
        blank_row,
        blank_row,
        trimmed_row,
        trimmed_row,
    ]
