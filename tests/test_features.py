"""Tests for the feature job and validators."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from longstop import schemas
from longstop.plans.adopt import import_tables
from longstop.sources.tables import load
from tests.helpers import make_arrow_table, assert_same_rows

FLAGS = dict.fromkeys(schemas.FLAGS, False)
MATCHES = [{"match_id": match_id, **FLAGS} for match_id in ("played", "washed out")]
DELIVERIES = [
    dict(
        zip(["match_id", "innings", "batsman", "bowler", "runs", "wicket"], values),
        over=0,
        ball=1,
        **FLAGS,
    )
    for values in [
        ("played", 1, "Asha", "Bo", 4, 0),
        ("played", 1, " ", "Bo", 1, 1),
        ("played", 3, "Bo", "asha", 6, 0),
        ("played", 0, "Unread", "Bo", 50, 1),
        ("washed out", 0, "", "", 0, 0),
        ("unlisted", 2, "Asha", "Bo", 0, 0),
    ]
]


def errors(report_df):
    (row,) = report_df.collect()
    assert row.ok == (row.errors == [])
    return row.errors


@pytest.mark.parametrize(
    "time_type", ["datetime64[ns]", "datetime64[us]", "datetime64[us, UTC]"]
)
def test_imports_tables_written_by_pandas(spark, tmp_path, configure, time_type):
    configure("spark.sql.session.timeZone", "America/Lima")
    source_tables = {"matches": MATCHES, "deliveries": DELIVERIES}
    source_tables = {
        name: [{**rows[0], "date": datetime.date(2017, 4, 5)}, *rows[1:]]
        for name, rows in source_tables.items()
    }
    for name, rows in source_tables.items():
        make_arrow_table(name, rows).to_pandas().astype({"date": time_type}).to_parquet(
            tmp_path / f"{name}.parquet"
        )
    import_tables(spark, tmp_path, tmp_path / "adopted")
    for name, rows in source_tables.items():
        assert_same_rows(
            load(spark, tmp_path / "adopted", name), make_arrow_table(name, rows)
        )
