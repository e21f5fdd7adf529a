"""Helpers for comparing results and building small test tables."""

import datetime
import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from longstop import schemas
from longstop.catalog import QUERIES

NOON = datetime.datetime(2020, 5, 1, 12, tzinfo=datetime.UTC)


def get_reference_sql(query_name):
    """Return a query's reference SQL from its sibling ``sql`` module, or None if it has none."""
    module_name = QUERIES[query_name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_name in schemas.TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                conn.sql(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(conn.sql(sql))


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as tuples, sorted by their non-float values."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)),
        key=_non_float_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        (
            sorted(t, key=_non_float_sort_key)
            if isinstance(t, list)
            else collect_sorted_rows(t)
        )
        for t in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        if found != wanted:
            assert len(found) == len(wanted) and all(
                map(_values_match, found, wanted)
            ), f"{found} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result, query_name, data_dir):
    """Assert that a DataFrame's columns, types and rows match the query's reference SQL, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(get_reference_sql(query_name), data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ], expected.schema
    assert_same_rows(actual, expected)
    return actual.num_rows


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dictionaries using the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name]))


def make_dataframe(spark, table_name, rows):
    """Build a DataFrame from dictionaries using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_tables(folder, **tables):
    """Write each list of dictionaries as a Parquet table in ``folder`` and return the directory path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), Path(folder) / f"{table_name}.parquet"
        )
    return str(folder)


def make_ball_line(
    innings=1,
    position="0.1",
    batter="Asha",
    bowler="Bo",
    runs=1,
    extras=0,
    ending=',,,,,"",""',
):
    """Format a ball record as a match file line."""
    return (
        f"ball,{innings},{position},Reds,{batter},Nim,{bowler},{runs},{extras},{ending}"
    )


def make_match_file(*lines):
    """Return the bytes of a match file containing the given lines."""
    return "".join(f"{line}\n" for line in lines).encode()


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(target, attribute, when, after=False):
    """Return a patch that raises ``Stopped`` on calls whose arguments satisfy ``when``.

    The exception is raised before the original call runs, or after it returns if ``after`` is true.
    """
    original = getattr(target, attribute)

    def wrapper(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target, attribute, wrapper)


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
