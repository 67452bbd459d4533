"""Helpers for building small test inputs and comparing results."""

import csv
import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.catalog import load_sql_statements, prepend_shared_ctes
from feedpulse.sources.tables import SCHEMAS, Tables

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def sweep_params(names, *extra_defaults):
    """Return pytest params; only nightly reports and ``extra_defaults`` run without ``-m sweep``."""
    default_names = {
        "video_performance",
        "tag_view_rates",
        "tag_performance",
        "top_creators_window",
        *extra_defaults,
    }
    return [
        pytest.param(name, marks=() if name in default_names else pytest.mark.sweep)
        for name in names
    ]


def ms(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def post(
    video_id, user_id, published, tags="[]", counters=(0, 0, 0, 0), fetched="2018-11-30"
):
    """Build a posts row. ``published`` is an ISO timestamp, epoch milliseconds or None."""
    publish_ms = ms(published) if isinstance(published, str) else published
    return (
        video_id,
        user_id,
        publish_ms,
        tags,
        *counters,
        datetime.fromisoformat(fetched),
    )


def make_response(response_id, endpoint, **record_lists):
    """Build an API response row whose JSON payload contains the given lists of records."""
    return (
        response_id,
        endpoint,
        datetime(2018, 11, 30, 6),
        json.dumps({"data": record_lists}),
    )


def make_df(spark, schema, records):
    """Create a DataFrame from tuples. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(schema, records), SCHEMAS.get(schema, schema)
    )


def make_tables(spark, **records):
    """Create input tables from the given rows. Unspecified tables are empty."""
    return Tables(
        spark, **{name: make_df(spark, name, records.get(name, [])) for name in SCHEMAS}
    )


def append_parquet_file(folder, name, records):
    """Append the records as one Parquet file to the table ``name`` in ``folder``."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(name, records), table_dir / ".landing")
    (table_dir / ".landing").rename(path)


def write_text(path, text):
    """Write a UTF-8 file, creating parent directories, and return its path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_csv_records(folder, header=None):
    """Read the records of a CSV output directory in file order using Python's ``csv`` module."""
    part_files = sorted(Path(folder).glob("part-*"))
    records = []
    assert part_files
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as file:
            file_header, *data_rows = csv.reader(file, strict=True)
        assert header in (None, file_header)
        records += data_rows
    return records


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def with_injected_failure(df):
    """Return a copy of the DataFrame that fails the job when any row is evaluated."""
    return df.repartition(2).where(
        assert_true(rand() < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )


def stopped():
    """Return a context manager asserting that the block raises the injected failure."""
    return pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE)


def rows(result, *columns):
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def sorted_rows(result, *columns):
    """Return the rows of a DataFrame or list, sorted with nulls first."""
    records = result if isinstance(result, list) else rows(result, *columns)
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that two lists of rows match in order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
    return connection


def assert_matches_sql(result, name, folder):
    """Assert that a DataFrame matches DuckDB's result for the named query's SQL statement."""
    statement = load_sql_statements()[name]
    cursor = connect_duckdb(folder).execute(statement)
    assert result.columns == [column[0] for column in cursor.description]
    actual, expected = rows(result), cursor.fetchall()
    if "\nORDER BY" not in statement:
        actual = sorted_rows(actual)
        expected = sorted_rows(expected)
    assert_same_rows(actual, expected)


def query_duckdb(folder, sql):
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    return connect_duckdb(folder).execute(prepend_shared_ctes(sql)).fetchall()


@contextmanager
def configured(spark, settings):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, r, strict=True)) for r in records], arrow_schema
    )


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b
