"""Helpers for building test inputs and comparing Spark results with DuckDB."""

import json
import math
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from trackpulse.sources.inputs import create_small_dataframe
from trackpulse.sources.schemas import INPUT_TABLES, MESSAGES

NOW = datetime(2025, 5, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _arrow_type(type_name):
    if type_name.startswith("struct<"):
        fields = (
            field.split(":") for field in type_name[len("struct<") : -1].split(",")
        )
        return pa.struct([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return _ARROW_TYPES[type_name]


def add_parquet_file(data_dir, table_name, rows):
    """Append ``rows``, given as dicts, to a table in ``data_dir`` as a single Parquet file."""
    columns = (column.split() for column in INPUT_TABLES[table_name].split(", "))
    schema = pa.schema([(name, _arrow_type(dtype)) for name, dtype in columns])
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path / "_draft")
    (path / "_draft").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, tables):
    """Write all input tables to ``data_dir``; those missing from ``tables`` are written empty."""
    for name in INPUT_TABLES:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` as views and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    """Run ``sql`` in DuckDB and return the rows as dicts."""
    return run_sql(data_dir, sql).to_pylist()


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` and ``sql`` give the same column names and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def make_messages_df(spark, values, logged_at=NOW - timedelta(days=1)):
    """Build topic messages with offsets 0, 1, ..., encoding dicts as JSON and text as UTF-8."""
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    payloads = [text.encode() if isinstance(text, str) else text for text in texts]
    rows = [
        (0, offset, "events", None, payload, logged_at)
        for offset, payload in enumerate(payloads)
    ]
    return create_small_dataframe(spark, rows, MESSAGES)


class FailingSink:
    """A sink that raises ``OSError`` on every append."""

    def append(self, df, load_id):
        raise OSError("the store is unreachable")


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    return value


def _sorted_rows(table):
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: ([repr(v) for v in row if not isinstance(v, float)], repr(row)),
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=0, abs_tol=1e-9)
    return left == right
