"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubbub.schemas import FEED_SCHEMA, POSTS_DDL, TABLE_SCHEMAS

START_TIME = datetime(2021, 3, 10, tzinfo=UTC)

_SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def get_data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    return START_TIME + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def create_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table. Extra trailing tuple values are ignored, so a test case can include its expected result."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def post(id: int | None, **changes) -> dict:
    """Build a row of the posts table, with `changes` overriding the defaults."""
    defaults = {
        "text": "words",
        "lang": "en",
        "created_at": START_TIME,
        "user_verified": False,
        "user_followers": 10,
    }
    return {"id": id, **defaults, "factchecked": False, "keywords": [], **changes}


def create_posts_df(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    return create_df(spark, posts, POSTS_DDL)


def payload(location: str | None = "Berlin, Germany", **changes) -> str:
    """Build the JSON payload of a synthetic standalone post, with `changes` overriding the defaults."""
    defaults = {
        "id": 1,
        "text": "short",
        "lang": "en",
        "created_at": "Wed Mar 10 12:00:00 +0100 2021",
        "truncated": False,
        "is_quote_status": False,
        "user": {"verified": False, "followers_count": 100, "location": location},
    }
    return json.dumps(defaults | changes)


def create_feed_df(
    spark: SparkSession, payloads: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    rows = [
        (message_id, at(11, seconds=message_id), text)
        for message_id, text in enumerate(payloads, first_id)
    ]
    return create_df(spark, rows, FEED_SCHEMA)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write each named input table to `folder` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, converting timestamps to UTC."""
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in df.collect()
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            str(v.timestamp() if isinstance(v, datetime) else v)
            for v in row
            if not isinstance(v, float)
        ]
        return non_floats, [round(v, 7) for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order."""
    actual_rows = _sort_rows(rows_of(df))
    expected_rows = _sort_rows(
        rows_of(expected) if isinstance(expected, DataFrame) else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` is non-empty and matches the schema and rows of `sql` run in DuckDB over `data_dir`."""
    connection = create_duckdb_connection(data_dir)
    columns = connection.sql(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, _SQL_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in columns
    ]
    expected = connection.sql(sql).fetchall()
    assert expected, "two empty results prove nothing"
    assert_rows_equal(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `DataFrame.explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
