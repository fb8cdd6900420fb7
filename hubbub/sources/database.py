"""Read and write posts and their metrics in a relational database over JDBC.

A task retried after committing would insert duplicate rows. Tasks therefore write only to a new staging table
owned by the job, and the rows are published once the row count has been validated.
"""

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, from_json, pmod, to_json, xxhash64
from pyspark.sql.types import StructType

from hubbub.schemas import METRICS_SCHEMA, POST_COLUMNS, POSTS_SCHEMA
from hubbub.session import is_local
from hubbub.sources.folders import create_scratch_folder, scratch_scope
from hubbub.sources.loads import validate_load_name

URL_SETTING = "spark.hubbub.database.url"
CONNECTIONS_SETTING = "spark.hubbub.database.connections"
DEFAULT_CONNECTIONS = 8

# Maximum length, in code points, of each text column in the posts table.
COLUMN_WIDTHS = {"text": 500, "lang": 10, "country": 10}

_STAGING_ATTEMPTS = 3

# Name prefix for the jobs' internal tables. Only tables with this prefix are ever dropped.
_INTERNAL_TABLE_PREFIX = "hubbub_rows_"


@dataclass(frozen=True)
class _Dialect:
    instant: str
    word_list: str
    has_arrays: bool
    stores_nul: bool
    replaces_views: bool
    # Derby measures string length in UTF-16 code units, and a code point takes up to two.
    units_per_code_point: int


_DIALECTS = {
    "postgresql": _Dialect(
        "TIMESTAMPTZ",
        "VARCHAR[]",
        has_arrays=True,
        stores_nul=False,
        replaces_views=True,
        units_per_code_point=1,
    ),
    "derby": _Dialect(
        "TIMESTAMP",
        "CLOB",
        has_arrays=False,
        stores_nul=True,
        replaces_views=False,
        units_per_code_point=2,
    ),
}


@dataclass(frozen=True)
class DatabaseTable:
    """A PostgreSQL or Derby table or view, accessed by at most `connections` concurrent tasks.

    `options` are JDBC connection properties, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS
    batch_size: int = 5_000

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z]\w*", self.table, re.ASCII):
            raise ValueError(f"not a plain table name: {self.table!r}")
        if not self.url.startswith(tuple(f"jdbc:{name}:" for name in _DIALECTS)):
            raise ValueError(f"the JDBC address must be one of {', '.join(_DIALECTS)}")

    @classmethod
    def of_session(cls, spark: SparkSession, table: str) -> Self:
        """Create an instance from the session config. Local mode defaults to an in-memory Derby database per table."""
        url = spark.conf.get(URL_SETTING, None)
        if not url and not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to the JDBC address of a database that all executors reach"
            )
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
        return cls(
            spark,
            url or f"jdbc:derby:memory:{table};create=true",
            table,
            connections=connections,
        )

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS[self.url.split(":")[1]]

    @property
    def _target(self) -> str:
        return f'"{self.table}"'

    @property
    def _ledger(self) -> str:
        return f'"{self.table}_loads"'

    def _create_missing(self, table: str, columns_ddl: str) -> None:
        """Create `table` if it does not exist.

        Each table uses a separate transaction because two jobs that read the catalog after changing it can deadlock.
        """
        with self._transaction() as statement:
            if not _has_table(statement, table):
                statement.executeUpdate(f"CREATE TABLE {table} ({columns_ddl})")

    def _create_ledger(self) -> None:
        self._create_missing(self._ledger, "name VARCHAR(160) PRIMARY KEY")

    def _fetch(self, partition_column: str) -> DataFrame:
        """Read the table over parallel JDBC connections, range-partitioned by `partition_column`."""
        with self._transaction() as statement:
            bounds = [
                _query_long(
                    statement, f'SELECT {agg}("{partition_column}") FROM {self._target}'
                )
                for agg in ("min", "max")
            ]
        options = {**self.options, "fetchsize": str(self.batch_size)}
        return self.spark.read.jdbc(
            self.url,
            self._target,
            partition_column,
            *bounds,
            self.connections,
            properties=options,
        )

    def _stage(self, df: DataFrame, staging_table: str) -> int:
        """Bulk-insert `df` into a new staging table and return the expected row count."""
        observation = Observation()
        writer = (
            df.repartition(self.connections)
            .observe(observation, count("*").alias("rows"))
            .write
        )
        writer.option("batchsize", self.batch_size).jdbc(
            self.url, staging_table, "append", dict(self.options)
        )
        return observation.get["rows"]

    @contextmanager
    def _staged(self, df: DataFrame, keep: bool = False) -> Iterator[str]:
        """Write `df` to a new staging table, validate the row count and yield the table name.

        The table is dropped on exit. If `keep` is set, it is dropped only on error.
        """
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f'"{_INTERNAL_TABLE_PREFIX}{uuid.uuid4().hex}"'
            retain_table = False
            try:
                expected_count = self._stage(df, staging_table)
                with self._transaction() as statement:
                    counts_match = (
                        _query_long(statement, f"SELECT count(*) FROM {staging_table}")
                        == expected_count
                    )
                if counts_match:
                    yield staging_table
                    retain_table = keep
                    return
            finally:
                with self._transaction() as statement:
                    if not retain_table and _has_table(statement, staging_table):
                        statement.executeUpdate(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"repeated tasks spoilt all {_STAGING_ATTEMPTS} attempts to stage rows for {self.table}"
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error.

        Spark opens the connection because only its class loader can see a JDBC driver passed with ``--jars``.
        """
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": self._target}
        )
        options = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(settings)
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class PostsDatabase(DatabaseTable):
    """The 13-column posts table. Databases without array support store ``keywords`` as JSON text."""

    table: str = "posts"
    rows_per_part: int = 2_000_000

    def refusal(self) -> Column:
        """Return a column with the post's reject reason, such as ``text_too_long``, or null if the row is valid."""
        cases = [
            f"WHEN length({name}) > {width} THEN '{name}_too_long'"
            for name, width in COLUMN_WIDTHS.items()
        ]
        if not self._dialect.stores_nul:
            cases.append(
                "WHEN contains(concat_ws('', text, lang, country, keywords), chr(0)) THEN 'nul_character'"
            )
        return expr(f"CASE {' '.join(cases)} END")

    def create(self) -> None:
        """Create the posts table and its load-tracking table if they do not exist."""
        columns_ddl = ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in self._column_types().items()
        )
        self._create_ledger()
        self._create_missing(self._target, columns_ddl)

    def has(self, load_name: str) -> bool:
        return self._is_recorded(validate_load_name(load_name))

    def append(self, posts_df: DataFrame, load_name: str) -> None:
        """Append posts idempotently, creating the table if needed. Rows must have a null `refusal`.

        Completed loads are skipped. A large load is split into chunks of about `rows_per_part` rows, each inserted
        and recorded in its own transaction. Chunking depends only on the rows, so retrying a failed load resumes
        at the first uncommitted chunk.
        """
        self.create()
        if self.has(load_name):
            return
        df = posts_df.select(*POST_COLUMNS)
        if not self._dialect.has_arrays:
            df = df.withColumn("keywords", to_json("keywords"))
        with scratch_scope():
            chunks = self._parts(df)
            chunk_names = [
                f"{load_name} {i}/{len(chunks)}" for i in range(1, len(chunks))
            ] + [load_name]
            for chunk_df, chunk_name in zip(chunks, chunk_names):
                if not self._is_recorded(chunk_name):
                    self._move(chunk_df, chunk_name)

    def read(self) -> DataFrame:
        df = self._fetch("id")
        if not self._dialect.has_arrays:
            df = df.withColumn("keywords", from_json("keywords", "ARRAY<STRING>"))
        return _cast_to_schema(df, POSTS_SCHEMA)

    def _column_types(self) -> dict[str, str]:
        dialect = self._dialect
        overrides = {
            "timestamp": dialect.instant,
            "double": "DOUBLE PRECISION",
            "array": dialect.word_list,
        }
        types = {
            c.name: overrides.get(
                c.dataType.typeName(), c.dataType.simpleString().upper()
            )
            for c in POSTS_SCHEMA
        }
        return types | {
            name: f"VARCHAR({n * dialect.units_per_code_point})"
            for name, n in COLUMN_WIDTHS.items()
        }

    def _is_recorded(self, name: str) -> bool:
        with self._transaction() as statement:
            query = f"SELECT count(*) FROM {self._ledger} WHERE name = '{name}'"
            return (
                _has_table(statement, self._ledger)
                and _query_long(statement, query) > 0
            )

    def _parts(self, df: DataFrame) -> list[DataFrame]:
        num_chunks = math.ceil(df.count() / self.rows_per_part)
        if num_chunks <= 1:
            return [df]
        path = create_scratch_folder(self.spark)
        chunked_df = df.withColumn("part", pmod(xxhash64(*df.columns), num_chunks))
        chunked_df.hint("rebalance", "part").write.mode("append").partitionBy(
            "part"
        ).parquet(path)
        materialized_df = self.spark.read.schema(chunked_df.schema).parquet(path)
        return [
            materialized_df.filter(f"part = {i}").drop("part")
            for i in range(num_chunks)
        ]

    def _move(self, df: DataFrame, chunk_name: str) -> None:
        columns = ", ".join(f'"{column}"' for column in POST_COLUMNS)
        casts = ", ".join(
            f'CAST("{column}" AS {sql_type})'
            for column, sql_type in self._column_types().items()
        )
        with self._staged(df) as staging_table, self._transaction() as statement:
            statement.executeUpdate(
                f"INSERT INTO {self._ledger} VALUES ('{chunk_name}')"
            )
            statement.executeUpdate(
                f"INSERT INTO {self._target} ({columns}) SELECT {casts} FROM {staging_table}"
            )


@dataclass(frozen=True)
class MetricsDatabase(DatabaseTable):
    """The 17-column metrics view, backed by the most recently published table."""

    table: str = "metrics"

    def publish(self, metrics_df: DataFrame) -> None:
        """Create or atomically replace the metrics.

        One short transaction points the view at the new table without copying data, so readers see either the
        complete old metrics or the complete new ones, even if publishing fails.
        """
        df = metrics_df.select(StructType.fromDDL(METRICS_SCHEMA).names)
        self._create_ledger()
        with self._staged(df, keep=True) as new_table, self._transaction() as statement:
            result_set = statement.executeQuery(
                f"SELECT name FROM {self._ledger} WHERE name LIKE '\"{_INTERNAL_TABLE_PREFIX}%'"
            )
            previous_table = result_set.getString(1) if result_set.next() else None
            if previous_table and not self._dialect.replaces_views:
                statement.executeUpdate(f"DROP VIEW {self._target}")
            create_clause = (
                "CREATE OR REPLACE" if self._dialect.replaces_views else "CREATE"
            )
            statement.executeUpdate(
                f"{create_clause} VIEW {self._target} AS SELECT * FROM {new_table}"
            )
            if previous_table:
                statement.executeUpdate(f"DROP TABLE {previous_table}")
                statement.executeUpdate(f"DELETE FROM {self._ledger}")
            statement.executeUpdate(
                f"INSERT INTO {self._ledger} VALUES ('{new_table}')"
            )

    def read(self) -> DataFrame:
        return _cast_to_schema(
            self._fetch("tweet_id"), StructType.fromDDL(METRICS_SCHEMA)
        )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(column.name).cast(column.dataType) for column in schema))


def _query_long(statement, query: str) -> int:
    result_set = statement.executeQuery(query)
    result_set.next()
    return result_set.getLong(1)


def _has_table(statement, table: str) -> bool:
    connection = statement.getConnection()
    return (
        connection.getMetaData()
        .getTables(None, connection.getSchema(), table.strip('"'), None)
        .next()
    )
