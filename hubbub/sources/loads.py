"""Parquet tables written in named, idempotent loads.

A load is a micro-batch, a day of the archive or any other batch of data. It is committed with a single rename, and
a load whose name is already committed is skipped, so a job that failed at any point can safely be rerun.
Committed data is never modified or deleted. Each table supports only one writer at a time.
"""

import re
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, rank
from pyspark.sql.types import StructType

from hubbub.functions.times import day_label
from hubbub.operators.skew import lookup_join
from hubbub.schemas import FEED_SCHEMA, POSTS_DDL, as_ddl
from hubbub.sources.folders import Draft, exists, make_folder, names_in
from hubbub.sources.tables import empty_table, read_parquet


def validate_load_name(load: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]{0,127}", load):
        raise ValueError(
            f"a load's name takes up to 128 letters, digits, dots, dashes and underscores: {load!r}"
        )
    return load


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of `schema`. Selecting first makes a missing column fail instead of becoming null."""
    target_schema = StructType.fromDDL(schema)
    return df.select(target_schema.names).to(target_schema)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by ``load=NAME``, readable by any Parquet reader.

    If `dated_by` is set, each load is subpartitioned into ``day=yyyy-MM-dd`` by the UTC date of that column.
    """

    spark: SparkSession
    path: str
    schema: str
    dated_by: str | None = None

    @property
    def _folder_columns(self) -> list[str]:
        return ["load", "day"] if self.dated_by else ["load"]

    def loads(self) -> list[str]:
        return [name.removeprefix("load=") for name in names_in(self.spark, self.path)]

    def has(self, load: str) -> bool:
        return exists(self.spark, self._folder(load))

    def append(self, df: DataFrame, load: str) -> None:
        self.append_loads(df.withColumn("load", lit(load)), [load])

    def append_loads(self, df: DataFrame, loads: Collection[str]) -> None:
        """Append several loads in one pass. The ``load`` column identifies the load that each row belongs to."""
        pending_loads = [load for load in loads if not self.has(load)]
        if not pending_loads:
            return
        df = _conform_to_schema(
            df.filter(col("load").isin(pending_loads)), f"{self.schema}, load STRING"
        )
        if self.dated_by:
            # Rebalance so that a low-volume day produces one file and a high-volume day is split across tasks.
            df = df.withColumn("day", day_label(self.dated_by)).hint(
                "rebalance", "load", "day"
            )
        with Draft(self.spark, self.path) as staging:
            df.write.partitionBy(*self._folder_columns).parquet(staging.path)
            for load in pending_loads:
                staging.publish(f"load={load}")

    def read(self, with_folders: bool = False) -> DataFrame:
        """Read all rows. `with_folders` includes the partition columns (``load``, ``day``) for partition pruning."""
        schema = ", ".join(
            [self.schema, *(f"{name} STRING" for name in self._folder_columns)]
        )
        if exists(self.spark, self.path):
            df = self.spark.read.schema(schema).parquet(self.path)
        else:
            df = empty_table(self.spark, schema)
        return df if with_folders else df.drop(*self._folder_columns)

    def read_load(self, load: str) -> DataFrame:
        return read_parquet(self.spark, self._folder(load), self.schema)

    def days_of(self, load: str) -> list[str]:
        """List the day partitions of a load. Applies only to tables with `dated_by` set."""
        return [
            name.removeprefix("day=")
            for name in names_in(self.spark, self._folder(load))
        ]

    def _folder(self, load: str) -> str:
        return f"{self.path}/load={validate_load_name(load)}"


def posts_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the 13-column posts table, partitioned by each post's creation date."""
    return AppendTable(spark, path, POSTS_DDL, dated_by="created_at")


def is_partitioned_by_day(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has the partition layout of a `posts_table`."""
    load_dirs = (name for name in names_in(spark, path) if name.startswith("load="))
    return any(
        name.startswith("day=")
        for load_dir in load_dirs
        for name in names_in(spark, f"{path}/{load_dir}")
    )


def read_posts_at(spark: SparkSession, path: str) -> DataFrame:
    """Read any posts table with a UTC ``day`` string column. Filtering on it prunes day partitions, if present."""
    if is_partitioned_by_day(spark, path):
        return posts_table(spark, path).read(with_folders=True).drop("load")
    return read_parquet(spark, path, POSTS_DDL).withColumn(
        "day", day_label("created_at")
    )


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected messages, each with its raw payload and rejection reason."""
    return AppendTable(spark, path, f"{FEED_SCHEMA}, kind STRING, reject_reason STRING")


def id_range_partition(column: str) -> str:
    """Build an `UpsertTable.part` expression for post IDs. IDs are time-prefixed, so a range spans about three days."""
    return f"shiftright({column}, 50)"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each load replaces all rows for its keys. Without a `key`, it is append-only.

    The `n`-th load writes only its own rows, as a delta in version directory `n`. Compaction is tiered: every
    `merge_every` directories in a tier are merged by the load that completes the group. Readers therefore merge only
    a few directories, determined by `n` alone, and write amplification is logarithmic. Keys must not be null.

    `part` is an integer SQL expression that depends only on the key. It partitions each version directory, so a job
    can read just the partitions it needs regardless of the table's size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    merge_every: int = 8
    part: str | None = None

    def __post_init__(self):
        if self.merge_every < 2:
            raise ValueError("it takes at least two folders to merge")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UpsertTable":
        """Open the existing table at `path` using its stored schema and layout metadata."""
        if not exists(spark, f"{path}/schema"):
            raise FileNotFoundError(f"no table has been written to {path}")
        schema = spark.read.parquet(f"{path}/schema").schema
        layout = schema[0].metadata
        return cls(
            spark,
            path,
            as_ddl(schema),
            layout["key"],
            layout["merge_every"],
            layout["part"],
        )

    def has(self, load: str) -> bool:
        attempted_versions = names_in(
            self.spark, f"{self.path}/loads/{validate_load_name(load)}"
        )
        return any(
            exists(self.spark, f"{self.path}/{version}/_{load}")
            for version in attempted_versions
        )

    def is_new(self) -> bool:
        return not self._is_written(1)

    def upsert(
        self, df: DataFrame, load: str, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert a load. Existing rows for the keys in `withdrawn` are deleted even if `df` has no replacements."""
        if self.has(load):
            return
        version = self._count() + 1
        changes = _conform_to_schema(df, self.schema).withColumn(
            "_withdrawn", lit(False)
        )
        if withdrawn is not None:
            tombstones = withdrawn.select(*self.key, lit(True).alias("_withdrawn"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(version))
        if paths_to_compact := [
            f"{self.path}/{v}"
            for v in self._live(version - 1)
            if v not in self._live(version)
        ]:
            changes = self._newest(changes.unionByName(self._stored(paths_to_compact)))

        writer = changes.write
        if self.part:
            partitioned_df = changes.withColumn("part", expr(self.part)).hint(
                "rebalance", "part"
            )
            writer = partitioned_df.sortWithinPartitions(
                "part", *self.key
            ).write.partitionBy("part")
        with Draft(self.spark, self.path) as staging:
            writer.parquet(f"{staging.path}/{version}")
            self._record_schema(staging)
            # Record the load's target version first. The marker in that version confirms the commit once published.
            make_folder(self.spark, f"{self.path}/loads/{load}/{version}")
            make_folder(self.spark, f"{staging.path}/{version}/_{load}")
            staging.publish(str(version))

    def read(self) -> DataFrame:
        """Read a snapshot of the current rows. Later loads do not affect the returned DataFrame."""
        paths = [f"{self.path}/{version}" for version in self._live(self._count())]
        df = self._stored(paths[:1])
        deltas_df = self._stored(paths[1:])
        if len(paths) > 1:
            unchanged_df = (
                df.join(deltas_df.select(*self.key), list(self.key), "left_anti")
                if self.key
                else df
            )
            df = self._newest(deltas_df).unionByName(unchanged_df)
        return _drop_tombstones(df)

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the current rows for the given `part` values, without listing or opening other partitions."""
        return _drop_tombstones(self._newest(self._stored_parts(partitions)))

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up the current rows matching `keys`, a materialized table of key columns that determine `part`."""
        partitions = [
            part for (part,) in keys.selectExpr(self.part).distinct().collect()
        ]
        df = lookup_join(
            self._stored_parts(partitions),
            keys.distinct(),
            keys.columns,
            "left_semi",
            rereadable=True,
        )
        return _drop_tombstones(self._newest(df))

    def _is_written(self, version: int) -> bool:
        return exists(self.spark, f"{self.path}/{version}")

    def _count(self) -> int:
        """Count committed loads by binary search, because a directory listing would grow with every load."""
        upper_bound = 1
        while self._is_written(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda v: not self._is_written(v),
        )

    def _live(self, count: int) -> list[int]:
        """Return the versions that make up the snapshot after `count` loads, oldest first."""
        versions, span = [], 1
        while count:
            if count % (span * self.merge_every):
                versions.insert(0, count)
                count -= span
            else:
                span *= self.merge_every
        return versions

    def _stored(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, _withdrawn BOOLEAN, _version INT"
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _stored_parts(self, partitions: Collection[int]) -> DataFrame:
        paths = (
            f"{self.path}/{version}/part={part}"
            for version in self._live(self._count())
            for part in partitions
        )
        return self._stored([path for path in paths if exists(self.spark, path)])

    def _newest(self, changes: DataFrame) -> DataFrame:
        if not self.key:
            return changes
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return changes.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _record_schema(self, staging: Draft) -> None:
        if not exists(self.spark, f"{self.path}/schema"):
            empty_df = empty_table(self.spark, self.schema)
            layout = {
                "key": list(self.key),
                "merge_every": self.merge_every,
                "part": self.part,
            }
            empty_df.withMetadata(empty_df.columns[0], layout).write.parquet(
                f"{staging.path}/schema"
            )
            staging.publish("schema")


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT _withdrawn").drop("_withdrawn", "_version")
