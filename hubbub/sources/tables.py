"""Readers for the input tables, each a Parquet file or directory named ``NAME.parquet`` in one data directory."""

from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    map_entries,
    octet_length,
    struct,
    timestamp_seconds,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hubbub.functions.times import DAY, time_bucket
from hubbub.schemas import TABLE_SCHEMAS
from hubbub.sources.folders import exists, get_file_size, materialize

MIB = 1 << 20

# A Parquet file of this size or less may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * MIB

# A table with more files than this is treated as large without checking the file sizes.
_MAX_FILES_MEASURED = 256

# Fixed in-memory size of each field in a Spark row, excluding string or array contents.
_FIELD_BYTES = 8

_decoded_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of `schema` from a Parquet file, or recursively from a directory."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    return (
        read_table(spark, data_dir, name)
        if exists(spark, table_path(data_dir, name))
        else None
    )


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_posts")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored feed, repartitioning it if it is underpartitioned so that JSON parsing uses every core."""
    feed = read_table(spark, data_dir, "feed_messages")
    return (
        feed.repartition(spark.sparkContext.defaultParallelism, "message_id")
        if is_underpartitioned(feed)
        else feed
    )


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether `df` is so small, and in so few files, that a scan would leave most cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return 2 * file_count(df) <= cores and is_stored_size_within(df, _ROW_GROUP_BYTES)


def split_off_last_day(df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows before the last UTC day of `time_column` and all others, including null timestamps."""
    last_day = df.agg(time_bucket(F.max(time_column), DAY)).first()[0] or 0
    is_before_last_day = col(time_column) < timestamp_seconds(lit(last_day * DAY))
    return df.filter(is_before_last_day), df.filter(
        ~is_before_last_day | isnull(time_column)
    )


def file_count(df: DataFrame) -> int:
    """Count the input files of `df` without fetching their names from the JVM one by one."""
    return len(df._jdf.inputFiles())


def is_stored_size_within(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether `df` is backed by files totalling at most `limit_bytes`."""
    if not 0 < file_count(df) <= _MAX_FILES_MEASURED:
        return False
    for file in df.inputFiles():
        limit_bytes -= get_file_size(df.sparkSession, unquote(file))
        if limit_bytes < 0:
            return False
    return True


def _value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        value, dtype = map_entries(value), ArrayType(entry_type)
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype),
            lit(2 * _FIELD_BYTES),
        )
    if isinstance(dtype, ArrayType):
        content_bytes = aggregate(
            value, expr("0L"), lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, StringType | BinaryType):
        content_bytes = octet_length(value)
    else:
        return lit(_FIELD_BYTES)
    return coalesce(content_bytes, lit(0)) + _FIELD_BYTES


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df`. The scan runs in a single task, so the input files should be small."""
    if df not in _decoded_sizes:
        [(size_bytes,)] = (
            df.coalesce(1).agg(F.sum(_value_bytes(struct("*"), df.schema))).collect()
        )
        _decoded_sizes[df] = size_bytes or 0
    return _decoded_sizes[df]


def decoded_bytes_agg(df: DataFrame) -> Column:
    """Return `estimate_decoded_bytes` for the columns of `df` as an aggregate that can be observed during a write."""
    return F.sum(_value_bytes(struct(*df.columns), df.schema))


def cache_decoded_bytes(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Cache the measured size of `df` so that `estimate_decoded_bytes` can skip the scan, and return `df`."""
    _decoded_sizes[df] = size_bytes or 0
    return df


def materialize_lookup(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize the lookup side of a join, measuring its size during the write so the join reads it only once."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, decoded_bytes_agg(df).alias("size")), lasting
    )
    return cache_decoded_bytes(materialized, observation.get["size"])


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )
