"""Read the corpus and join findings back to rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    md5,
    struct,
    unhex,
)

from hubbub.sources.tables import is_underpartitioned, table_path

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a limit is already configured.

    Each task holds several off-heap copies of its batch, which adds up to hundreds of megabytes by default.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it to use all cores if it has very few files."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if is_underpartitioned(docs)
        else docs
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_fingerprint() -> Column:
    """Return a 128-bit hash of ``doc_id`` and ``text`` as a join key. It is never null, and only duplicates share it."""
    return unhex(
        md5(concat(expr("coalesce(string(doc_id), '')"), lit(":"), text_or_empty()))
    ).alias("key")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(row, key)``, nesting the input columns in ``row`` to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"), row_fingerprint())


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(key, doc_id, text)``, cast to the types that Python tasks expect."""
    return docs.select(
        row_fingerprint(), col("doc_id").cast("bigint"), col("text").cast("string")
    )


def join_findings(docs: DataFrame, findings: DataFrame, col_name: str) -> DataFrame:
    """Left join the array column `col_name` from `findings`, which must have at most one row per `row_fingerprint`.

    Unmatched rows get an empty array. An existing column of the same name in `docs` is replaced.
    """
    joined_df = keyed_rows(docs.drop(col_name)).join(findings, "key", "left")
    return joined_df.select("row.*", coalesce(col_name, array()).alias(col_name))
