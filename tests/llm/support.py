"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir, create_df

DOCUMENTS = "doc_id BIGINT, text STRING"

# Names that collide with the operators' internal or output columns.
CLASHING_NAMES = (
    "row",
    "key",
    "group",
    "number",
    "item",
    "size",
    "digest",
    "node",
    "first",
    "score",
    "toxic",
    "start",
    "end",
    "spans",
    "secrets",
    "licences",
    "language",
    "personal_data",
    "shard",
    "slot",
    "owner",
    "_range",
    "_place",
    "_key",
    "_salt",
    "a.b",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), DOCUMENTS)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def generate_text(
    count: int, seed: int, syllables: str = "ka lo mi nu ser tho ring vy pul wen"
) -> str:
    """Generate `count` space-separated words from random syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(count)
    )


def read_input_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
