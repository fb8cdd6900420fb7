import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hubbub.llm import queries, sharding
from hubbub.llm.sharding import assign_shards, write_shards
from tests.llm.brute_force import minimax_capacity
from tests.llm.support import (
    DOCUMENTS,
    documents,
    read_input_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, session_settings


def compute_shard_sizes(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    sizes, counts = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == counts[row.shard]
        counts[row.shard] += 1
        sizes[row.shard] += row["size"]
    return sizes


@pytest.mark.parametrize(
    ("seed", "shards", "spread"), [(0, 1, 1), (1, 5, 0.3), (2, 7, 1), (3, 12, 3)]
)
def test_max_shard_size_matches_optimal_contiguous_partitioning(
    spark, monkeypatch, seed, shards, spread
):
    monkeypatch.setattr(sharding, "CELL_BITS", 3)
    rng = random.Random(seed)
    rows = [(n, n // 2, 1 + int(rng.lognormvariate(5, spread))) for n in range(120)]
    docs_df = create_df(spark, rows, "doc_id BIGINT, host INT, weight BIGINT")
    sharded_rows = (
        assign_shards(docs_df, shards, col("host"), col("weight"))
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in sharded_rows] == list(range(120))
    assert (
        len({(row.host, row.shard) for row in sharded_rows}) == 60
        and sharded_rows[-1].shard < shards
    )
    group_sizes = [first[2] + second[2] for first, second in zip(rows[::2], rows[1::2])]
    assert max(compute_shard_sizes(sharded_rows).values()) == minimax_capacity(
        group_sizes, shards
    )


def test_trailing_shards_are_not_underfilled(spark):
    sizes = compute_shard_sizes(
        assign_shards(documents(spark, [f"{n:02d}" for n in range(100)]), 24).collect()
    )
    assert sorted(sizes.values()) == 20 * [40] + 4 * [50]


def test_hot_key_spans_tasks_and_other_shards_stay_balanced(spark):
    texts = [f"{n:04d}" if n % 3 else "copy" for n in range(900)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_rows = (
            assign_shards(documents(spark, texts), 21)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    duplicate_rows = [row for row in sharded_rows if row.text == "copy"]
    assert (
        len({row.shard for row in duplicate_rows})
        == 1
        < len({row.task for row in duplicate_rows})
    )
    assert sorted(compute_shard_sizes(sharded_rows).values())[-2:] in (
        [12 * count, 12 * 300] for count in (30, 31, 32)
    )


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "é🔥"),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 500_000),
    ]
    docs_df = with_clashing_columns(create_df(spark, rows, DOCUMENTS))
    sharded_df = assign_shards(docs_df, 24)
    assert sorted(compute_shard_sizes(sharded_df.collect()).values()) == [
        14,
        16,
        26,
        500_008,
    ]
    assert_rows_equal(
        sharded_df.drop("size", "shard", "slot"), docs_df.drop("size", "shard", "slot")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard", "slot"]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(columns),
        sharded_df.select(columns),
    )
    assert_rows_equal(assign_shards(docs_df.limit(0), 24), [])


def test_corpus_shards_are_balanced_and_duplicates_are_colocated(spark):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_input_rows("documents", "doc_id", "text")
    }
    sharded_df = queries.document_shards(spark, get_data_dir("sf0.01"))
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    sharded_rows = sharded_df.collect()
    sizes = compute_shard_sizes(sharded_rows)
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) < 1.1 * sizes.total() / 24
    )
    assert len({(texts[row.doc_id], row.shard) for row in sharded_rows}) == len(
        set(texts.values())
    )
