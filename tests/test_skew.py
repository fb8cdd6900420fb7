from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, spark_partition_id

from hubbub.operators import graphs, skew
from hubbub.operators.subjects import generate_pairs
from hubbub.plans import geo, models
from hubbub.sources.folders import materialize
from hubbub.sources.tables import is_stored_size_within
from hubbub.streaming.runner import start_batch_writer
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return 3,000 skewed rows: a third have the hot key 0, and a tenth of the rest have a null key."""
    return spark.range(3_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 50 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(60).selectExpr("nullif(id % 30, 7) AS key", "id AS value")
    assert_rows_equal(
        skew.salted_join(skewed, right_df, ["key"], how, rows_per_task=20),
        skewed.join(right_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    joined_df = skew.salted_join(
        skewed, spark.range(50).toDF("key"), ["key"], rows_per_task=20
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0))
            .collect()
        )
    assert max(hot_key_count for _, hot_key_count in partition_counts) < 300


def test_lookup_join_broadcasts_only_tables_known_to_be_small(
    spark, skewed, monkeypatch
):
    unknown_size_df = spark.range(50).toDF("key")
    materialized_df = materialize(unknown_size_df)
    assert "SortMergeJoin" not in get_physical_plan(
        skew.lookup_join(skewed, materialized_df, ["key"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        skew.lookup_join(skewed, unknown_size_df, ["key"])
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    assert "SortMergeJoin" in get_physical_plan(
        skew.lookup_join(skewed, materialized_df, ["key"])
    )


def test_queries_without_reference_sql_return_same_rows_without_broadcasts(
    spark, tables, request
):
    queries = [
        geo.fuzzy_lookup,
        geo.fuzzy_place_match,
        geo.location_spelling_clusters,
        models.discussion_topics,
    ]
    queries += [
        models.forecast_controversy,
        models.forecast_discussion_size,
        models.infer_missing_country,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        broadcast_results = list(
            pool.map(lambda query: rows_of(query(spark, tables)), queries)
        )
        request.getfixturevalue("as_if_large")
        list(
            pool.map(
                lambda query, rows: assert_rows_equal(query(spark, tables), rows),
                queries,
                broadcast_results,
            )
        )
    assert all(broadcast_results)


def test_large_highly_compressed_table_is_not_broadcast(spark):
    many_rows_df = spark.range(5_000_000).selectExpr("1L AS key")
    wide_rows_df = spark.range(2_000).selectExpr(
        "id AS key", "array(struct(repeat('x', 50000))) AS value"
    )
    for df in map(materialize, (many_rows_df, wide_rows_df)):
        assert is_stored_size_within(
            df, skew.BROADCAST_BYTES
        ) and not skew.fits_broadcast(df)


def test_salted_join_does_not_recompute_input(spark, skewed):
    joined_df = skew.salted_join(
        skewed.distinct(), spark.range(50).toDF("key"), ["key"], rows_per_task=20
    )
    assert "Aggregate" not in get_physical_plan(joined_df)


def test_star_graph_edges_are_deduplicated_before_joins(spark, monkeypatch):
    max_occurrences = []

    def spy(df, *args, **kwargs):
        max_occurrences.append(
            df.groupBy(df.columns).count().agg(F.max("count")).first()[0]
        )
        return skew.lookup_join(df, *args, **kwargs)

    monkeypatch.setattr(graphs, "lookup_join", spy)
    star_edges_df = spark.range(2, 500).selectExpr(
        "id", "explode(array(0L, 1L)) AS hub"
    )
    assert_rows_equal(
        graphs.find_components(star_edges_df), [(node, 0) for node in range(1, 500)]
    )
    assert max(max_occurrences) == 1


def test_pair_generation_distributes_large_array_across_partitions(spark):
    lists_df = spark.range(1).selectExpr(
        "id AS list_id", "1L AS count", "sequence(1L, 2000L) AS numbers"
    )
    pairs_df = (
        generate_pairs(lists_df, 8)
        .withColumn("task", spark_partition_id())
        .filter("number_a < number_b")
    )
    partition_counts = [
        count for _, count in pairs_df.groupBy("task").count().collect()
    ]
    assert sum(partition_counts) == 2000 * 1999 // 2 > 3 * max(partition_counts)


def test_running_totals_match_window_partitioned_by_key(skewed):
    df = skewed.dropna().selectExpr("key", "id DIV 7 AS time", "id % 5 - 2 AS amount")
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", F.sum("amount").over(window.orderBy("time")), F.sum("amount").over(window)
    )
    assert_rows_equal(
        skew.add_running_totals(df, ["key"], "time", expr("time DIV 10"), ["amount"]),
        expected_df,
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = skew.add_global_row_number(
            spark.range(1_000).repartition(5), [desc("id")], "place"
        )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(numbered_df, [(id, 1_000 - id) for id in range(1_000)])


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        skew.top_per_group(skewed, ["key"], ["id"], 3)
    )


def test_stream_is_partially_deduplicated_before_state_store(spark, skewed, tmp_path):
    skewed.select("key").repartition(2).write.parquet(str(tmp_path / "keys"))
    deduplicated_df = skew.deduplicate(
        spark.readStream.schema("key BIGINT").parquet(str(tmp_path / "keys"))
    )
    output_rows = []
    query = start_batch_writer(
        deduplicated_df,
        lambda batch_df, load: output_rows.extend(rows_of(batch_df)),
        str(tmp_path),
        interval=None,
    )
    query.awaitTermination()
    assert_rows_equal(skewed.select("key").distinct(), output_rows)
    assert query.lastProgress.stateOperators[0].customMetrics[
        "numDroppedDuplicateRows"
    ] <= len(output_rows)
