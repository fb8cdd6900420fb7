import math

import numpy as np
import pytest

from hubbub.llm import multi_index, queries
from hubbub.llm.multi_index import (
    build_index,
    calibrate,
    nearest_neighbours,
    search,
    traverse_cells,
)
from tests.llm.support import read_input_rows, with_clashing_columns
from tests.support import assert_rows_equal, get_data_dir, create_df

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def product(left: list[float], right: list[float]) -> float:
    return float(np.cumsum(np.multiply(left, right))[-1])


def compute_exact_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-product(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = [rng.normal(size=(9, 3)), rng.normal(size=(9, 2))]
    query = rng.normal(size=5)
    similarities = np.add.outer(codebooks[0] @ query[:3], codebooks[1] @ query[3:])
    assert (
        list(traverse_cells(query, codebooks))
        == np.argsort(-similarities.ravel()).tolist()
    )


def test_embedding_search_has_high_recall_and_exact_scores(spark):
    vectors = dict(read_input_rows("embeddings", "vec_id", "embedding"))
    expected = compute_exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = (
        queries.embedding_neighbours(spark, get_data_dir("sf0.01"))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert (
        compute_recall(actual, expected) == pytest.approx(actual[0].sample_recall)
        and compute_recall(actual, expected) >= 0.9
    )
    assert all(
        row.score == product(vectors[row.query_id], vectors[row.vec_id])
        for row in actual
    )


def test_clustered_vectors_need_few_candidates_and_skewed_cell_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "SHARD_ENTRIES", 200)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 8)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(8, 16))
    points = centroids[np.arange(3000) % 8] + 0.1 * rng.normal(size=(3000, 16))
    points[::3] = -0.01 * centroids[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(embeddings_df, training_vectors=500)
    queries_df = embeddings_df.filter("vec_id % 150 = 1")
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        < 300
    )
    num_candidates = calibrate(index, queries_df, 5)
    expected = compute_exact_neighbours(vectors, range(1, 3000, 150), 5)
    assert num_candidates < 600
    assert (
        compute_recall(search(index, queries_df, 5, num_candidates).collect(), expected)
        >= 0.9
    )


def test_expands_search_when_recall_is_below_minimum(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(600, 32)).tolist()))
    embeddings_df = create_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    actual = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id < 20"),
        10,
        recall=0.75,
        min_recall=0.85,
    ).collect()
    assert (
        compute_recall(actual, compute_exact_neighbours(vectors, range(20), 10)) >= 0.85
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = {vec_id: [0.1, 0.2, 0.3] for vec_id in range(8)} | {
        8: [-1.0, 0.0, 0.0],
        9: [5.0, 5.0, 5.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [math.inf, 1.0, 1.0],
        [9.0, 9.0],
    ]
    rows = [
        *vectors.items(),
        (0, vectors[0]),
        (None, [7.0, 7.0, 7.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_clashing_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    index = build_index(embeddings_df)
    for k in (3, 20):
        assert_rows_equal(
            search(index, embeddings_df, k, candidates=10),
            compute_exact_neighbours(vectors, vectors, k),
        )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    assert_rows_equal(nearest_neighbours(embeddings_df, embeddings_df, 5), [])
