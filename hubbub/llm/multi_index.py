"""Approximate maximum inner product search, based on Babenko and Lempitsky, "The Inverted Multi-Index" (2012).

Each vector is split into two separately quantised subvectors, and a cell is a pair of centroids. A query probes cells
in order of summed distance until it has enough candidates for the target recall, as measured on a sample. Candidates
are then reranked by exact inner product. The index is partitioned into bounded-size shards, and each query is routed
to the shards it probes.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    collect_list,
    desc,
    expr,
    lit,
    size,
    xxhash64,
)

from hubbub.llm.arrays import parent_indices, concat_ranges, start_offsets
from hubbub.operators.skew import lookup_join, top_per_group
from hubbub.sources.folders import materialize

ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1024

TARGET_RECALL = 0.97
MIN_RECALL = 0.92
SAMPLED_QUERIES = 256

# Approximate number of index entries and queries that a task scores at a time.
SHARD_ENTRIES = 16_384
BLOCK_QUERIES = 1024

_QUERIES_PER_PRODUCT = 256
_KMEANS_STEPS = 12


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first `count` points. Assumes `points` is in random order."""
    centroids = points[:count].copy()
    for _ in range(_KMEANS_STEPS if len(points) else 0):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def traverse_cells(query: np.ndarray, codebooks: list[np.ndarray]) -> Iterator[int]:
    """Yield all cells, nearest first. Distance is the negative inner product, summed over both subvectors.

    The cells form a grid whose axes are the two codebooks, each sorted by distance. A heap tracks the frontier.
    """
    distances = [
        -(centroids @ subvector)
        for centroids, subvector in zip(codebooks, _split_subvectors(query))
    ]
    rows, columns = (
        np.argsort(axis_distances, kind="stable").tolist()
        for axis_distances in distances
    )
    row_distances, column_distances = (
        np.sort(axis_distances).tolist() for axis_distances in distances
    )
    n_centroids = len(rows)
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * n_centroids + columns[column]
        if column == 0 and row + 1 < n_centroids:
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )
        if column + 1 < n_centroids:
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid ``(vec_id, embedding)`` rows as ``(vec_id, vector)``, cast to double precision.

    Drops null ids and vectors that are null, empty or all zeros, or that contain a null or non-finite component.
    The remaining rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    return (
        vectors.filter(is_valid).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. `entries` has ``(shard, cell, vec_id, vector)``, range-sharded in cell order."""

    entries: DataFrame
    codebooks: list[np.ndarray]
    cell_sizes: np.ndarray
    shard_entries: int


def build_index(embeddings: DataFrame, training_vectors: int = 32_768) -> MultiIndex:
    """Index all vectors that pass `filter_valid_vectors` and have the most common dimension.

    Centroids are trained on a sample of `training_vectors` vectors. A large cell spans multiple shards. Other columns
    are ignored, and empty input produces an empty index.
    """
    vectors = materialize(filter_valid_vectors(embeddings))
    dimension_counts = (
        vectors.groupBy(size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
    )
    dimension, n_vectors = dimension_counts.first() or (0, 0)
    vectors = vectors.filter(size("vector") == dimension)
    sample = _to_matrix(
        vectors.orderBy(xxhash64("vec_id")).limit(training_vectors).toArrow()["vector"]
    )
    n_centroids = min(
        math.ceil(math.sqrt(n_vectors / ENTRIES_PER_CELL)), MAX_CENTROIDS, len(sample)
    )
    codebooks = [
        _fit_kmeans(subvectors, n_centroids) for subvectors in _split_subvectors(sample)
    ]

    @arrow_udf("bigint")
    def assign_cell(batch: pa.Array) -> pa.Array:
        row, column = map(
            _nearest_centroids, _split_subvectors(_to_matrix(batch)), codebooks
        )
        return pa.array(row * n_centroids + column)

    quantised = materialize(vectors.withColumn("cell", assign_cell("vector")))
    sizes = np.zeros(n_centroids**2, np.int64)
    cell_counts = quantised.groupBy("cell").count().toArrow()
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    layout = pa.table(
        {"cell": np.arange(len(sizes)), "first": start_offsets(sizes), "size": sizes}
    )
    shard = expr(f"(first + pmod(xxhash64(vec_id), size)) DIV {SHARD_ENTRIES} AS shard")
    entries = quantised.join(
        broadcast(embeddings.sparkSession.createDataFrame(layout)), "cell"
    )
    return MultiIndex(
        entries.select(shard, "cell", "vec_id", "vector"),
        codebooks,
        sizes,
        SHARD_ENTRIES,
    )


def _build_probes(index: MultiIndex, queries: DataFrame, candidates: int) -> DataFrame:
    """Return ``(shard, query_id, query, cells)``: each query's nearest cells covering `candidates` entries, by shard."""
    index_broadcast = queries.sparkSession.sparkContext.broadcast(
        (index.codebooks, index.cell_sizes, index.shard_entries)
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, sizes, shard_entries = index_broadcast.value
        first_shards = start_offsets(sizes) // shard_entries
        size_list = sizes.tolist()
        shard_counts = ((np.cumsum(sizes) - 1) // shard_entries - first_shards + 1) * (
            sizes > 0
        )
        for batch in batches:
            for query_idx, query in enumerate(_to_matrix(batch["query"])):
                cells, n_entries = [], 0
                for cell in traverse_cells(query, codebooks):
                    cells.append(cell)
                    if (n_entries := n_entries + size_list[cell]) >= candidates:
                        break
                cells = np.sort(cells).astype(np.int32)
                shards, offsets = np.unique(
                    concat_ranges(first_shards[cells], shard_counts[cells]),
                    return_index=True,
                )
                probed_cells = np.repeat(cells, shard_counts[cells])
                probes = batch.take(np.full(len(shards), query_idx)).append_column(
                    "shard", pa.array(shards)
                )
                yield probes.append_column(
                    "cells",
                    pa.ListArray.from_arrays(
                        np.append(offsets, len(probed_cells)), probed_cells
                    ),
                )

    return queries.mapInArrow(
        route_queries,
        "query_id bigint, query array<double>, shard bigint, cells array<int>",
    )


def _drop_excess_duplicates(entries: pa.Table, count: int) -> pa.Table:
    """Keep the `count` smallest ids for each distinct vector, since further duplicates cannot appear in any result."""
    entries = entries.sort_by("vec_id")
    vectors = np.ascontiguousarray(_to_matrix(entries["vector"]))
    _, group_ids, sizes = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    return entries.take(
        np.argsort(group_ids, kind="stable")[
            concat_ranges(np.zeros_like(sizes), sizes) < count
        ]
    )


def _inner_products(
    probes: pa.Table, queries: np.ndarray, cells: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with entries in its probed cells (all by default). Others score -inf."""
    if "cells" not in probes.column_names:
        return queries @ vectors.T
    cells_per_query = probes["cells"].combine_chunks()
    probed_cells = cells_per_query.flatten().to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    unique_cells, offsets = np.unique(probed_cells[order], return_index=True)
    queries_per_cell = np.split(
        parent_indices(cells_per_query.value_lengths().to_numpy())[order], offsets[1:]
    )
    products = np.full((len(queries), len(vectors)), -np.inf)
    for query_idx, start, end in zip(
        queries_per_cell,
        np.searchsorted(cells, unique_cells),
        np.searchsorted(cells, unique_cells, "right"),
    ):
        products[query_idx, start:end] = queries[query_idx] @ vectors[start:end].T
    return products


def _rank_tile(
    probes: pa.Table, entries: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    entries = _drop_excess_duplicates(entries, count + 1).sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"])
    for start in range(0, len(probes), _QUERIES_PER_PRODUCT):
        chunk = probes[start : start + _QUERIES_PER_PRODUCT]
        query_ids, queries = chunk["query_id"].to_numpy(), _to_matrix(chunk["query"])
        products = _inner_products(chunk, queries, cells, vectors)
        products[query_ids[:, None] == ids] = -np.inf
        # Matmul rounding varies by position, so rescore everything near or above the cutoff in a fixed summation order.
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        cutoffs = np.array(
            [
                np.partition(row, -count)[-count] if count < len(ids) else -np.inf
                for row in products
            ]
        )
        query_idx, entry_idx = np.nonzero(products > (cutoffs - tolerance)[:, None])
        scores = sum(q[query_idx] * v[entry_idx] for q, v in zip(queries.T, vectors.T))
        order = np.lexsort((ids[entry_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < count
        ]
        results = {
            "query_id": query_ids[query_idx],
            "vec_id": ids[entry_idx],
            "cell": cells[entry_idx],
            "score": scores,
        }
        yield pa.record_batch(results).take(top_k)


def _rank_candidates(index: MultiIndex, probes: DataFrame, count: int) -> DataFrame:
    """Cogroup each shard with blocks of the queries that probe it, then merge the top-k results of all tiles."""
    probes = materialize(probes)
    block_counts = materialize(
        probes.groupBy("shard").agg(ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    )
    probe_side, index_side = (
        lookup_join(side, block_counts, ["shard"], rereadable=True)
        for side in (probes, index.entries)
    )
    probe_side = probe_side.withColumn(
        "block", expr("pmod(xxhash64(query_id), blocks)")
    ).drop("blocks")
    index_side = index_side.withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    ).drop("blocks")

    def rank_tile(tile_probes: pa.Table, entries: pa.Table) -> pa.Table:
        schema = pa.schema(
            {
                "query_id": pa.int64(),
                "vec_id": pa.int64(),
                "cell": pa.int64(),
                "score": pa.float64(),
            }
        )
        return pa.Table.from_batches(
            _rank_tile(tile_probes, entries, count) if len(entries) else [], schema
        )

    tiles = probe_side.groupBy("shard", "block").cogroup(
        index_side.groupBy("shard", "block")
    )
    tile_results = tiles.applyInArrow(
        rank_tile, "query_id bigint, vec_id bigint, cell bigint, score double"
    )
    top_k = top_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], count)
    return top_k.withColumnRenamed("ranking", "rank")


def _filter_valid_queries(index: MultiIndex, queries: DataFrame) -> DataFrame:
    dimension = sum(centroids.shape[1] for centroids in index.codebooks)
    return (
        filter_valid_vectors(queries)
        .filter(size("vector") == dimension)
        .toDF("query_id", "query")
    )


def _brute_force_search(
    index: MultiIndex, queries: DataFrame, count: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return a hash-based sample of `SAMPLED_QUERIES` queries and their exact neighbours from a full index scan."""
    sampled_queries = (
        _filter_valid_queries(index, queries)
        .orderBy(xxhash64("query_id", lit(seed)))
        .limit(SAMPLED_QUERIES)
    )
    sample = materialize(sampled_queries)
    last_shard = max(index.cell_sizes.sum() - 1, 0) // index.shard_entries
    return sample, _rank_candidates(
        index,
        sample.withColumn("shard", expr(f"explode(sequence(0L, {last_shard}L))")),
        count,
    )


def calibrate(
    index: MultiIndex, queries: DataFrame, count: int, recall: float = TARGET_RECALL
) -> int:
    """Return the number of candidates per query needed to reach `recall` on a sample of `queries`."""
    sample, ground_truth = _brute_force_search(index, queries, count, seed=0)
    candidate_counts = [0]
    for row in (
        ground_truth.groupBy("query_id")
        .agg(collect_list("cell").alias("cells"))
        .join(sample, "query_id")
        .collect()
    ):
        cell_scores = np.add.outer(
            *(
                codebook @ subvector
                for codebook, subvector in zip(
                    index.codebooks, _split_subvectors(np.array(row.query))
                )
            )
        )
        candidate_counts += [
            index.cell_sizes[cell_scores.ravel() > cell_scores.flat[cell]].sum()
            for cell in row.cells
        ]
    return int(np.quantile(candidate_counts, recall, method="higher")) + 1


def measure_recall(
    index: MultiIndex, queries: DataFrame, results: DataFrame, count: int
) -> float:
    """Return the recall of `results` on a query sample drawn independently of the one used by `calibrate`."""
    _, ground_truth = _brute_force_search(index, queries, count, seed=1)
    expected = materialize(ground_truth.select("query_id", "vec_id"))
    total = expected.count()
    return (
        results.join(broadcast(expected), expected.columns).count() / total
        if total
        else 1.0
    )


def search(
    index: MultiIndex, queries: DataFrame, count: int, candidates: int
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top `count` entries by inner product.

    Each query probes at least `candidates` nearby entries. `queries` are cleaned with `filter_valid_vectors`, and
    those whose dimension differs from the index return no rows. An entry with the same id as the query is excluded,
    and ties are broken by ascending id.
    """
    probes = _build_probes(
        index, _filter_valid_queries(index, queries), max(candidates, count + 1)
    )
    return _rank_candidates(index, probes, count).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int,
    recall: float = TARGET_RECALL,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Build an index, calibrate it for `recall` and search it, adding the `measure_recall` result as ``sample_recall``.

    While the measured recall is below `min_recall`, the search is retried with twice as many candidates.
    """
    index = build_index(embeddings)
    candidates = calibrate(index, queries, count, recall)
    while True:
        results = materialize(search(index, queries, count, candidates))
        sample_recall = measure_recall(index, queries, results, count)
        if sample_recall >= min_recall or candidates >= index.cell_sizes.sum():
            return results.withColumn("sample_recall", lit(sample_recall))
        candidates *= 2
