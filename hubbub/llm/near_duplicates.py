"""Near-duplicate detection: MinHash LSH candidates are filtered by b-bit signature and verified on full shingle sets.

The pair list is never materialised. Documents are compared in bounded-size tiles, and each tile emits at most one link
per document:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node that shares an LSH bucket is compared with nodes that have the same anchor, the smallest node id across
   its buckets. This takes linear time and connects most of a group, regardless of its size.
3. For completeness, every pair in a bucket that is still unconnected is filtered by signature and then verified. Only
   pairs involving a node outside the bucket's largest component need to be compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
)

from hubbub.llm.arrays import concat_ranges, slice_by_size, start_offsets
from hubbub.llm.documents import keyed_rows, keyed_texts, limit_arrow_batches
from hubbub.llm.minhash import MinHash, shingle_sets
from hubbub.llm.words import chunk_slices
from hubbub.operators.graphs import find_components
from hubbub.operators.skew import lookup_join
from hubbub.sources.folders import materialize, scratch_scope

SHINGLE_WORDS = 5

# Approximate limits on the nodes and total shingles per block, whichever is reached first. A tile is two blocks.
BLOCK_NODES = 512
BLOCK_SHINGLES = 1 << 18

_SKETCH_CHUNK_BYTES = 1 << 19


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sketch(docs: DataFrame, shingle_words: int, minhash: MinHash) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest, MinHash ``signature`` and LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _SKETCH_CHUNK_BYTES):
                sets = shingle_sets(batch["text"][chunk], shingle_words)
                signatures, buckets = minhash.sketch(sets)
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk],
                        "doc_id": batch["doc_id"][chunk],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "signature": _to_list_array(signatures),
                        "buckets": _to_list_array(buckets),
                    }
                )

    limit_arrow_batches(docs.sparkSession)
    schema = "key binary, doc_id bigint, n_shingles bigint, digest binary, signature array<long>, buckets array<long>"
    return keyed_texts(docs).mapInArrow(sketch_batches, schema)


def _lookup(df: DataFrame, table: DataFrame, on: str, how: str = "inner") -> DataFrame:
    return lookup_join(df, table, [on], how, rereadable=True)


def _block_fraction() -> Column:
    """Return the fraction of a block that a node occupies when its text is included."""
    return expr(
        f"least(greatest(1 / {BLOCK_NODES}, n_shingles / {BLOCK_SHINGLES}), 0.5D)"
    )


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Add ``tile`` within each ``group``. Nodes in large groups are hashed to two tiles to keep the tiles connected."""
    tile_counts = (
        members.groupBy("group")
        .agg(floor(F.sum(_block_fraction()) + 1).alias("tiles"))
        .filter("tiles > 1")
    )
    tiles = "array_distinct(transform(array(0, 1), draw -> pmod(xxhash64(node, draw), coalesce(tiles, 1))))"
    return _lookup(members, materialize(tile_counts), "group", "left").withColumn(
        "tile", explode(expr(tiles))
    )


def _assign_covering_tiles(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Add ``tile`` to materialised nodes so that every cross-component pair within a ``group`` shares a tile.

    Each group is a grid. All its nodes are hashed to columns, and those outside its largest component also to rows.
    """
    component_sizes = members.groupBy("group", "component").agg(
        F.sum(block_fraction).alias("share")
    )
    grid_shapes = component_sizes.groupBy("group").agg(
        expr("max(struct(share, component)).component AS largest"),
        expr("ceil(sum(share) - max(share)) AS height"),
        expr("ceil(sum(share)) AS width"),
    )
    column_tiles = "transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(node), width))"
    row_tiles = (
        "transform(sequence(0, width - 1), x -> pmod(hash(node), height) * width + x)"
    )
    tiles = expr(
        f"array_union({column_tiles}, if(component = largest, array(), {row_tiles}))"
    )
    return _lookup(
        members, materialize(grid_shapes.filter("height > 0")), "group"
    ).withColumn("tile", explode(tiles))


def _collect_tile_members(tiled: DataFrame, *fields: str) -> DataFrame:
    members = collect_list(
        struct("component", "n_shingles", "signature", *fields)
    ).alias("members")
    return (
        tiled.groupBy("group", "tile")
        .agg(members)
        .filter("size(members) > 1")
        .select("members")
    )


def _candidate_pairs(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
    """Yield the members and candidate adjacency matrix of each tile with unconnected, potentially similar nodes."""
    min_estimate = minhash.lowest_estimate()
    for batch in batches:
        members = batch["members"].flatten()
        counts = batch["members"].value_lengths().to_numpy()
        signatures = (
            members.field("signature").flatten().to_numpy().reshape(len(members), -1)
        )
        components, sizes = (
            members.field("component").to_numpy(),
            members.field("n_shingles").to_numpy(),
        )
        for tile in map(slice, start_offsets(counts), np.cumsum(counts)):
            # By symmetry, the left side can skip one component. The median picks the majority component, if any.
            labels = components[tile]
            left_idx = np.flatnonzero(labels != np.sort(labels)[len(labels) // 2])
            min_sizes, max_sizes = (
                ufunc.outer(sizes[tile][left_idx], sizes[tile])
                for ufunc in (np.minimum, np.maximum)
            )
            is_candidate = (
                minhash.estimates(signatures[tile][left_idx], signatures[tile])
                >= min_estimate
            )
            is_candidate &= (labels[left_idx, None] != labels) & (
                100 * min_sizes >= minhash.percent * max_sizes
            )
            if is_candidate.any():
                pairs = np.zeros((len(labels), len(labels)), bool)
                pairs[left_idx] = is_candidate
                yield members[tile], pairs | pairs.T


def _screen_candidates(tiled: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(group, node)`` for nodes that need full-text verification. Both nodes of a pair share a group.

    Groups are keyed by anchor, so nodes that collide in many buckets are compared only once.
    """

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, pairs in _candidate_pairs(batches, minhash):
            candidates = members.filter(pairs.any(axis=1))
            group = np.full(
                len(candidates), candidates.field("anchor").to_numpy().min()
            )
            yield pa.record_batch({"group": group, "node": candidates.field("node")})

    return (
        _collect_tile_members(tiled, "node", "anchor")
        .mapInArrow(screen_batches, "group bigint, node bigint")
        .distinct()
    )


def _connect_similar_sets(
    sets: list[np.ndarray], pairs: np.ndarray, components: np.ndarray, percent: int
) -> np.ndarray:
    """Return the smallest component id connected to each set, skipping pairs that are already connected."""
    sizes = np.array([len(shingles) for shingles in sets])
    labels = components.copy()
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    starts = start_offsets(sizes)
    in_current_set = np.zeros(len(shingle_ids), bool)
    for i, row in enumerate(np.triu(pairs)):
        candidates = np.flatnonzero(row & (labels != labels[i]))
        shingles = shingle_ids[starts[i] : starts[i] + sizes[i]]
        in_current_set[shingles] = True
        for block in (
            candidates[chunk]
            for chunk in slice_by_size(sizes[candidates], BLOCK_SHINGLES)
        ):
            matches = in_current_set[
                shingle_ids[concat_ranges(starts[block], sizes[block])]
            ]
            intersection_sizes = np.add.reduceat(
                matches, start_offsets(sizes[block]), dtype=np.int64
            )
            linked = block[
                100 * intersection_sizes
                >= percent * (sizes[i] + sizes[block] - intersection_sizes)
            ]
            labels_to_merge = np.append(labels[linked], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        in_current_set[shingles] = False
    return labels


def _verify_candidates(
    tiled: DataFrame, shingle_words: int, minhash: MinHash
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return only the links needed to connect their components."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, pairs in _candidate_pairs(batches, minhash):
            components = members.field("component").to_numpy()
            labels = _connect_similar_sets(
                shingle_sets(members.field("text"), shingle_words),
                pairs,
                components,
                minhash.percent,
            )
            yield pa.record_batch({"one": components, "other": labels}).filter(
                labels != components
            )

    return _collect_tile_members(tiled, "text").mapInArrow(
        verify_batches, "one bigint, other bigint"
    )


def _merge_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by `links` and return the relabelled, materialised `nodes`."""
    merged = _lookup(
        nodes, find_components(links).toDF("component", "merged"), "component", "left"
    )
    return materialize(
        merged.withColumn("component", coalesce("merged", "component")).drop("merged")
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to materialised `nodes`. Semi-join on the keys first, as they stay broadcastable at larger scale."""
    matched_texts = _lookup(
        keyed_texts(docs).drop("doc_id"),
        materialize(nodes.select("key")),
        "key",
        "left_semi",
    )
    return matched_texts.dropDuplicates(["key"]).join(nodes, "key")


def _compute_components(
    nodes: DataFrame, docs: DataFrame, shingle_words: int, minhash: MinHash
) -> DataFrame:
    """Compute the connected ``component`` of each node that shares an LSH bucket with another node."""
    postings = nodes.select("node", explode("buckets").alias("group"))
    buckets = postings.groupBy("group").agg(
        F.min("node").alias("anchor"), count("*").alias("size")
    )
    members = materialize(
        _lookup(postings, materialize(buckets.filter("size > 1").drop("size")), "group")
    )

    anchors = materialize(members.groupBy("node").agg(F.min("anchor").alias("anchor")))
    node_attributes = nodes.selectExpr(
        "node", "node AS component", "key", "n_shingles", "signature"
    )
    candidates = materialize(_lookup(node_attributes, anchors, "node"))
    texts = materialize(_with_texts(candidates, docs))

    anchor_tiles = _assign_overlapping_tiles(texts.withColumnRenamed("anchor", "group"))
    candidates = _merge_components(
        candidates.drop("key"), _verify_candidates(anchor_tiles, shingle_words, minhash)
    )

    labelled = materialize(
        _lookup(members.drop("anchor"), candidates.select("node", "component"), "node")
    )
    bucket_tiles = _assign_covering_tiles(labelled, lit(1 / BLOCK_NODES)).select(
        "group", "tile", "node"
    )
    screened = materialize(
        _screen_candidates(bucket_tiles.join(candidates, "node"), minhash).join(
            candidates, "node"
        )
    )
    unverified = _assign_covering_tiles(screened, _block_fraction()).join(
        texts.select("node", "text"), "node"
    )
    return _merge_components(
        candidates.select("node", "component"),
        _verify_candidates(unverified, shingle_words, minhash),
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, minhash: MinHash
) -> DataFrame:
    """Return each row's ``key`` and group representative (``first``), chosen by id with nulls last, then by key."""
    sketches = materialize(sketch(docs, shingle_words, minhash))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        F.min(sort_key).alias("first"),
        *(
            any_value(name).alias(name)
            for name in ("n_shingles", "signature", "buckets")
        ),
    )
    nodes = materialize(
        nodes.selectExpr("*", "first.key", "monotonically_increasing_id() AS node")
    )

    components = _compute_components(nodes, docs, shingle_words, minhash)
    sets = _lookup(nodes.select("node", "digest", "first"), components, "node", "left")
    representatives = (
        sets.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("first_of_all"))
    )
    sets = _lookup(sets, materialize(representatives), "component", "left")
    sets = materialize(
        sets.select("digest", coalesce("first_of_all", "first").alias("first"))
    )
    assignments = _lookup(
        sketches.select("key", "doc_id", "n_shingles", "digest"), sets, "digest", "left"
    )
    return assignments.select(
        "key", "doc_id", "n_shingles", coalesce("first", sort_key).alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row, labelling each component with its smallest id.

    Two documents are linked if the Jaccard similarity of their full-text `shingle_sets` is at least
    ``minhash.percent``. No size caps apply; see `minhash.FALSE_NEGATIVE_RATE` for the probability of missing a pair.

    Null, empty and blank texts have no shingles and are never linked. Duplicate rows get identical results. Rows with
    null ids are included, and a component with only null ids has a null ``component_id``. Other columns are ignored,
    and empty input produces empty output.
    """
    with scratch_scope():
        assignments = _assign_representatives(docs, shingle_words, minhash)
        return materialize(
            assignments.selectExpr(
                "doc_id", "n_shingles", "first.doc_id AS component_id"
            ),
            lasting=True,
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated even if the text is null or has no words.
    """
    with scratch_scope():
        key_counts = (
            _assign_representatives(docs, shingle_words, minhash)
            .groupBy("key", expr("key = first.key AS stays"))
            .count()
        )
        duplicate_keys = materialize(
            key_counts.filter("count > 1 OR NOT stays").drop("count"), lasting=True
        )
    keyed_docs = keyed_rows(docs)
    deduplicated = _lookup(
        keyed_docs, materialize(duplicate_keys.filter("stays")), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        _lookup(keyed_docs, duplicate_keys, "key", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )
