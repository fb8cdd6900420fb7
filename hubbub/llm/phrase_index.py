"""Build a positional inverted index of a corpus and search it for passages from benchmark items.

The index is partitioned by document. Each row is a segment of a few hundred documents with the postings for all of
their words. Frequent words are therefore spread across segments, and neither indexing nor search shuffles postings.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hubbub.llm.arrays import (
    distinct_pairs,
    parent_indices,
    concat_ranges,
    slice_by_size,
    start_offsets,
)
from hubbub.llm.documents import keyed_texts, limit_arrow_batches
from hubbub.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, chunk_slices, split_words
from hubbub.operators.skew import add_running_totals
from hubbub.sources.folders import materialize

SEGMENT_BYTES = 2 << 20
WINDOW_WORDS = 10

# Bytes of item text per broadcast block, exceeded by at most one item. Each block requires one scan of the index.
ITEM_BLOCK_BYTES = 4 << 20

_CANDIDATES_AT_ONCE = 1 << 19
_ABSENT = -2

# `terms` holds the concatenated vocabulary, and `gaps` holds the delta-encoded positions, ordered by term.
# Integers are stored with `_encode_byte_planes` because Spark would convert and encode an array element by element.
_SEGMENT_SCHEMA = """
    documents array<struct<key: binary, doc_id: bigint, n_words: bigint>>,
    terms binary, term_lengths binary, frequencies binary, gaps binary
"""

# Parquet's defaults assume small rows and would buffer 100 segments before the first size check.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Encode int32 values as byte planes (all first bytes, then all second bytes, etc.) to compress well and fast."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def _decode_byte_planes(encoded: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(encoded.as_buffer(), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<i4").ravel().astype(np.int64)


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word in `docs`, write the index to the new directory `path`, and return it.

    All rows are indexed, including those with null or duplicate IDs. A null text has no words, and a text longer than
    `segment_bytes` gets its own segment. Other columns are ignored, and empty input produces an empty index.
    """

    def to_list_array(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], segment_bytes):
                words = _words(batch["text"][chunk])
                _, positions = distinct_pairs(words.ids, np.arange(len(words.ids)))
                documents = (
                    batch[chunk]
                    .select(["key", "doc_id"])
                    .append_column("n_words", pa.array(words.counts))
                )
                yield pa.record_batch(
                    {
                        "documents": to_list_array(documents.to_struct_array()),
                        "terms": pc.binary_join(
                            to_list_array(words.vocabulary.cast(pa.binary())), b""
                        ),
                        "term_lengths": [
                            _encode_byte_planes(
                                pc.binary_length(words.vocabulary).to_numpy()
                            )
                        ],
                        "frequencies": [_encode_byte_planes(np.bincount(words.ids))],
                        "gaps": [_encode_byte_planes(np.diff(positions, prepend=0))],
                    }
                )

    limit_arrow_batches(docs.sparkSession)
    keyed_texts(docs).mapInArrow(build_segments, _SEGMENT_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(path)
    return docs.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(path)


class _Windows(NamedTuple):
    """Distinct sliding windows for a block of items. `terms` indexes into `vocabulary`, padded with -1 for short items.

    `rarest` holds each window's least frequent term, counted across the items.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    items: np.ndarray
    terms: np.ndarray
    rarest: np.ndarray


def _build_windows(items: pa.Table, width: int) -> _Windows:
    words = _words(items["text"].combine_chunks())
    window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    window_starts = concat_ranges(start_offsets(words.counts), window_counts)
    item_idx = parent_indices(window_counts).astype(np.int32)
    columns = [
        np.where(
            offset < words.counts[item_idx],
            words.ids.take(window_starts + offset, mode="clip"),
            -1,
        )
        for offset in range(width)
    ]
    windows = np.unique(np.column_stack([item_idx, *columns]), axis=0)
    item_ids = items["item_id"].combine_chunks()
    terms = windows[:, 1:]
    frequencies = np.append(np.bincount(words.ids), len(words.ids) + 1).astype(np.int32)
    rarest = terms[np.arange(len(terms)), frequencies[terms].argmin(axis=1)]
    return _Windows(words.vocabulary, item_ids, windows[:, 0], terms, rarest)


class _Segment:
    """Posting lists for one index row. Positions are numbered continuously across the segment's documents."""

    def __init__(self, row: pa.StructScalar):
        offsets = np.append(0, np.cumsum(_decode_byte_planes(row["term_lengths"])))
        buffers = [None, pa.py_buffer(offsets), row["terms"].as_buffer()]
        self._terms = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        self.documents = row["documents"].values
        self.document_ends = np.cumsum(self.documents.field("n_words").to_numpy())
        self._frequencies = _decode_byte_planes(row["frequencies"])
        self._positions = np.cumsum(_decode_byte_planes(row["gaps"]))
        self._postings = np.append(
            parent_indices(self._frequencies) << 32 | self._positions, 1 << 62
        )

    def terms_of(self, words: pa.Array) -> np.ndarray:
        """Map distinct `words` to segment term IDs, or `_ABSENT`. The hash table is built on the smaller side."""
        if len(self._terms) <= len(words):
            return pc.index_in(words, self._terms).fill_null(_ABSENT).to_numpy()
        terms = np.full(len(words) + 1, _ABSENT, np.int32)
        terms[pc.index_in(self._terms, words).fill_null(-1).to_numpy()] = np.arange(
            len(self._terms)
        )
        return terms[:-1]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `positions`, or a sentinel past the end of any segment."""
        postings = self._postings[
            np.searchsorted(self._postings, (terms << 32) + np.maximum(positions, 0))
        ]
        return np.minimum(postings - (terms << 32), 1 << 31)

    def matches(
        self, windows: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(window, start, end)`` where a window's terms occur in order with at most `slop` extra words."""
        frequencies = np.append(self._frequencies, 1 << 32)[windows]
        rarest_first = np.argsort(frequencies, axis=1)
        for chunk in slice_by_size(frequencies.min(axis=1), _CANDIDATES_AT_ONCE):
            window = np.arange(chunk.start, chunk.stop)
            offset = rarest_first[chunk, 0]
            anchor = windows[window, offset]
            counts = self._frequencies[anchor]
            start = self._positions[
                concat_ranges(start_offsets(self._frequencies)[anchor], counts)
            ] - np.repeat(offset, counts)
            window = np.repeat(window, counts)
            for rank in range(1, windows.shape[1]):
                offset = rarest_first[window, rank]
                term = windows[window, offset]
                within_slop = (term < 0) | (
                    self._next(term, start + offset - slop) <= start + offset + slop
                )
                window = window[within_slop]
                start = start[within_slop]
            # Extra words before the rarest term shift the start of the match earlier.
            candidate_starts = np.maximum(start[:, None] - np.arange(slop + 1), 0)
            yield self._in_order(
                windows,
                *distinct_pairs(np.repeat(window, slop + 1), candidate_starts.ravel()),
                slop,
            )

    def _in_order(
        self, windows: np.ndarray, window: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple:
        first_term_matches = self._next(windows[window, 0], start) == start
        window = window[first_term_matches]
        start = start[first_term_matches]
        end, limit = start, start + slop
        for column in windows.T:
            term = column[window]
            end = np.where(term < 0, end, self._next(term, end) + 1)
            limit = limit + (term >= 0)
        in_bounds = end <= np.minimum(
            limit,
            self.document_ends[np.searchsorted(self.document_ends, start, "right")],
        )
        return window[in_bounds], start[in_bounds], end[in_bounds]


def _search_segment(
    segment: _Segment, windows: _Windows, slop: int
) -> Iterator[pa.RecordBatch]:
    segment_terms = np.append(segment.terms_of(windows.vocabulary), np.int32(-1))
    candidates = np.flatnonzero(segment_terms[windows.rarest] != _ABSENT)
    terms = segment_terms[windows.terms[candidates]]
    has_all_terms = (terms != _ABSENT).all(axis=1)
    terms = terms[has_all_terms].astype(np.int64)
    items = windows.items[candidates[has_all_terms]]
    for window, start, end in segment.matches(terms, slop):
        if not len(window):
            continue
        # Merge overlapping matches into passages per (item, exact) group. Offset each group into a disjoint range.
        is_exact = end - start == (terms >= 0).sum(axis=1)[window]
        group_offset = (2 * items[window].astype(np.int64) + is_exact) << 32
        order = np.argsort(group_offset + start)
        running_max_end = np.maximum.accumulate((group_offset + end)[order])
        passage_starts = np.flatnonzero(
            np.append(True, (group_offset + start)[order][1:] >= running_max_end[:-1])
        )
        first_match = order[passage_starts]
        doc_idx = np.searchsorted(segment.document_ends, start[first_match], "right")
        doc_start = np.append(0, segment.document_ends)[doc_idx]
        yield pa.record_batch(
            {
                "key": segment.documents.field("key").take(doc_idx),
                "doc_id": segment.documents.field("doc_id").take(doc_idx),
                "item_id": windows.item_ids.take(items[window[first_match]]),
                "start": start[first_match] - doc_start,
                "end": np.maximum.reduceat(end[order], passage_starts) - doc_start,
                "exact": is_exact[first_match],
            }
        )


def _iter_item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    sized_df = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
    sized_df = materialize(
        sized_df.selectExpr(
            "*",
            "octet_length(text) + 8L AS size",
            "monotonically_increasing_id() AS at",
        )
    )
    totals_df = add_running_totals(sized_df, [], "at", expr("at DIV 65536"), ["size"])
    blocks_df = materialize(
        totals_df.selectExpr(
            "item_id", "text", f"(size_so_far - size) DIV {ITEM_BLOCK_BYTES} AS block"
        )
    )
    for (block_id,) in blocks_df.select("block").distinct().collect() or [(0,)]:
        yield blocks_df.filter(col("block") == block_id).toArrow()


def search(
    index: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``(key, doc_id, item_id, start, end, exact)`` for document passages matching `items` ``(item_id, text)``.

    A window is `width` consecutive words of an item, or the entire item if it is shorter. An exact match contains the
    window as a phrase; a proximity match contains its words in order with 1 to `slop` extra words. Candidates come
    from the rarest word's postings, intersected with those of the next rarest words after shifting by their offsets.
    Passages use zero-based word offsets with an exclusive end, and may overlap.

    Items without words match nothing, items are deduplicated, and a null ``item_id`` is preserved.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"key binary, doc_id bigint, item_id {item_type}, start bigint, end bigint, exact boolean"

    def search_block(block: pa.Table) -> DataFrame:
        broadcast_windows = index.sparkSession.sparkContext.broadcast(
            tuple(_build_windows(block, width))
        )

        def find_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from _search_segment(
                        _Segment(row), _Windows(*broadcast_windows.value), slop
                    )

        matches_df = materialize(index.mapInArrow(find_passages, schema))
        broadcast_windows.destroy()
        return matches_df

    return reduce(DataFrame.union, map(search_block, _iter_item_blocks(items)))
