"""Vectorised extraction of words and character n-grams from Arrow text batches, without a per-word Python loop."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hubbub.llm.arrays import extend_hashes, slice_by_size, start_offsets

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Bytes of text a task processes at a time, regardless of batch size. A single longer text is processed whole.
CHUNK_BYTES = 1 << 20

_PREFILTER_MASK = (1 << 18) - 1


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: distinct words as bytes, each word's vocabulary index, and the word count per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts on the ASCII characters in `separators`, which must include the space. Null text has no words."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = b" ".join([b"", *encoded, b""])
    is_word_byte = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]

    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(starts, text_starts)),
    )


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them into runs of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalized, NOT_ALPHANUMERIC)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _padded_lengths(vocabulary: pa.Array) -> np.ndarray:
    return pc.utf8_length(vocabulary.cast(pa.large_string())).to_numpy() + 2


def _rolling_hashes(
    vocabulary: pa.Array, lengths: np.ndarray, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the n-gram hash at every position of every ``<word>`` and a mask of those within a word."""
    padded_words = f"<{'><'.join(vocabulary.cast(pa.large_string()).to_numpy(zero_copy_only=False))}>"
    code_points = np.frombuffer(padded_words.encode("utf-32-le"), np.uint32)[
        : lengths.sum()
    ]
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, sizes.stop):
        hashes = extend_hashes(hashes, np.roll(code_points, 1 - size))
        if size in sizes:
            yield hashes, remaining_chars >= size


def character_ngrams(
    vocabulary: pa.Array, sizes: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit n-gram hashes of each padded ``<word>`` and the n-gram count per word.

    The whole word is included as an extra n-gram, regardless of its length.
    """
    lengths = _padded_lengths(vocabulary)
    ngrams = np.zeros((lengths.sum(), len(sizes) + 1), np.uint64)
    is_valid = np.zeros(ngrams.shape, bool)
    for column, hashes_and_mask in enumerate(
        _rolling_hashes(vocabulary, lengths, sizes)
    ):
        ngrams[:, column], is_valid[:, column] = hashes_and_mask
    ngrams[start_offsets(lengths), -1], is_valid[start_offsets(lengths), -1] = (
        hash_words(vocabulary),
        True,
    )
    return ngrams[is_valid].view(np.int64), 1 + sum(
        np.maximum(lengths - size + 1, 0) for size in sizes
    )


def lookup_ngram_indices(ngrams: np.ndarray, known_ngrams: np.ndarray) -> np.ndarray:
    """Return the index of each n-gram in `known_ngrams`, or -1 if it is missing."""
    return pc.index_in(ngrams, pa.array(known_ngrams)).fill_null(-1).to_numpy()


def find_known_ngrams(
    vocabulary: pa.Array, sizes: range, known_ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `known_ngrams` indices of matching `character_ngrams`, grouped by word, and the match count per word.

    A prefilter on the low hash bits rejects nearly all unknown n-grams before they are collected or looked up.
    """
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[known_ngrams & _PREFILTER_MASK] = True
    lengths = _padded_lengths(vocabulary)
    word_ends = np.cumsum(lengths)
    ngrams = [hash_words(vocabulary)]
    word_ids = [np.arange(len(lengths))]
    for hashes, is_valid in _rolling_hashes(vocabulary, lengths, sizes):
        candidate_offsets = np.flatnonzero(
            prefilter.take(hashes.view(np.int64) & _PREFILTER_MASK) & is_valid
        )
        ngrams.append(hashes[candidate_offsets])
        word_ids.append(np.searchsorted(word_ends, candidate_offsets, "right"))
    indices = lookup_ngram_indices(np.concatenate(ngrams).view(np.int64), known_ngrams)
    matched_word_ids = np.concatenate(word_ids)[indices >= 0]
    return indices[indices >= 0][
        np.argsort(matched_word_ids, kind="stable")
    ], np.bincount(matched_word_ids, minlength=len(lengths))
