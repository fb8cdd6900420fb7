"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
import re
import string
import struct
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hubbub.llm.arrays import parent_indices, concat_ranges
from hubbub.llm.documents import limit_arrow_batches
from hubbub.llm.words import WHITESPACE, chunk_slices, split_words

SEQUENCE_TOKENS = 2048
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 400_000
_CHUNK_BYTES = 2 << 20
_PROBE_TEXT = (
    " It's  two\twords,\n\nNaïve?! \u0301 ΟΔΟΣ camelCase 12 3.\r\n'll\v(x) dogs' ok\f"
)

# The Latin, Greek and Cyrillic letters lie below this code point. None of them composes with another letter.
_ALPHABETS_END = 0x530


def get_tokenizer_path(filename: str) -> str:
    """Return the path of `filename` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _CachingEncoder(dict):
    """A tokenizer wrapper that caches token ids per word, if a probe text shows that whitespace does not affect them.

    Normalising and pre-tokenizing a word takes three times as long as running the subword model. Both steps are
    therefore precomputed per letter, and purely alphabetic words are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._subwords = self._tokenizer.model.tokenize
        normalized_letters = {
            c: "".join(self._pieces(c))
            for c in map(chr, range(_ALPHABETS_END))
            if c.isalpha()
        }
        self._spelling = {
            ord(c): norm
            for c, norm in normalized_letters.items()
            if self._pieces(f"a{c}{c}a") == [f"a{norm}{norm}a"]
        }
        self._plain = re.compile(
            f"([ {''.join(map(chr, self._spelling))}]+)([{re.escape(string.punctuation)}]*)"
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._by_word = self._whole(probe) == self._word_by_word(pa.array([probe]))[0]

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._word_by_word(texts)
            if self._by_word
            else [self._whole(text or "") for text in texts.to_pylist()]
        )

    def __missing__(self, word: bytes) -> bytes:
        word_match = self._plain.fullmatch(text := word.decode())
        if not word_match:
            ids = self._whole(text)
        elif punctuation_len := len(word_match[2]):
            ids = self[word[:-punctuation_len]] + self[word[-punctuation_len:]]
        else:
            ids = _pack_ids(
                [token.id for token in self._subwords(text.translate(self._spelling))]
            )
        self[word] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts, WHITESPACE)
        encoded_vocabulary = [
            self[word] for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        # Evict the most recently added words first, since they are the most likely to be rare.
        for _ in range(len(self) - _WORD_CACHE_SIZE):
            self.popitem()
        encoded_words = pa.array(encoded_vocabulary, pa.large_binary()).take(words.ids)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(words.counts)), encoded_words
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    piece_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into pieces of `piece_tokens` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers and
    ``start`` is the piece's token offset in the document. Only a document's last piece can be shorter, and nothing is
    truncated. `tokenizer_path` points to a ``tokenizers`` JSON file, which only needs to exist on the driver.

    A null or empty text produces one piece containing only `eos_id`. Every row is encoded, including rows with null or
    duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    cache_key = uuid.uuid5(uuid.NAMESPACE_OID, tokenizer_json.value)
    packed_eos = np.array(eos_id, ID_TYPE).tobytes()
    piece_bytes = piece_tokens * ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Reuse one tokenizer per worker, since each instance leaks some memory. The word cache is scoped to the task.
        if ModelCache.get(cache_key) is None:
            ModelCache.add(cache_key, Tokenizer.from_str(tokenizer_json.value))
        encoder = _CachingEncoder(ModelCache.get(cache_key))
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                encoded = [
                    ids + packed_eos for ids in encoder.encode(batch["text"][chunk])
                ]
                pieces = [
                    ids[offset : offset + piece_bytes]
                    for ids in encoded
                    for offset in range(0, len(ids), piece_bytes)
                ]
                piece_counts = np.array(
                    [-(-len(ids) // piece_bytes) for ids in encoded]
                )
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(
                            parent_indices(piece_counts)
                        ),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * piece_tokens,
                        "length": [len(piece) // ID_TYPE.itemsize for piece in pieces],
                        "ids": pieces,
                    }
                )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
