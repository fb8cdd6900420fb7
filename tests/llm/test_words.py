import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hubbub.llm.calibration import fit_temperature, fit_threshold, softmax
from hubbub.llm.words import (
    WHITESPACE,
    character_ngrams,
    chunk_slices,
    split_lowercase_words,
    find_known_ngrams,
    split_words,
)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é🔥\n\x00 ")))
def test_split_words_matches_builtin_split(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], WHITESPACE)
    expected = [(text or "").encode().split() for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.vocabulary.take(words.ids).to_pylist() == sum(expected, [])


def test_lowercase_words_are_split_on_unicode_punctuation():
    words = split_lowercase_words(pa.array(["«ÉTÉ»—x1, 東京。été"]))
    assert [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()] == [
        "été",
        "x1",
        "東京",
        "été",
    ]


def test_each_distinct_ngram_has_one_unique_hash():
    vocabulary = ["abé", "bé", "a", "🔥abéab"]
    hashes, counts = character_ngrams(
        pa.array(vocabulary, pa.large_binary()), range(2, 4)
    )
    padded_words = [f"<{word}>" for word in vocabulary]
    ngrams = {
        word[start : start + size]
        for word in padded_words
        for size in (2, 3)
        for start in range(len(word) + 1 - size)
    }
    assert counts.tolist() == [8, 6, 4, 14]
    assert len(set(hashes)) == len(ngrams) + len(vocabulary)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé🔥", min_size=1), unique=True))
def test_find_known_ngrams_matches_dict_lookup(words):
    vocabulary = pa.array(words, pa.large_binary())
    sizes = range(3, 6)
    hashes, counts = character_ngrams(vocabulary, sizes)
    unique_hashes = np.unique(hashes)
    # The appended values differ from real hashes by a single high bit.
    known_hashes = np.append(unique_hashes[::2], unique_hashes[1::2] ^ 1 << 60)
    index_by_hash = {ngram_hash: index for index, ngram_hash in enumerate(known_hashes)}
    expected = [
        sorted(index_by_hash[h] for h in word_hashes if h in index_by_hash)
        for word_hashes in np.split(hashes, np.cumsum(counts))
    ]
    indices, match_counts = find_known_ngrams(vocabulary, sizes, known_hashes)
    assert [
        sorted(word_indices)
        for word_indices in np.split(indices, np.cumsum(match_counts))
    ] == expected


def test_oversized_text_gets_its_own_chunk():
    texts = pa.array(["ab", None, "cd", "far too long", "e"])
    assert list(chunk_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert 2.7 < fit_temperature(3 * logits, labels) < 3.4


def test_selects_lowest_threshold_meeting_target_precision():
    confidence = np.array([0.2, 0.6, 0.7, 0.7, 0.9])
    is_correct = np.array([True, False, True, False, True])
    assert [
        fit_threshold(confidence, is_correct, precision)
        for precision in (0.5, 0.6, 0.9)
    ] == [0.5, 0.7, 0.9]
    assert fit_threshold(confidence, ~is_correct, 0.9) == 1.0
