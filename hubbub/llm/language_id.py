"""Language identification using mean-pooled embeddings of hashed subwords and a linear softmax classifier.

Implements the fastText model from Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained on short random passages, which are the hardest to classify, and predicts on full texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, try_divide

from hubbub.llm.arrays import parent_indices, concat_ranges, start_offsets
from hubbub.llm.calibration import fit_temperature, softmax
from hubbub.llm.documents import limit_arrow_batches
from hubbub.llm.words import character_ngrams, chunk_slices, split_lowercase_words

UNDETERMINED = "und"
SUBWORD_SIZES = range(2, 5)
BUCKETS = 1 << 17
DIMENSIONS = 16

_LETTER = r"\p{L}"
_PASSAGES_PER_STEP = 128
_MAX_PASSAGE_LENGTH = 32
_LEARNING_RATE = 0.5
_CALIBRATION_PASSAGES = 5000
_MIN_THRESHOLD = 0.6


class _Subwords:
    """Tokenized texts, with the subword hash buckets of each distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = split_lowercase_words(texts)
        hashes, self.per_word = character_ngrams(self.words.vocabulary, SUBWORD_SIZES)
        self.buckets = hashes & (BUCKETS - 1)
        self.word_starts, self.text_starts = start_offsets(
            self.per_word
        ), start_offsets(self.words.counts)

    def text_means(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean subword embedding of each text. Each distinct word's sum is computed only once."""
        word_ids = self.words.ids.astype(np.intp)
        has_words = self.words.counts > 0
        starts = self.text_starts[has_words]
        means = np.zeros((len(has_words), len(embeddings)))
        for dimension, values in enumerate(embeddings):
            word_sums = np.add.reduceat(values[self.buckets], self.word_starts)
            means[has_words, dimension] = np.add.reduceat(word_sums[word_ids], starts)
        means[has_words] /= np.add.reduceat(self.per_word[word_ids], starts)[:, None]
        return means

    def passages(
        self, text_ids: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one passage per entry of `text_ids` and return the subword buckets and their count per passage."""
        word_counts = self.words.counts[text_ids]
        lengths = np.minimum(
            word_counts, (_MAX_PASSAGE_LENGTH ** rng.random(len(text_ids))).astype(int)
        )
        word_ids = self.words.ids[
            concat_ranges(
                self.text_starts[text_ids] + rng.integers(word_counts - lengths + 1),
                lengths,
            )
        ]
        sizes = self.per_word[word_ids]
        return self.buckets[
            concat_ranges(self.word_starts[word_ids], sizes)
        ], np.add.reduceat(sizes, start_offsets(lengths))


def _mean_pool_embeddings(
    embeddings: np.ndarray, buckets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            np.add.reduceat(values[buckets], start_offsets(counts)) / counts
            for values in embeddings
        ],
        axis=1,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    ``softmax(mean embedding @ output)`` gives calibrated probabilities. Predictions at or above `threshold` are accepted.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float


def _sample_by_language(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Take a hash-based stratified sample of full texts, splitting both limits equally across languages."""
    valid_df = examples.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).selectExpr(
        "lang",
        "text",
        "octet_length(text) AS size",
        "pmod(xxhash64(text), 1e9) / 1e9 AS draw",
    )
    valid_df = valid_df.filter(col("size") <= max_bytes)
    totals = valid_df.groupBy("lang").agg(F.count("*"), F.sum("size"), F.min("draw"))
    language_stats = (
        totals.orderBy(desc("count(1)"), "lang").limit(max_examples).collect()
    )
    rates = [
        (
            lang,
            max(
                min(max_examples / count, max_bytes / size) / len(language_stats),
                min_draw,
            ),
        )
        for lang, count, size, min_draw in language_stats
    ]
    rates_df = broadcast(
        examples.sparkSession.createDataFrame(rates, "lang string, rate double")
    )
    sampled_df = valid_df.join(rates_df, "lang").filter("draw <= rate").distinct()
    return (
        sampled_df.orderBy(try_divide("draw", "rate"), "lang")
        .limit(max_examples)
        .select("lang", "text")
        .toArrow()
    )


def train_language_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 4 << 20,
    steps: int = 800,
    false_rejection_rate: float = 0.02,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text`` using `steps` steps of stochastic gradient descent.

    The sample has at most `max_examples` full texts, about `max_bytes` in total, and at least one text per language.
    Every fifth text of each language is held out to calibrate the probabilities and the threshold, which is set to
    reject a fraction `false_rejection_rate` of the correct predictions on short passages. A precision target would be
    too sensitive to label noise from passages that are not in their document's language.

    Rows with a null language, no letters or a text larger than `max_bytes` are skipped, and duplicates count once.
    Other columns are ignored. A model trained on no examples labels every text as undetermined.
    """
    sample = _sample_by_language(
        examples.select("lang", "text"), max_examples, max_bytes
    )
    # Initialize embeddings to zero so unseen subwords lower the confidence without favoring any language.
    embeddings = np.zeros((DIMENSIONS, BUCKETS), np.float32)
    if not len(sample):
        return LanguageModel([], embeddings, np.zeros((DIMENSIONS, 1)), 1.0)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    subwords = _Subwords(sample["text"].combine_chunks())
    rng = np.random.default_rng(0)
    holdout_ids = np.concatenate(
        [np.flatnonzero(labels == label)[4::5] for label in range(len(languages))]
    )
    training_ids = np.setdiff1d(np.arange(len(sample)), holdout_ids)

    output_weights = rng.normal(size=(DIMENSIONS, len(languages)))
    for learning_rate in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
        text_ids = rng.choice(training_ids, _PASSAGES_PER_STEP)
        buckets, counts = subwords.passages(text_ids, rng)
        hidden = _mean_pool_embeddings(embeddings, buckets, counts)
        errors = softmax(hidden @ output_weights)
        errors[np.arange(len(text_ids)), labels[text_ids]] -= 1
        updates = (-learning_rate * output_weights @ errors.T / counts).astype(
            np.float32
        )
        passage_ids = parent_indices(counts)
        for values, update in zip(embeddings, updates):
            np.add.at(values, buckets, update[passage_ids])
        output_weights -= learning_rate * hidden.T @ errors / len(text_ids)

    text_ids = np.resize(holdout_ids, _CALIBRATION_PASSAGES if len(holdout_ids) else 0)
    hidden = _mean_pool_embeddings(embeddings, *subwords.passages(text_ids, rng))
    output_weights /= fit_temperature(hidden @ output_weights, labels[text_ids])
    probs = softmax(hidden @ output_weights)
    correct_scores = np.append(
        probs.max(axis=1)[probs.argmax(axis=1) == labels[text_ids]], _MIN_THRESHOLD
    )
    threshold = max(
        float(np.quantile(correct_scores, false_rejection_rate)), _MIN_THRESHOLD
    )
    return LanguageModel(languages.tolist(), embeddings, output_weights, threshold)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct with the most likely ``code``, its probability ``score`` and an ``accepted`` flag.

    Each row, including duplicates, is classified independently on its full text, and ties go to the first code in
    order. Texts that are null or contain no letters are undetermined, with a score of 0. An existing ``language``
    column is replaced, other columns are preserved, and empty input produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    embeddings = docs.sparkSession.sparkContext.broadcast(model.embeddings)
    codes = [*model.languages, UNDETERMINED]
    output_weights = model.output
    threshold = model.threshold

    def predict_chunks(texts: pa.Array) -> Iterator[pa.StructArray]:
        for chunk in chunk_slices(texts):
            probs = softmax(
                _Subwords(texts[chunk]).text_means(embeddings.value) @ output_weights
            )
            has_letter = pc.match_substring_regex(texts[chunk], _LETTER).fill_null(
                False
            )
            can_classify = has_letter.to_numpy(zero_copy_only=False) & (len(codes) > 1)
            code_indices = np.where(can_classify, probs.argmax(axis=1), len(codes) - 1)
            scores = probs.max(axis=1) * can_classify
            fields = {
                "code": pa.array(codes).take(code_indices),
                "score": scores,
                "accepted": scores >= threshold,
            }
            yield pa.record_batch(fields).to_struct_array()

    @arrow_udf("code string, score double, accepted boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(predict_chunks(texts))

    return docs.withColumn("language", predict_language.asNondeterministic()("text"))
