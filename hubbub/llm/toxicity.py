"""Score toxicity with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). A feature grows with the logarithm of the
number of distinct words containing the n-gram, which distinguishes several variants of an insult from one accidental
match. Features are not length-normalised and most weights are driven to zero, so a long harmless text does not dilute
an insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, log, xxhash64

from hubbub.llm.arrays import (
    count_pairs,
    distinct_pairs,
    parent_indices,
    concat_ranges,
    start_offsets,
)
from hubbub.llm.calibration import sigmoid
from hubbub.llm.documents import limit_arrow_batches
from hubbub.llm.words import (
    character_ngrams,
    chunk_slices,
    split_lowercase_words,
    find_known_ngrams,
    lookup_ngram_indices,
)
from hubbub.sources.folders import materialize, materialize_with_metrics, scratch_scope

NGRAM_SIZES = range(3, 7)
THRESHOLD = 0.5

# Class weight of toxic examples relative to clean ones in the loss. They are rarer and more costly to misclassify.
TOXIC_WEIGHT = 3

_CHUNK_BYTES = 1 << 19
_STEPS = 300
_LEARNING_RATE = 0.1

# An n-gram qualifies for the active set if its absolute loss gradient exceeds the penalty by this factor.
_TOLERANCE = 1.25


class _SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row, with one row per text and one column per n-gram."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def by_text(self, weights: np.ndarray, num_texts: int) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], num_texts)

    def by_ngram(self, weights: np.ndarray, num_ngrams: int) -> np.ndarray:
        return np.bincount(
            self.column, self.value * weights[self.row], num_ngrams
        ).astype(float)


def _features(
    texts: pa.Array, known_ngrams: np.ndarray | None = None
) -> tuple[_SparseFeatures, np.ndarray]:
    """Return the unscaled features of `texts` and each column's n-gram, restricted to `known_ngrams` if given."""
    words = split_lowercase_words(texts)
    if known_ngrams is None:
        ngrams, ngrams_per_word = character_ngrams(words.vocabulary, NGRAM_SIZES)
        encoded = pa.array(ngrams).dictionary_encode()
        known_ngrams = encoded.dictionary.to_numpy()
        ngram_indices = encoded.indices.to_numpy()
    else:
        ngram_indices, ngrams_per_word = find_known_ngrams(
            words.vocabulary, NGRAM_SIZES, known_ngrams
        )
    text_ids, word_ids = distinct_pairs(parent_indices(words.counts), words.ids)
    feature_ids = ngram_indices[
        concat_ranges(
            start_offsets(ngrams_per_word)[word_ids], ngrams_per_word[word_ids]
        )
    ]
    rows, columns, counts = count_pairs(
        np.repeat(text_ids, ngrams_per_word[word_ids]), feature_ids
    )
    return (
        _SparseFeatures(rows, columns, 1 + np.log(counts, dtype=np.float32)),
        known_ngrams,
    )


def _loss_gradients(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of each example's class-weighted loss with respect to its logit."""
    return (sigmoid(logits) - targets) * np.where(targets, TOXIC_WEIGHT, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier defined by the selected n-gram hashes, their feature weights and a bias term."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where higher means more likely toxic. Long texts are not truncated.

        Null and empty texts get the bias-only score, like any text with no known n-grams.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                features, _ = _features(texts[chunk], self.ngrams)
                logits[chunk] += features.by_text(
                    self.weights, chunk.stop - chunk.start
                )
            return pa.array(sigmoid(logits))

        # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the output.
        return toxicity.asNondeterministic()(text)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to `max_per_class` labelled documents per class by id hash, returning ``(toxic, text)``."""
    valid_labels_df = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    doc_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    clean_df, toxic_df = (
        doc_labels_df.filter(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sampled_df = docs.select("doc_id", "text").join(
        broadcast(materialize(clean_df.union(toxic_df))), "doc_id"
    )
    return (
        sampled_df.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def _score_ngrams(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``ngram`` with its log-count ``ratio`` and ``slope``, the loss gradient for its scaled feature.

    Clean counts are rescaled to the toxic total before add-one smoothing, so a rare n-gram has a ratio near 0
    regardless of class imbalance.
    """

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                targets, (features, ngrams) = batch["toxic"][
                    chunk
                ].to_numpy(), _features(batch["text"][chunk])
                weights = np.append(model.weights, 0)[
                    lookup_ngram_indices(ngrams, model.ngrams)
                ]
                logits = model.bias + features.by_text(weights, len(targets))
                gradients = features.by_ngram(
                    _loss_gradients(logits, targets), len(ngrams)
                )
                counts = np.bincount(
                    2 * features.column + targets[features.row],
                    minlength=2 * len(ngrams),
                )
                yield pa.record_batch(
                    {
                        "ngram": ngrams,
                        "clean": counts[::2],
                        "toxic": counts[1::2],
                        "error": gradients,
                    }
                )

    partial_stats_df = examples.mapInArrow(
        compute_partial_stats, "ngram bigint, clean bigint, toxic bigint, error double"
    )
    aggregated_df = partial_stats_df.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic", "error"))
    )
    stats_df, totals = materialize_with_metrics(
        aggregated_df, clean=F.sum("clean"), toxic=F.sum("toxic")
    )
    ratio = log(
        (col("toxic") + 1)
        / (col("clean") * ((totals["toxic"] or 1) / (totals["clean"] or 1)) + 1)
    )
    return stats_df.select(
        "ngram", ratio.alias("ratio"), (ratio * col("error")).alias("slope")
    )


def _select_top_ngrams(ngrams: DataFrame, score_col: str, limit: int) -> pa.Table:
    return (
        ngrams.orderBy(F.round(F.abs(score_col), 9).desc(), "ngram")
        .limit(limit)
        .select("ngram", "ratio")
        .toArrow()
    )


def _extract_features(examples: DataFrame, ngrams: np.ndarray) -> pa.Table:
    """Collect the features for `ngrams` as ``(toxic, columns, values, count)``, grouping identical examples."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                features, _ = _features(batch["text"][chunk], ngrams)
                offsets = np.searchsorted(
                    features.row, np.arange(chunk.stop - chunk.start + 1)
                )
                columns = pa.ListArray.from_arrays(
                    offsets, features.column.astype(np.int32)
                )
                values = pa.ListArray.from_arrays(offsets, features.value)
                yield pa.record_batch(
                    {
                        "toxic": batch["toxic"][chunk],
                        "columns": columns,
                        "values": values,
                    }
                )

    features_df = examples.mapInArrow(
        featurize_batches, "toxic int, columns array<int>, values array<float>"
    )
    counts_df = features_df.groupBy(features_df.columns).count()
    return (
        counts_df.withColumn("order", xxhash64(*features_df.columns))
        .toArrow()
        .sort_by("order")
    )


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression by adaptive proximal gradient descent and return its weights and bias."""
    targets = examples["toxic"].to_numpy()
    counts = examples["count"].to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    features = _SparseFeatures(
        parent_indices(pc.list_value_length(examples["columns"]).to_numpy()),
        columns.astype(np.intp),
        values,
    )
    penalties = np.append(np.full(len(ratios), penalty), 0)

    # The last parameter is the bias. One clean pseudo-example with no features keeps it negative when there is no data.
    parameters, momentum, second_moment = np.zeros((3, len(ratios) + 1))
    for step in range(_STEPS):
        errors = (
            _loss_gradients(
                parameters[-1]
                + features.by_text(parameters[:-1] * ratios, len(targets)),
                targets,
            )
            * counts
        )
        weight_gradients = ratios * features.by_ngram(errors, len(ratios))
        gradient = (
            np.append(weight_gradients, errors.sum() + sigmoid(parameters[-1]))
            + penalties * parameters
        )
        momentum += 0.2 * (gradient - momentum)
        second_moment += max(0.05, 1 / (step + 1)) * (gradient**2 - second_moment)
        step_sizes = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            / (np.sqrt(second_moment) + penalties + 1e-9)
        )
        updated = parameters - step_sizes * momentum
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalties, 0
        )
    return parameters[:-1], float(parameters[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    penalty: float = 1.0,
    ngrams_per_pass: int = 4096,
) -> ToxicityModel:
    """Train a toxicity model on the `docs` labelled 0 or 1 in `labels` ``(doc_id, toxic)``.

    Uses at most `max_examples` whole documents, with each class capped at half that number. Any of their n-grams can
    get a weight, but few need one, so training uses an active set initialised with the largest absolute log-count
    ratios. Spark then computes the loss gradient of the remaining n-grams, and up to `ngrams_per_pass` are added per
    pass until none would improve the model.

    Null ids, null labels, labels without a matching document and all other columns are ignored. Examples are
    deduplicated by id, keeping the maximum text and treating the id as toxic if any of its labels is. With no toxic
    examples, including empty input, the model classifies nothing as toxic.
    """
    limit_arrow_batches(docs.sparkSession)
    with scratch_scope():
        examples = materialize(_sample_examples(docs, labels, max_examples // 2))
        initial_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
        active_set = _select_top_ngrams(
            _score_ngrams(examples, initial_model), "ratio", ngrams_per_pass
        )
        while True:
            ngrams, ratios = (
                active_set["ngram"].to_numpy(),
                active_set["ratio"].to_numpy(),
            )
            weights, bias = _fit_logistic_regression(
                _extract_features(examples, ngrams), ratios, penalty
            )
            model = ToxicityModel(
                ngrams[weights != 0], (weights * ratios)[weights != 0], bias
            )
            candidates_df = _score_ngrams(examples, model).filter(
                F.abs("slope") > _TOLERANCE * penalty
            )
            new_candidates_df = candidates_df.join(
                docs.sparkSession.createDataFrame(active_set), "ngram", "anti"
            )
            if not len(
                new_ngrams := _select_top_ngrams(
                    new_candidates_df, "slope", ngrams_per_pass
                )
            ):
                return model
            active_set = pa.concat_tables([active_set, new_ngrams])


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Each row is scored independently, including duplicates."""
    limit_arrow_batches(docs.sparkSession)
    return docs.filter(model.score("text") < threshold)
