"""Detect personal data (PII) by generating candidates with high-recall regexes and thresholding boosted tree scores.

The features cover a span's format and surrounding words, so the model can distinguish a phone number from an order
number in the same format. The trees are evaluated as a SQL expression, so the scan is a single pass with no Python
UDF or shuffle.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    exp,
    format_string,
    inline,
    length,
    lit,
    regexp_count,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from hubbub.llm import spans
from hubbub.llm.boosting import BoostedTrees, fit_trees
from hubbub.llm.calibration import fit_temperature, fit_threshold, sigmoid
from hubbub.llm.personal_examples import generate_synthetic_examples
from hubbub.llm.personal_formats import (
    CONTEXT_KEYWORDS,
    CANDIDATE_GENERATORS,
    KINDS,
    NEGATIVE_CONTEXT_KEYWORDS,
    UNITS,
    CandidateGenerator,
)

# Each feature is a pattern's match count in the span, its left context or its right context.
_CONTENT_PATTERNS = ("(?s).", "[0-9]", "[0-9]+", "[0-9]{4}", "[A-Za-z]", "^0", "^[3-6]")
_SEPARATOR_PATTERNS = (" ", "-", r"\.", "[/:]", r"[(\[]", r"^\+")
_LEFT_CONTEXT_PATTERNS = (r"[\p{L}\p{N}]\z", r"\w[.,:/-]\z", r"[0-9)+] ?\z")
_RIGHT_CONTEXT_PATTERNS = (r"^[\p{L}\p{N}]", r"^[.,:/-]\w", r"^ [0-9]")


def _any_word_pattern(words: Iterable[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, words))})(?!\\p{{L}})"


def _preceding_keyword_pattern(keywords: Iterable[str]) -> str:
    """Build a left-context regex that matches one of `keywords` with no digits between it and the span."""
    return rf"(?<!\p{{L}}){_any_word_pattern(keywords)}[^0-9]{{0,16}}\z"


def _find_candidates(text: Column, generator: CandidateGenerator) -> Column:
    def to_candidate(match: Column) -> Column:
        return struct(
            lit(CANDIDATE_GENERATORS.index(generator)).alias("generator"),
            match.alias("match"),
            generator.well_formed(match["value"]).alias("well_formed"),
            match["before"]
            .rlike(_preceding_keyword_pattern(CONTEXT_KEYWORDS[generator.kind]))
            .alias("announced"),
        )

    matches = spans.find_spans(text, generator.pattern)
    return transform(
        F.filter(matches, lambda match: length(match["value"]) >= generator.min_length),
        to_candidate,
    )


def _features(candidate: Column) -> Column:
    patterns = {
        "value": (*_CONTENT_PATTERNS, *_SEPARATOR_PATTERNS),
        "before": (
            *_LEFT_CONTEXT_PATTERNS,
            _preceding_keyword_pattern(NEGATIVE_CONTEXT_KEYWORDS),
        ),
        "after": (*_RIGHT_CONTEXT_PATTERNS, f"^ ?{_any_word_pattern(UNITS)}"),
    }
    counts = [
        regexp_count(candidate["match"][field], lit(pattern))
        for field in patterns
        for pattern in patterns[field]
    ]
    generator_flags = [
        candidate["generator"] == idx for idx in range(len(CANDIDATE_GENERATORS))
    ]
    return array(
        *counts,
        *(
            flag.cast("int")
            for flag in (
                *generator_flags,
                candidate["well_formed"],
                candidate["announced"],
            )
        ),
    )


def candidates(text: Column) -> Column:
    """Return possibly overlapping spans from all generators, with their ``kind``, ``features`` and ``certain`` flag."""

    def find_candidates_for_hint(hint: str) -> Column:
        matches = concat(
            *(
                _find_candidates(text, generator)
                for generator in CANDIDATE_GENERATORS
                if generator.hint == hint
            )
        )
        return when(text.rlike(hint), matches).otherwise(array())

    def featurize(candidate: Column) -> Column:
        kind = lit([generator.kind for generator in CANDIDATE_GENERATORS])[
            candidate["generator"]
        ]
        is_strict = lit([generator.strict for generator in CANDIDATE_GENERATORS])[
            candidate["generator"]
        ]
        return struct(
            kind.alias("kind"),
            candidate["match"]["start"].alias("start"),
            candidate["match"]["end"].alias("end"),
            (is_strict & candidate["well_formed"]).alias("certain"),
            _features(candidate).alias("features"),
        )

    return transform(
        concat(
            *map(
                find_candidates_for_hint,
                dict.fromkeys(generator.hint for generator in CANDIDATE_GENERATORS),
            )
        ),
        featurize,
    )


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted tree span classifier with temperature-scaled log-odds and a decision threshold for each kind."""

    trees: BoostedTrees
    temperature: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the personal data spans in the full text, sorted by start offset.

        Each span has ``kind``, ``start``, ``end``, ``certain`` and ``probability``. Spans flagged ``certain`` are
        always returned. Others must reach their threshold and not be contained in another returned span; ties between
        identical offsets are broken alphabetically by kind. Null and empty texts have no spans.
        """
        thresholds = create_map(
            *(lit(part) for entry in self.thresholds.items() for part in entry)
        )

        def score_candidate(candidate: Column) -> Column:
            log_odds = (
                self.trees.log_odds_column(candidate["features"]) / self.temperature
            )
            return candidate.withField(
                "probability", 1 / (1 + exp(-log_odds))
            ).dropFields("features")

        def is_selected(span: Column) -> Column:
            return span["certain"] | (span["probability"] >= thresholds[span["kind"]])

        return spans.drop_covered(
            F.filter(transform(candidates(text), score_candidate), is_selected)
        )


def train_personal_data_model(
    annotated_df: DataFrame, max_examples: int = 20_000, precision: float = 0.95
) -> PersonalDataModel:
    """Train on rows with ``text`` and fully annotated ``spans``, such as those from `generate_synthetic_examples`.

    A candidate is labelled positive if an annotated span has the same kind and offsets. Up to `max_examples`
    candidates are sampled by hash. A quarter are held out to calibrate the probabilities and fit each kind's threshold
    to the target `precision`. Null texts are ignored and null spans are treated as empty. Raises ValueError if there
    are fewer than two candidates.
    """
    hashed_df = annotated_df.select(xxhash64("text").alias("draw"), "spans", "text")
    examples_df = hashed_df.select(
        "draw", "spans", inline(candidates(col("text")))
    ).selectExpr(
        "xxhash64(draw, start, kind, features) AS draw",
        "kind",
        "features",
        "exists(spans, span -> span.kind = kind AND span.start = start AND span.end = end) IS TRUE AS right",
    )
    sample = examples_df.orderBy("draw").limit(max_examples).drop("draw").collect()
    if len(sample) < 2:
        raise ValueError("the annotated texts hold too few candidates to learn from")
    kinds, features, labels = map(np.array, zip(*sample))
    held_out = np.arange(len(sample)) % 4 == 0
    trees = fit_trees(features[~held_out], labels[~held_out])

    kinds, labels, log_odds = (
        kinds[held_out],
        labels[held_out],
        trees.log_odds(features[held_out]),
    )
    temperature = fit_temperature(
        np.column_stack([np.zeros_like(log_odds), log_odds]), labels.astype(int)
    )
    probs = sigmoid(log_odds / temperature)
    thresholds = {
        kind: fit_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in KINDS
    }
    return PersonalDataModel(trees, temperature, thresholds)


def _predict_spans(docs: DataFrame, model: PersonalDataModel | None) -> Column:
    return (
        model
        or train_personal_data_model(generate_synthetic_examples(docs.sparkSession))
    ).spans(col("text"))


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel | None = None
) -> DataFrame:
    """Add a ``personal_data`` column with the spans detected by `model`.

    The default model is trained on `generate_synthetic_examples`. Each row is scored on its text alone, so null IDs
    and duplicates have no effect. An existing ``personal_data`` column is overwritten, other columns are preserved,
    and empty input produces empty output.
    """
    return docs.withColumn("personal_data", _predict_spans(docs, model))


def _default_redaction_marker(span: Column) -> Column:
    return format_string("[%s]", upper(span["kind"]))


def redact_personal_data(
    docs: DataFrame,
    model: PersonalDataModel | None = None,
    marker: Callable[[Column], Column] = _default_redaction_marker,
) -> DataFrame:
    """Replace each `find_personal_data` span in ``text`` with a marker such as ``[EMAIL]``. Nulls are preserved."""
    return docs.withColumn(
        "text", spans.replace(col("text"), _predict_spans(docs, model), marker)
    )
