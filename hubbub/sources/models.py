"""Loaders for the language models that score and tag posts. Model packages are imported on the executors only."""

import json
import sys
from collections import namedtuple
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame

from hubbub.functions.inference import Loader
from hubbub.functions.text import WORD_PATTERN
from hubbub.schemas import LANGUAGES
from hubbub.sources.folders import materialize

# Pickle this module by value so that the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Token = namedtuple("Token", "text pos_ is_stop")


def transformers_classifier(name: str | None = None, **options) -> Loader:
    """Return a loader for a ``transformers`` zero-shot classifier, using the default model if `name` is omitted.

    The pipeline would truncate text at the model's token limit, so long texts are scored in chunks and averaged.
    """

    def load():
        import transformers

        pipeline = transformers.pipeline(
            "zero-shot-classification", model=name, **options
        )
        tokenizer = pipeline.tokenizer
        max_length = min(
            tokenizer.model_max_length,
            getattr(pipeline.model.config, "max_position_embeddings", 512),
        )

        def chunk_text(text: str, size: int) -> list[str]:
            offsets = tokenizer(
                text, add_special_tokens=False, return_offsets_mapping=True
            )["offset_mapping"]
            bounds = sorted(
                {0, len(text), *(start for start, _ in offsets[size::size])}
            )
            # A word split at a chunk boundary may need more tokens than before, so recheck each chunk's length.
            return (
                [text]
                if len(bounds) <= 2
                else [
                    *chain(*(chunk_text(text[a:b], size) for a, b in pairwise(bounds)))
                ]
            )

        def classify(
            texts: list[str], labels: list[str], hypothesis_template: str
        ) -> list[dict]:
            reserved = max(
                len(tokenizer("", hypothesis_template.format(label))["input_ids"])
                for label in labels
            )
            chunks = [chunk_text(text, max_length - reserved) for text in texts]
            results = pipeline(
                list(chain(*chunks)), labels, hypothesis_template=hypothesis_template
            )
            scores = [
                [result["scores"][result["labels"].index(label)] for label in labels]
                for result in ([results] if isinstance(results, dict) else results)
            ]
            scores_by_text = np.split(
                np.array(scores), np.cumsum(list(map(len, chunks)))[:-1]
            )
            return [
                {"labels": labels, "scores": chunk_scores.mean(axis=0)}
                for chunk_scores in scores_by_text
            ]

        return classify

    return load


def entailment_classifier(load_entailment: Loader) -> Loader:
    """Return a zero-shot classifier loader for any entailment model that maps (text, hypothesis) pairs to logits.

    Each label is substituted into the hypothesis template. A text's scores are the softmax of its entailment logits
    across the labels.
    """

    def load():
        predict_logits = load_entailment()

        def classify(
            texts: list[str], labels: list[str], hypothesis_template: str
        ) -> list[dict]:
            pairs = list(product(texts, map(hypothesis_template.format, labels)))
            logits = np.asarray(predict_logits(pairs), dtype="float64").reshape(
                len(texts), len(labels)
            )
            weights = np.exp(logits - logits.max(axis=1, keepdims=True))
            return [
                {"labels": labels, "scores": scores}
                for scores in weights / weights.sum(axis=1, keepdims=True)
            ]

        return classify

    return load


def onnx_classifier(model_dir: str) -> Loader:
    """Return a loader for an entailment model exported as ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    `model_dir` is read on the executors and can be distributed with ``spark-submit --archives``.
    """

    def load():
        import onnxruntime
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        config = json.loads(Path(model_dir, "config.json").read_text(encoding="utf-8"))
        # Some models reserve two positions. Excess tokens overflow into extra chunks, and all chunks are averaged.
        tokenizer.enable_truncation(
            config.get("max_position_embeddings", 512) - 2, strategy="only_first"
        )
        tokenizer.enable_padding(pad_id=config.get("pad_token_id", 0))
        entailment_index = {
            label.lower(): index for label, index in config["label2id"].items()
        }["entailment"]

        # Use a single thread because Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)
        attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }

        def predict_logits(pairs: list[tuple[str, str]]) -> np.ndarray:
            encodings = [
                [encoding, *encoding.overflowing]
                for encoding in tokenizer.encode_batch(pairs)
            ]
            chunks = list(chain(*encodings))
            chunk_counts = list(map(len, encodings))
            tensors = {
                model_input.name: np.array(
                    [getattr(chunk, attrs[model_input.name]) for chunk in chunks],
                    dtype="int64",
                )
                for model_input in session.get_inputs()
            }
            logits = session.run(None, tensors)[0][:, entailment_index]
            return (
                np.bincount(np.arange(len(pairs)).repeat(chunk_counts), logits)
                / chunk_counts
            )

        return predict_logits

    return entailment_classifier(load)


def spacy_tagger(name: str) -> Loader:
    """Return a loader for a ``spacy`` model, excluding the components that tagging does not need."""

    def load():
        import spacy

        return spacy.load(name, exclude=["parser", "ner", "lemmatizer"])

    return load


def word_list_classifier(sentiment_words: DataFrame) -> Loader:
    """Return a loader for a lexicon-based classifier: each word votes for the hypotheses that name its polarity."""
    files = _distribute_as_model_files(
        sentiment_words.selectExpr(
            "word", "if(polarity > 0, 'positive', 'negative') AS label"
        )
    )

    def load():
        polarity_by_word = dict(_iter_parquet_rows(files))
        tokenize = _word_splitter()

        def score_hypothesis(text: str, hypothesis: str) -> float:
            votes = [
                polarity_by_word[w] in hypothesis
                for w in tokenize(text.lower())
                if w in polarity_by_word
            ]
            return sum(votes) / max(len(votes), 1) ** 0.5

        return lambda pairs: [score_hypothesis(*pair) for pair in pairs]

    return entailment_classifier(load)


def word_list_taggers(word_tags: DataFrame, stop_words: DataFrame) -> dict[str, Loader]:
    """Return a lexicon-based POS tagger loader for each language. Unknown words are tagged as nouns."""
    tag_files = _distribute_as_model_files(word_tags.select("lang", "word", "pos"))
    stop_word_files = _distribute_as_model_files(stop_words.select("lang", "word"))

    def make_loader(language: str) -> Loader:
        return lambda: _WordListTagger(
            {
                word: pos
                for lang, word, pos in _iter_parquet_rows(tag_files)
                if lang == language
            },
            {
                word
                for lang, word in _iter_parquet_rows(stop_word_files)
                if lang == language
            },
        )

    return {language: make_loader(language) for language in LANGUAGES}


class _WordListTagger:
    def __init__(self, tags: dict[str, str], stop_words: set[str]):
        self._tags = tags
        self._stops = stop_words
        self._split = _word_splitter()

    def pipe(self, texts: Iterable[str]) -> Iterator[list[Token]]:
        for text in texts:
            yield [
                Token(word, self._tags.get(word, "NOUN"), word in self._stops)
                for word in self._split(text)
            ]


def _word_splitter():
    import regex

    return regex.compile(WORD_PATTERN).findall


def _distribute_as_model_files(df: DataFrame) -> list[str]:
    """Write `df` to shared storage, distribute its files to the executors like model files, and return their names."""
    files = materialize(df, lasting=True).inputFiles()
    for file in files:
        df.sparkSession.sparkContext.addFile(file)
    return [Path(file).name for file in files]


def _iter_parquet_rows(files: list[str]) -> Iterator[tuple]:
    for file in files:
        for batch in pq.ParquetFile(SparkFiles.get(file)).iter_batches():
            yield from zip(*batch.to_pydict().values())
