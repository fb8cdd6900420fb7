"""Pandas UDFs that run inference with user-supplied language models on Arrow batches.

Each model is passed as a loader, a zero-argument function that builds it. A Python worker calls each loader at
most once and caches the model for later tasks, so the weights are never serialized with the query.
"""

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import batched
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Loader = Callable[[], Any]


def _cache_per_worker(loader: Loader) -> Loader:
    cache_key = uuid.uuid4()

    def get_or_load() -> Any:
        if ModelCache.get(cache_key) is None:
            ModelCache.add(cache_key, loader())
        return ModelCache.get(cache_key)

    return get_or_load


def make_zero_shot_udf(
    load_model: Loader, labels: tuple[str, str], template: str, batch_size: int
) -> Callable[[Column | str], Column]:
    """Build a UDF that returns the probability of the first of two labels for a text, or null for a null text.

    The model is called as ``model(texts, labels, hypothesis_template=...)`` and must return
    ``{"labels": [...], "scores": [...]}`` per text, with labels in any order. Texts are not truncated, so a model
    with a length limit must split them into windows itself. Duplicate texts in a batch are scored once.
    """
    get_model = _cache_per_worker(load_model)

    def score_batch(texts: pd.Series) -> pd.Series:
        scores = {}
        for batch in batched(texts.dropna().unique(), batch_size):
            results = get_model()(
                list(batch), list(labels), hypothesis_template=template
            )
            for text, result in zip(
                batch, [results] if isinstance(results, dict) else results, strict=True
            ):
                scores[text] = dict(zip(result["labels"], result["scores"]))[labels[0]]
        return texts.map(scores).astype("float64")

    @pandas_udf("double")
    def zero_shot(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return map(score_batch, batches)

    return zero_shot.asNondeterministic()


def make_tagging_udf(
    loaders: Mapping[str, Loader],
) -> Callable[[Column | str, Column | str], Column]:
    """Build a UDF that maps a language and a text to POS-tagged tokens; empty if the model or text is missing.

    For each text, ``model.pipe(texts)`` must yield tokens with ``text``, ``pos_`` and ``is_stop`` attributes.
    Workers load each language's model lazily. Duplicate texts in a batch are tagged once.
    """
    get_models = _cache_per_worker(dict)

    def tag_batch(langs: pd.Series, texts: pd.Series) -> pd.Series:
        models, token_cache = get_models(), {}
        for lang, group in texts[langs.isin(list(loaders))].dropna().groupby(langs):
            if lang not in models:
                models[lang] = loaders[lang]()
            unique_texts = list(group.unique())
            for text, tokens in zip(
                unique_texts, models[lang].pipe(unique_texts), strict=True
            ):
                token_cache[lang, text] = [
                    {"token": t.text, "pos": t.pos_, "is_stop": t.is_stop}
                    for t in tokens
                ]
        return pd.Series(
            [token_cache.get(key, []) for key in zip(langs, texts)], dtype=object
        )

    @pandas_udf("array<struct<token: string, pos: string, is_stop: boolean>>")
    def tagged_tokens(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        return (tag_batch(langs, texts) for langs, texts in batches)

    return tagged_tokens.asNondeterministic()
