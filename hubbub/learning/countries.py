"""Predict a reply's country from its language and regional vocabulary.

The model is a naive Bayes classifier stored as a DataFrame: for each language, a prior over countries and a weight
for each word that is strongly overrepresented in a country. Training is an aggregation and prediction is a join, so
neither the vocabulary nor the set of countries has to fit on one machine.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
)

from hubbub.functions.text import coalesce_unknown, words
from hubbub.learning.examples import get_posts_with_text
from hubbub.operators.skew import lookup_join
from hubbub.sources.folders import materialize

# A word is regional if its count in a country exceeds the expected count by this ratio and this many standard deviations.
_MIN_RATIO = 2
_MIN_DEVIATIONS = 3

# Sentinel token appended to every text, so its counts give the prior.
_ANY_TEXT_TOKEN = ""


def _explode_words(replies: DataFrame) -> DataFrame:
    tokens = array_append(array_distinct(words("text")), _ANY_TEXT_TOKEN)
    return replies.select(
        "id",
        "country",
        coalesce_unknown("lang").alias("lang"),
        explode(tokens).alias("word"),
    )


def fit_country_model(training_df: DataFrame) -> DataFrame:
    """Fit on ``(id, text, lang, country)`` rows and return ``(lang, word, country, log_prior, weight)``."""
    priors = (
        training_df.groupBy(coalesce_unknown("lang").alias("lang"), "country")
        .count()
        .selectExpr(
            "lang",
            "country",
            "count / sum(count) OVER (PARTITION BY lang) AS share",
            "count = max(count) OVER (PARTITION BY lang) AS commonest",
        )
    )
    word_counts = _explode_words(training_df).groupBy("lang", "word", "country").count()
    # All weights are positive, so a country with no regional word in the text can only win if it has the highest prior.
    is_regional = f"count >= {_MIN_RATIO} * expected AND count - expected > {_MIN_DEVIATIONS} * sqrt(expected + 0.5)"
    return materialize(
        lookup_join(word_counts, materialize(priors), ["lang", "country"])
        .withColumn(
            "expected",
            F.sum("count").over(Window.partitionBy("lang", "word")) * col("share"),
        )
        .filter(f"({is_regional}) OR (word = '{_ANY_TEXT_TOKEN}' AND commonest)")
        .withColumn("weight", expr("ln((count + 0.1) / (expected + 0.1))"))
        .selectExpr("lang", "word", "country", "ln(share) AS log_prior", "weight")
    )


def predict_countries(replies: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(id, predicted_country)`` for replies whose language is covered by the model."""
    word_weights = lookup_join(
        _explode_words(replies).drop("country"),
        model,
        ["lang", "word"],
        rereadable=True,
    )
    scores = word_weights.groupBy("id", "country").agg(
        expr("round(max(log_prior) + sum(weight), 9) AS score")
    )
    return scores.groupBy("id").agg(
        expr("min(struct(-score AS doubt, country)).country AS predicted_country")
    )


def infer_countries(posts: DataFrame) -> DataFrame:
    """Train on non-holdout replies with a known country, then predict the country of every reply."""
    replies = materialize(
        get_posts_with_text(posts.filter("reply_to IS NOT NULL")).drop("stored_score")
    )
    training_df = replies.filter("country IS NOT NULL AND NOT held_out")
    top_country = (
        training_df.groupBy("country")
        .count()
        .orderBy(desc("count"), "country")
        .limit(1)
        .select("country")
    )
    return replies.join(
        predict_countries(replies, fit_country_model(training_df)), "id", "left"
    ).select(
        "id",
        "country",
        "held_out",
        coalesce("predicted_country", top_country.scalar()).alias("predicted_country"),
    )
