"""Queries for sentiment scoring, token tagging and keyword extraction."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from hubbub.functions.inference import Loader
from hubbub.functions.posts import keywords_text, side
from hubbub.operators import evaluation
from hubbub.operators.enrichment import dictionary_tagger, lexicon_scorer
from hubbub.operators.keywords import ModelTagger
from hubbub.operators.messages import extract_interactions
from hubbub.operators.sentiment import ZeroShotScorer, score_interactions
from hubbub.sources.models import word_list_classifier, word_list_taggers
from hubbub.sources.tables import read_feed, read_posts, read_table


def score_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reaction's sentiment from positive and negative lexicon matches. Bare retweets are not scored."""
    scored = score_interactions(
        extract_interactions(read_feed(spark, data_dir)),
        lexicon_scorer(spark, data_dir),
    )
    return scored.select(
        "message_id",
        "positive_hits",
        "negative_hits",
        "positive_score",
        "negative_score",
    )


def score_sentiment_zero_shot(
    spark: SparkSession, data_dir: str, load_model: Loader | None = None
) -> DataFrame:
    """Score each reaction's sentiment with a zero-shot model, defaulting to a lexicon-based stub."""
    scorer = ZeroShotScorer(
        load_model
        or word_list_classifier(read_table(spark, data_dir, "sentiment_words"))
    )
    scored = score_interactions(
        extract_interactions(read_feed(spark, data_dir)), scorer
    )
    return scored.select(
        "message_id", "kind", "positive_score", "negative_score", side().alias("side")
    )


def tag_tokens_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each interaction's keyword text and add language-specific part-of-speech tags and stop word flags."""
    tokens = dictionary_tagger(spark, data_dir).tokens(
        extract_interactions(read_feed(spark, data_dir)).select(
            "message_id", "lang", "keyword_text"
        )
    )
    return tokens.select("message_id", "token_no", "token", "lang", "pos", "is_stop")


def tag_tokens_with_models(
    spark: SparkSession, data_dir: str, models: Mapping[str, Loader] | None = None
) -> DataFrame:
    """Tag each interaction with its language's model and extract keywords. Models default to word-list stubs."""
    if models is None:
        models = word_list_taggers(
            read_table(spark, data_dir, "word_tags"),
            read_table(spark, data_dir, "stop_words"),
        )
    tagged = ModelTagger(models).with_tokens(
        extract_interactions(read_feed(spark, data_dir))
    )
    return tagged.select(
        "message_id",
        "lang",
        size("tagged_tokens").alias("token_count"),
        expr(
            "array_join(transform(tagged_tokens, t -> concat(t.token, '/', t.pos)), ' ') AS tagged_text"
        ),
        keywords_text().alias("keywords"),
        size("keywords").alias("keyword_count"),
    )


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each interaction's distinct content words as keywords."""
    tagged = dictionary_tagger(spark, data_dir).with_keywords(
        extract_interactions(read_feed(spark, data_dir))
    )
    keyword_count = size("keywords").alias("keyword_count")
    return tagged.select(
        "message_id", "lang", keywords_text().alias("keywords"), keyword_count
    )


def evaluate_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored sentiment scores against human labels, per language."""
    return evaluation.evaluate_scores(
        read_posts(spark, data_dir), read_table(spark, data_dir, "sentiment_labels")
    )


def sentiment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute controversy metrics for a range of neutral band widths."""
    return evaluation.threshold_sweep(read_posts(spark, data_dir))
