"""Queries that train a model on the stored posts and return its predictions, including for held-out examples."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.learning import countries, forecasts, sentiment, topics
from hubbub.sources.folders import make_unique_path
from hubbub.sources.tables import read_posts, read_table


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on human labels, save it for the ingest job and score every post."""
    posts = read_posts(spark, data_dir)
    labels = read_table(spark, data_dir, "sentiment_labels")
    return sentiment.train_from_ratings(
        posts, labels, make_unique_path(spark, "rated-scorer")
    )


def distill_sentiment_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill a lightweight model from the stored scores, save it for the ingest job and score every post."""
    return sentiment.train_from_scores(
        read_posts(spark, data_dir), make_unique_path(spark, "distilled-scorer")
    )


def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reply's most likely country from its language and text."""
    return countries.infer_countries(read_posts(spark, data_dir))


def forecast_discussion_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each discussion's size after one day from its first hour of activity."""
    return forecasts.forecast_sizes(read_posts(spark, data_dir))


def forecast_controversy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each discussion's eventual controversy from its first five reactions and their keywords."""
    return forecasts.forecast_controversy(read_posts(spark, data_dir))


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each discussion a topic and add that topic's overall reach and controversy metrics."""
    posts = read_posts(spark, data_dir)
    return topics.compare_topics(posts, topics.assign_topics(posts))
