"""Approximate queries over the stored posts that trade a small, known error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.operators import sketches
from hubbub.sources.folders import make_unique_path, write_and_read
from hubbub.sources.tables import read_posts


def approx_discussion_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct interactions and keywords per discussion."""
    return sketches.estimate_discussion_sizes(read_posts(spark, data_dir))


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of discussions per keyword, weekly and overall, from persisted daily summaries."""
    summaries = sketches.daily_keyword_summaries(read_posts(spark, data_dir))
    return sketches.estimate_keyword_reach(
        write_and_read(summaries, make_unique_path(spark, "keyword-summaries"))
    )


def approx_reaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the reactions' sentiment scores and follower counts per country."""
    return sketches.estimate_reaction_quantiles(read_posts(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keywords per language, with approximate counts."""
    return sketches.estimate_frequent_keywords(read_posts(spark, data_dir))
