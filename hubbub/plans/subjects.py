"""Keyword and topic analysis queries for discussions."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.operators import subjects
from hubbub.sources.tables import read_posts


def discussion_side_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top keywords for the positive and negative sides of each discussion."""
    return subjects.side_keywords(read_posts(spark, data_dir))


def keyword_controversy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute controversiality per keyword across all discussions."""
    return subjects.keyword_controversy(read_posts(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring keyword pairs and their lift."""
    return subjects.keyword_pairs(read_posts(spark, data_dir))


def keyword_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring keywords into topic communities."""
    return subjects.keyword_communities(
        subjects.keyword_pairs(read_posts(spark, data_dir))
    )


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten keywords by growth relative to the previous seven days."""
    return subjects.trending_keywords(read_posts(spark, data_dir))


def similar_discussions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of similar discussions by the Jaccard similarity of their top keywords."""
    return subjects.similar_discussions(read_posts(spark, data_dir))
