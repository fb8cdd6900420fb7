"""Graph queries over threads of nested reactions."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.operators import threads
from hubbub.sources.tables import read_posts


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the thread root of each reply, quote and retweet, at any depth."""
    return threads.thread_roots(read_posts(spark, data_dir))


def thread_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth, width and controversiality of each thread."""
    return threads.thread_metrics(read_posts(spark, data_dir))


def conversation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into conversations (connected components), where replies with a quote link threads."""
    return threads.assign_conversations(read_posts(spark, data_dir))


def post_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post's influence with PageRank over its direct and indirect reactions."""
    return threads.compute_pagerank(read_posts(spark, data_dir))
