"""Deduplicate reactions and interactions in the posts table, which has no primary key and contains duplicates.

Rows are never deduplicated on ``id`` alone, because all retweets of a quote share the quote's id. Both deduplication
keys still include it, so the rows of a viral post are distributed across tasks without skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from hubbub.functions.posts import (
    distinct_keywords,
    is_bare_retweet,
    is_interaction,
    is_reaction,
    keywords_digest,
    original,
    side,
)
from hubbub.operators.skew import deduplicate

INTERACTION_IDENTITY = (
    "id",
    "original",
    "created_at",
    "user_verified",
    "user_followers",
    "country",
    "keywords",
)
REACTION_IDENTITY = (*INTERACTION_IDENTITY, "factchecked", "positive_score")


def attribute_to_original(posts: DataFrame, keep_keywords: bool = True) -> DataFrame:
    """Return rows that reference a post, adding that post's id as ``original``.

    If `keep_keywords` is false, the keyword array is replaced by its digest, which is equivalent for deduplication
    and cuts the shuffle size by more than half.
    """
    df = posts.withColumn("original", original()).filter("original IS NOT NULL")
    return df if keep_keywords else df.withColumn("keywords", keywords_digest())


def reactions(posts: DataFrame, keep_keywords: bool = False) -> DataFrame:
    """Return deduplicated replies and quotes with their ``original`` and ``side``. Also supports streaming input."""
    df = attribute_to_original(posts.filter(is_reaction()), keep_keywords).select(
        *REACTION_IDENTITY
    )
    deduped = deduplicate(df).withColumn("side", side())
    return deduped if keep_keywords else deduped.drop("keywords")


def distinct_interactions(posts: DataFrame, keep_keywords: bool = False) -> DataFrame:
    """Return deduplicated reactions and bare retweets, ignoring differences in score or fact-check flag."""
    deduped = deduplicate(
        attribute_to_original(posts.filter(is_interaction()), keep_keywords).select(
            *INTERACTION_IDENTITY
        )
    )
    return deduped if keep_keywords else deduped.drop("keywords")


def bare_retweets(posts: DataFrame) -> DataFrame:
    """Return retweets with no added text, including duplicates."""
    return attribute_to_original(posts.filter(is_bare_retweet())).select(
        *INTERACTION_IDENTITY
    )


def filter_timestamped(posts: DataFrame) -> DataFrame:
    return posts.filter("created_at IS NOT NULL")


def explode_keywords(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ``keyword``."""
    return df.withColumn("keyword", explode(distinct_keywords())).drop("keywords")
