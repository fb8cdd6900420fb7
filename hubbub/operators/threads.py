"""Graph analysis of full threads and conversations, beyond the direct reactions covered by the metrics view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hubbub.functions.posts import (
    SENTIMENTS,
    controversiality,
    reaction_sentiment_counts,
    sum_columns,
)
from hubbub.operators.graphs import find_roots, influence, with_component
from hubbub.operators.reactions import attribute_to_original, reactions
from hubbub.operators.skew import lookup_join
from hubbub.sources.folders import materialize


def _build_edges(posts: DataFrame) -> DataFrame:
    edges = posts.selectExpr(
        "id AS source", "explode(array(reply_to, retweet_of)) AS target"
    )
    return edges.filter("source <> target")


def thread_roots(posts: DataFrame) -> DataFrame:
    """Return each post's ``parent``, thread ``root`` and ``depth``.

    Root and depth are null for posts in a cycle and their descendants.
    """
    by_post = (
        attribute_to_original(posts)
        .filter("id IS NOT NULL")
        .groupBy(col("id").alias("node"))
    )
    with_roots = find_roots(by_post.agg(F.min("original").alias("parent")))
    return with_roots.selectExpr(
        "node AS id", "parent", "root", "CAST(depth AS INT) AS depth"
    )


def thread_metrics(posts: DataFrame) -> DataFrame:
    """Compute the size, shape and controversiality of each thread, including nested replies."""
    sentiment_cols = ("reactions", *SENTIMENTS)
    counts_by_depth = (
        thread_roots(posts)
        .filter("root IS NOT NULL")
        .join(
            reactions(posts).groupBy("id").agg(*reaction_sentiment_counts()),
            "id",
            "left",
        )
        .groupBy("root", "depth")
        .agg(count("*").alias("posts"), *sum_columns(*sentiment_cols))
    )
    shape_exprs = {
        "direct_posts": "sum(if(depth = 1, posts, 0))",
        "max_depth": "max(depth)",
        "max_width": "max(posts)",
    }
    shape_aggs = [expr(sql).alias(name) for name, sql in shape_exprs.items()]
    threads = counts_by_depth.groupBy("root").agg(
        *sum_columns("posts", *sentiment_cols), *shape_aggs
    )
    return threads.withColumn("controversiality", controversiality()).selectExpr(
        "root",
        "posts",
        *shape_exprs,
        "coalesce(reactions, 0) AS reactions",
        "controversiality"
    )


def assign_conversations(posts: DataFrame) -> DataFrame:
    """Label every stored or referenced post with its conversation's ID (the lowest post ID) and size."""
    post_ids = (
        posts.selectExpr("explode(array(id, reply_to, retweet_of)) AS post_id")
        .dropna()
        .distinct()
    )
    members = with_component(post_ids, _build_edges(posts), "post_id")
    component_sizes = materialize(
        members.groupBy("component").agg(count("*").alias("posts"))
    )
    with_sizes = lookup_join(members, component_sizes, ["component"], rereadable=True)
    return with_sizes.selectExpr("post_id", "component AS conversation_id", "posts")


def compute_pagerank(posts: DataFrame) -> DataFrame:
    """Compute the PageRank of each linked post, with edges directed from replies and retweets to their targets."""
    return influence(_build_edges(posts).distinct()).withColumnRenamed(
        "node", "post_id"
    )
