"""Rank discussions and the reactions within each discussion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    date_sub,
    desc,
    expr,
    lag,
    row_number,
    when,
)

from hubbub.functions.posts import is_reaction, side
from hubbub.operators.metrics import (
    daily_metrics,
    discussion_metrics,
    most_controversial_first,
)
from hubbub.operators.reactions import (
    explode_keywords,
    attribute_to_original,
    reactions,
    filter_timestamped,
)
from hubbub.operators.skew import add_global_row_number, top_per_group
from hubbub.sources.folders import materialize


def rank_discussions(metrics: DataFrame) -> DataFrame:
    """Add a 1-based ``ranking`` to every row of the metrics view, with no gaps or ties."""
    return add_global_row_number(metrics, most_controversial_first(), "ranking")


def top_discussions(
    posts: DataFrame, top_n: int = 100, num_keywords: int = 5
) -> DataFrame:
    """Return the `top_n` most controversial discussions with their top `num_keywords` keywords by reaction count."""
    top_metrics = (
        discussion_metrics(posts).orderBy(*most_controversial_first()).limit(top_n)
    )
    ranking = (
        row_number().over(Window.orderBy(*most_controversial_first())).alias("ranking")
    )
    top = materialize(
        top_metrics.select(
            ranking,
            "tweet_id",
            "resonance",
            "controversiality",
            "controversiality_adjusted",
        )
    )

    discussion_posts = attribute_to_original(posts).join(
        broadcast(top.selectExpr("tweet_id AS original")), "original", "left_semi"
    )
    keyword_counts = (
        explode_keywords(reactions(discussion_posts, keep_keywords=True))
        .groupBy("original", "keyword")
        .count()
    )
    top_keywords = (
        top_per_group(
            keyword_counts, ["original"], [desc("count"), "keyword"], num_keywords
        )
        .groupBy(col("original").alias("tweet_id"))
        .agg(
            expr(
                "listagg(keyword, ' ') WITHIN GROUP (ORDER BY ranking) AS top_keywords"
            )
        )
    )
    return (
        top.join(top_keywords, "tweet_id", "left")
        .fillna({"top_keywords": ""})
        .select(*top.columns, "top_keywords")
    )


def daily_top_discussions(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` most controversial discussions, with their previous day's ranking if they had one."""
    top = top_per_group(
        daily_metrics(filter_timestamped(posts)),
        ["day"],
        most_controversial_first(),
        top_n,
    )
    discussion_window = Window.partitionBy("tweet_id").orderBy("day")
    ranked_previous_day = lag("day").over(discussion_window) == date_sub("day", 1)
    previous_ranking = when(
        ranked_previous_day, lag("ranking").over(discussion_window)
    ).alias("previous_ranking")
    return top.select(
        "day",
        "ranking",
        "tweet_id",
        "resonance",
        "controversiality_adjusted",
        previous_ranking,
    )


def strongest_reactions(posts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most positive and most negative reactions per discussion. A retweeted quote counts once."""
    polar_reactions = (
        attribute_to_original(posts.filter(is_reaction()))
        .filter(side().isin("positive", "negative"))
        .select("original", "id", "positive_score")
        .distinct()
        .withColumn("side", side())
    )
    strongest_first = [
        expr("if(side = 'positive', -positive_score, positive_score)"),
        asc_nulls_last("id"),
    ]
    top = top_per_group(polar_reactions, ["original", "side"], strongest_first, top_n)
    return top.select("original", "side", "ranking", "id", "positive_score")
