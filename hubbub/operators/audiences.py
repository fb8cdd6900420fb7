"""Aggregate reactions and sentiment by country, day and follower count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from hubbub.functions.posts import (
    SENTIMENTS,
    merged_mean_score,
    reaction_sentiment_counts,
    partial_score_aggregates,
    sum_columns,
)
from hubbub.functions.text import coalesce_unknown
from hubbub.functions.times import day_label
from hubbub.operators.reactions import reactions


def country_rollup(posts: DataFrame) -> DataFrame:
    """Aggregate reactions, discussions, sentiment and fact-checks by country and day.

    Includes subtotals per country and per day, and a grand total. Rolled-up dimensions are shown as ``*``.
    """
    # Pre-aggregate per discussion so the cube has far fewer rows to expand into its four grouping sets.
    preaggregated_df = (
        reactions(posts)
        .groupBy(
            coalesce_unknown("country").alias("country"),
            day_label("created_at").alias("day"),
            "original",
        )
        .agg(
            *reaction_sentiment_counts(),
            count_if("factchecked").alias("factchecked"),
            *partial_score_aggregates(),
        )
    )
    rollup_df = preaggregated_df.cube("country", "day").agg(
        expr("array('country_day', 'country', 'day', 'total')[grouping_id()] AS grain"),
        *sum_columns("reactions"),
        count_distinct("original").alias("discussions"),
        *sum_columns(*SENTIMENTS, "factchecked"),
        merged_mean_score(),
    )
    return rollup_df.fillna("*", ["country", "day"]).select(
        "grain", *rollup_df.drop("grain").columns
    )


def country_sentiment_extremes(posts: DataFrame, min_reactions: int = 3) -> DataFrame:
    """Return the countries with the highest and lowest net sentiment in each discussion.

    A country needs at least `min_reactions` scored reactions, and a discussion needs at least two such countries.
    """
    country_sentiment_df = (
        reactions(posts.filter("positive_score IS NOT NULL AND country IS NOT NULL"))
        .groupBy("original", "country")
        .agg(*reaction_sentiment_counts())
        .filter(col("reactions") >= min_reactions)
        .withColumn("stance", expr("(positive - negative) / reactions"))
        .withColumn(
            "place",
            expr("struct((negative - positive) / reactions AS chill, country, stance)"),
        )
    )
    return (
        country_sentiment_df.groupBy("original")
        .agg(
            count("*").alias("countries"),
            F.min("place").alias("warmest"),
            F.max("place").alias("coldest"),
        )
        .filter("countries >= 2")
        .selectExpr(
            "original",
            "countries",
            *(
                f"{extreme}.{field} AS {extreme}_{field}"
                for extreme in ("warmest", "coldest")
                for field in ("country", "stance")
            ),
        )
    )


def audience_sentiment(posts: DataFrame) -> DataFrame:
    """Aggregate sentiment by verified status and follower band (the number of digits in the follower count).

    Also counts the reactions that oppose the majority sentiment of their discussion.
    """
    segments_df = (
        reactions(posts)
        .groupBy(
            "original",
            expr("coalesce(user_verified, false) AS verified"),
            expr(
                "if(user_followers > 0, length(CAST(user_followers AS STRING)), 0) AS follower_band"
            ),
        )
        .agg(*reaction_sentiment_counts(), *partial_score_aggregates())
    )
    # Each window partition has at most 22 pre-aggregated rows, so viral discussions do not cause skew.
    net_sentiment = F.sum(expr("positive - negative")).over(
        Window.partitionBy("original")
    )
    return (
        segments_df.withColumn("lean", net_sentiment)
        .groupBy("verified", "follower_band")
        .agg(
            *sum_columns("reactions", *SENTIMENTS),
            merged_mean_score(),
            expr(
                "sum(CASE WHEN lean < 0 THEN positive WHEN lean > 0 THEN negative ELSE 0 END) AS against_majority"
            ),
        )
    )
