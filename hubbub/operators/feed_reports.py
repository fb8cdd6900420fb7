"""Feed-level reports: records dropped by the legacy rules, feed health, and engagement by linked host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    struct,
    unix_seconds,
)

from hubbub.functions.payloads import entity_links, first_link, link_host
from hubbub.functions.posts import (
    merged_mean_score,
    original,
    partial_score_aggregates,
    sum_columns,
)
from hubbub.functions.text import coalesce_unknown
from hubbub.functions.times import HOUR, parse_post_time, utc_hour
from hubbub.operators.factchecks import FactCheckers
from hubbub.operators.messages import accepted, classify, legacy_reject_reason
from hubbub.operators.sentiment import Scorer, score_interactions
from hubbub.sources.folders import materialize

LATE_AFTER_SECONDS = HOUR


def legacy_losses(interactions: DataFrame, fact_checkers: FactCheckers) -> DataFrame:
    """Count the interactions that the legacy rules drop or keep and the fact-checks they miss, by language and kind."""
    flagged_df = fact_checkers.flag(
        fact_checkers.flag(interactions), "top_level_links", "flagged_before"
    )
    return (
        flagged_df.withColumn("loss", legacy_reject_reason())
        .groupBy(coalesce_unknown("lang").alias("lang"), "kind")
        .agg(
            expr("count(*) AS accepted"),
            expr("count_if(loss = 'legacy_quote') AS lost_as_quote"),
            expr("count_if(loss = 'legacy_short_location') AS lost_short_location"),
            expr("count_if(loss IS NULL) AS kept"),
            expr(
                "count_if(loss IS NULL AND factchecked AND NOT flagged_before) AS missed_factchecks"
            ),
        )
    )


def hourly_health(
    feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Aggregate message counts and lag by arrival hour and outcome (reject reason or kind). Supports streaming."""
    lag = unix_seconds("received_at") - unix_seconds(
        parse_post_time(col("post.created_at"))
    )
    return (
        classify(feed)
        .withColumn("lag_seconds", lag)
        .groupBy(
            utc_hour("received_at").alias("hour_start"),
            coalesce("reject_reason", "kind").alias("outcome"),
        )
        .agg(
            count("*").alias("messages"),
            count_if(col("lag_seconds") > late_after_seconds).alias("late"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
    )


def host_reactions(
    feed: DataFrame, fact_checkers: FactCheckers, scorer: Scorer
) -> DataFrame:
    """Aggregate quoted or retweeted posts, with their retweets and reactions, by the host they link to."""
    nested_posts = [col("post.quoted_status"), col("post.retweeted_status")]
    shared_links = [
        struct(
            post["id"].alias("original"), first_link(entity_links(post)).alias("link")
        )
        for post in nested_posts
    ]
    # Both sides of the join derive from the payloads, so materialize a narrow projection to parse them only once.
    parsed_df = materialize(
        classify(feed).select(
            "reject_reason",
            "kind",
            "text",
            "links",
            original().alias("original"),
            array(*shared_links).alias("shared"),
        )
    )
    hosts_df = (
        parsed_df.select(inline("shared"))
        .select("original", link_host("link").alias("host"))
        .dropna()
        .distinct()
    )
    engagement_df = (
        score_interactions(fact_checkers.flag(accepted(parsed_df)), scorer)
        .groupBy("original")
        .agg(
            expr("count_if(kind = 'retweet') AS retweets"),
            expr("count_if(kind <> 'retweet') AS reactions"),
            expr("count_if(factchecked) AS factchecked"),
            *partial_score_aggregates(),
        )
    )
    count_cols = ["retweets", "reactions", "factchecked"]
    return (
        hosts_df.join(engagement_df, "original", "left")
        .groupBy("host")
        .agg(count("*").alias("posts"), *sum_columns(*count_cols), merged_mean_score())
        .fillna(0, count_cols)
    )
