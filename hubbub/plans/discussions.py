"""Discussion queries over the posts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from hubbub.functions.posts import keywords_text, original
from hubbub.operators import audiences, browsing, metrics, rankings, timelines
from hubbub.operators.reactions import bare_retweets, distinct_interactions, reactions
from hubbub.sources.folders import materialize
from hubbub.sources.tables import read_posts


def discussion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main metrics view: reach and controversiality per discussion, most controversial first."""
    metrics_df = metrics.discussion_metrics(read_posts(spark, data_dir))
    return metrics_df.orderBy(desc("controversiality_adjusted"), "tweet_id")


def discussion_metrics_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main metrics view extended with corrected last activity, neutrality and verified participation."""
    return metrics.corrected_metrics(read_posts(spark, data_dir))


def discussion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, time span, audience and countries of every discussion, including those with no reactions."""
    return metrics.discussion_reach(read_posts(spark, data_dir))


def select_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct replies and quotes, each with its original post and sentiment (``side``)."""
    return reactions(read_posts(spark, data_dir), keep_keywords=True).select(
        "id",
        "original",
        "created_at",
        "user_verified",
        "user_followers",
        "factchecked",
        "positive_score",
        "country",
        keywords_text().alias("keywords"),
        "side",
    )


def select_bare_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retweets with no added text, including the duplicates counted by ``bare_rts``."""
    return bare_retweets(read_posts(spark, data_dir)).withColumn(
        "keywords", keywords_text()
    )


def union_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct union of reactions and bare retweets: the rows counted by ``resonance``."""
    return distinct_interactions(
        read_posts(spark, data_dir), keep_keywords=True
    ).withColumn("keywords", keywords_text())


def strongest_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most positive and three most negative reactions of each discussion."""
    return rankings.strongest_reactions(read_posts(spark, data_dir))


def top_controversial_discussions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 discussions by size and controversiality, with their keywords."""
    return rankings.top_discussions(read_posts(spark, data_dir))


def daily_top_discussions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most controversial discussions, with their rank on the previous day."""
    return rankings.daily_top_discussions(read_posts(spark, data_dir))


def browse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sample client request: rows 21 to 70 of the geolocated discussions' metrics, by ``neutrality_abs``."""
    return browsing.browse(
        materialize(metrics.discussion_metrics(read_posts(spark, data_dir))),
        where="resonance >= 2 AND countries_count >= 1",
        columns=[
            "tweet_id",
            "resonance",
            "neutrality_abs",
            "controversiality",
            "countries",
        ],
        order=[
            F.round("neutrality_abs", 6).desc_nulls_last(),
            desc("resonance"),
            "tweet_id",
        ],
        offset=20,
        page_size=50,
    )


def browse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sample client request on the posts table: the second page of 25 fact-checks, newest first."""
    output_cols = ["id", "created_at", "text", "lang", "country", "keywords"]
    return browsing.browse(
        read_posts(spark, data_dir)
        .filter("factchecked")
        .withColumn("keywords", keywords_text())
        .select(output_cols),
        order=[desc_nulls_last("created_at"), *map(asc_nulls_last, output_cols)],
        offset=25,
        page_size=25,
    )


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sample client search: fact-checks in English, Spanish or German matching any of the top ten keywords."""
    posts = read_posts(spark, data_dir)
    terms = browsing.get_top_keywords(posts)
    matches = browsing.search_posts(
        posts, terms, factchecked=True, languages=["en", "es", "de"]
    )
    return matches.select(
        "id",
        "text",
        "lang",
        "created_at",
        original().alias("original"),
        "country",
        "matched",
    )


def discussion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discussion's hourly reaction counts and cumulative controversiality."""
    return timelines.hourly_timeline(read_posts(spark, data_dir))


def discussion_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discussion's lifecycle timestamps and peak activity."""
    return timelines.lifetimes(read_posts(spark, data_dir))


def factcheck_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact-checked discussion's first fact-check time and its sentiment before and after."""
    return timelines.factcheck_effect(read_posts(spark, data_dir))


def country_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reactions, sentiment and fact-checks by country and day, with totals for map and timeline views."""
    return audiences.country_rollup(read_posts(spark, data_dir))


def discussion_country_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most positive and most negative country for each discussion that spans multiple countries."""
    return audiences.country_sentiment_extremes(read_posts(spark, data_dir))


def audience_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment and disagreement with the majority by verification status and account size."""
    return audiences.audience_sentiment(read_posts(spark, data_dir))
