"""Fast approximate aggregations over a very large posts table, using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from hubbub.functions.posts import is_interaction
from hubbub.functions.text import coalesce_unknown
from hubbub.functions.times import utc_day
from hubbub.operators.reactions import (
    INTERACTION_IDENTITY,
    explode_keywords,
    attribute_to_original,
    reactions,
    filter_timestamped,
)

# 2^14 registers give a standard error of 0.8%. Small sets are stored as hash lists, so their counts are nearly exact.
HLL_LOG_REGISTERS = 14

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of a percentile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# Pre-aggregate each language's sketches into this many groups, so that no single task has to merge all of them.
_MERGE_GROUPS = 256


def estimate_discussion_sizes(posts: DataFrame) -> DataFrame:
    """Count rows and estimate distinct interactions and keywords per discussion, in a single shuffle."""
    interactions = attribute_to_original(posts.filter(is_interaction())).select(
        "original",
        "keywords",
        xxhash64(to_json(struct(*INTERACTION_IDENTITY))).alias("identity"),
    )
    exploded = interactions.selectExpr(
        "original", "identity", "posexplode_outer(keywords) AS (place, keyword)"
    )

    def estimate_distinct_count(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {HLL_LOG_REGISTERS}))"

    return exploded.groupBy("original").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS stored_rows"),
        F.expr(estimate_distinct_count("if(place > 0, NULL, identity)")).alias(
            "resonance_estimate"
        ),
        F.expr(
            estimate_distinct_count("if(keyword IS NULL, NULL, xxhash64(keyword))")
        ).alias("keywords_estimate"),
    )


def daily_keyword_summaries(posts: DataFrame) -> DataFrame:
    """Return the number of ``posts`` and an HLL sketch of their ``discussions`` per keyword and UTC day."""
    grouped = explode_keywords(
        attribute_to_original(filter_timestamped(posts))
    ).groupBy("keyword", utc_day("created_at").alias("day"))
    return grouped.agg(
        count("*").alias("posts"),
        hll_sketch_agg("original", HLL_LOG_REGISTERS).alias("discussions"),
    )


def estimate_keyword_reach(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries per keyword into one row per week, labelled by its Monday, plus an ``all`` total."""
    periods = F.expr("explode(array(CAST(trunc(day, 'week') AS STRING), 'all'))")
    return (
        summaries.withColumn("period", periods)
        .groupBy("keyword", "period")
        .agg(
            F.sum("posts").alias("posts"),
            hll_sketch_estimate(hll_union_agg("discussions")).alias(
                "discussions_estimate"
            ),
        )
    )


def estimate_reaction_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of reaction scores and follower counts per country."""
    measures = reactions(posts).select(
        coalesce_unknown("country").alias("country"),
        "positive_score",
        col("user_followers").cast("double"),
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        measures.unpivot(
            "country", ["positive_score", "user_followers"], "measure", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("country", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "country",
            "measure",
            "value_count",
            "inline(arrays_zip(percentile, estimate))",
        )
        .select("country", "measure", "percentile", "value_count", "estimate")
    )


def estimate_frequent_keywords(
    posts: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return all keywords with a relative frequency of at least ``1 / inverse_support`` per language.

    The frequent-items sketch's error is under a quarter of that threshold, so the cutoff is set at three quarters
    of it. False positives are possible, but never below half the threshold.
    """
    max_items_tracked = 16 * inverse_support
    partial_sketches = (
        explode_keywords(
            posts.select(coalesce_unknown("lang").alias("lang"), "keywords")
        )
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("lang", "merge_group")
        .agg(
            count("*").alias("uses"),
            F.expr(f"approx_top_k_accumulate(keyword, {max_items_tracked}) AS sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("lang").agg(
        F.sum("uses").alias("total_uses"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged_sketches.selectExpr(
            "lang",
            "total_uses",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))",
        )
        .filter(f"4 * {inverse_support} * count >= 3 * total_uses")
        .selectExpr("lang", "item AS keyword", "total_uses", "count AS uses_estimate")
    )
