"""Time series metrics for discussions.

To avoid skew, no window spans all raw rows of a discussion. Rows are pre-aggregated into time buckets, so the
load a viral post puts on a single task scales with its duration rather than its row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from hubbub.functions.posts import (
    SENTIMENTS,
    controversiality,
    is_bare_retweet,
    reaction_sentiment_counts,
    sum_columns,
)
from hubbub.functions.times import HOUR, MINUTE, add_seconds, time_bucket, utc_hour
from hubbub.operators.reactions import (
    attribute_to_original,
    distinct_interactions,
    reactions,
    filter_timestamped,
)
from hubbub.operators.skew import lookup_join, add_running_totals
from hubbub.sources.folders import materialize

BURST_GAP = 30 * MINUTE
ALERT_MIN_REACTIONS = 10
ALERT_MIN_CONTROVERSIALITY = 0.5

_SENTIMENT_COUNT_COLUMNS = ("reactions", *SENTIMENTS)
_BUCKET_SECONDS = MINUTE


def hourly_timeline(posts: DataFrame) -> DataFrame:
    """Count sentiment per discussion and hour with reactions, adding cumulative reactions and controversiality."""
    hourly_counts = (
        reactions(filter_timestamped(posts))
        .groupBy("original", utc_hour("created_at").alias("hour_start"))
        .agg(*reaction_sentiment_counts())
    )
    running_window = Window.partitionBy("original").orderBy("hour_start")
    return hourly_counts.withColumns(
        {
            f"{name}_so_far": F.sum(name).over(running_window)
            for name in _SENTIMENT_COUNT_COLUMNS
        }
    ).select(
        *hourly_counts.columns,
        "reactions_so_far",
        controversiality("_so_far").alias("controversiality_so_far"),
    )


def lifetimes(posts: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Return each discussion's first, median, 90th percentile and last interaction times and peak sliding window."""
    counts_by_time = materialize(
        distinct_interactions(filter_timestamped(posts))
        .groupBy("original", "created_at")
        .count()
    )
    # Emit +count when interactions enter the sliding window and -count when they leave; the running sum is its count.
    deltas = counts_by_time.withColumn(
        "left_at", add_seconds("created_at", window_seconds)
    ).selectExpr(
        "original",
        "stack(2, created_at, count, count, left_at, 0L, -count) AS (at, arrivals, in_window)",
    )
    return (
        add_running_totals(
            deltas,
            ["original"],
            "at",
            time_bucket("at", _BUCKET_SECONDS),
            ["arrivals", "in_window"],
        )
        .filter("arrivals > 0")
        .groupBy("original")
        .agg(
            expr("max(arrivals_total) AS interactions"),
            expr("min(at) AS first_seen"),
            expr(
                "min(at) FILTER (WHERE 2 * arrivals_so_far >= arrivals_total) AS half_at"
            ),
            expr(
                "min(at) FILTER (WHERE 10 * arrivals_so_far >= 9 * arrivals_total) AS ninety_at"
            ),
            expr("max(at) AS last_seen"),
            expr("max(in_window_so_far) AS peak_count"),
            expr("min(struct(-in_window_so_far AS calm, at)).at AS peak_at"),
        )
    )


def factcheck_effect(posts: DataFrame) -> DataFrame:
    """Find each fact-checked discussion's first fact-check and summarize the other reactions up to and after it."""
    factchecks = reactions(filter_timestamped(posts).filter("factchecked")).groupBy(
        "original"
    )
    first_factchecks = materialize(
        factchecks.agg(F.min("created_at").alias("first_check_at"))
    )
    is_before = "factchecked IS NOT TRUE AND created_at <= first_check_at"
    is_after = "factchecked IS NOT TRUE AND created_at > first_check_at"
    return (
        lookup_join(
            reactions(filter_timestamped(posts)), first_factchecks, ["original"]
        )
        .groupBy("original")
        .agg(
            expr("count_if(factchecked) AS checks"),
            expr("min(created_at) AS first_reaction_at"),
            expr("min(first_check_at) AS first_check_at"),
            expr(f"count_if({is_before}) AS reactions_before"),
            expr(f"count_if({is_after}) AS reactions_after"),
            expr(f"avg(if({is_before}, positive_score, NULL)) AS score_before"),
            expr(f"avg(if({is_after}, positive_score, NULL)) AS score_after"),
        )
    )


def aggregate_partial_bursts(
    posts: DataFrame, gap_seconds: int = BURST_GAP
) -> DataFrame:
    """Pre-aggregate each discussion's posts into buckets of `gap_seconds`. A bucket never spans multiple bursts."""
    return (
        attribute_to_original(filter_timestamped(posts))
        .groupBy("original", time_bucket("created_at", gap_seconds).alias("slot"))
        .agg(
            F.min("created_at").alias("burst_start"),
            F.max("created_at").alias("burst_end"),
            count("*").alias("posts"),
            count_if(is_bare_retweet()).alias("bare_retweets"),
        )
        .drop("slot")
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int = BURST_GAP) -> DataFrame:
    """Sessionize each discussion by merging partial or full bursts that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("original").orderBy("burst_start")
    previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = col("burst_start") > add_seconds(previous_end, gap_seconds)
    return (
        bursts.withColumn("opens_burst", is_new_burst)
        .withColumn("burst", count_if("opens_burst").over(window))
        .groupBy("original", "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            *sum_columns("posts", "bare_retweets"),
        )
        .drop("burst")
    )


def count_sentiment_by_timestamp(distinct_reactions: DataFrame) -> DataFrame:
    """Aggregate sentiment counts per discussion and timestamp, as input for `first_alerts`."""
    return distinct_reactions.groupBy("original", "created_at").agg(
        *reaction_sentiment_counts()
    )


def first_alerts(
    counts_by_time: DataFrame,
    min_reactions: int = ALERT_MIN_REACTIONS,
    min_controversiality: float = ALERT_MIN_CONTROVERSIALITY,
) -> DataFrame:
    """Return the first timestamp at which each discussion met both alert thresholds, with its metrics at that time."""
    running_totals = add_running_totals(
        counts_by_time,
        ["original"],
        "created_at",
        time_bucket("created_at", _BUCKET_SECONDS),
        _SENTIMENT_COUNT_COLUMNS,
    )
    return (
        running_totals.withColumn("controversiality", controversiality("_so_far"))
        .filter(
            (col("reactions_so_far") >= min_reactions)
            & (col("controversiality") >= min_controversiality)
        )
        .groupBy("original")
        .agg(
            expr(
                "min(struct(created_at AS alert_at, reactions_so_far AS reactions, controversiality)) AS alert"
            )
        )
        .select("original", "alert.*")
    )
