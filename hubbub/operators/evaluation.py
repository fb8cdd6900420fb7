"""Evaluate the stored sentiment scores and the sensitivity of the metrics to the neutral band thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    floor,
    inline,
    lit,
    struct,
)

from hubbub.functions.posts import (
    SENTIMENTS,
    controversiality,
    reaction_sentiment_counts,
    side,
    sum_columns,
)
from hubbub.functions.text import coalesce_unknown
from hubbub.operators.reactions import reactions
from hubbub.operators.skew import add_running_totals
from hubbub.sources.folders import materialize

# Widths of the neutral band around 0.5, in hundredths.
NEUTRAL_BAND_WIDTHS = (0, 10, 20, 40, 60)

_SCORE_BUCKETS = 65_536


def majority_vote_labels(labels: DataFrame) -> DataFrame:
    """Return each post's majority-vote label as ``(id, verdict)``, excluding ties."""
    vote_margin = expr(
        "count_if(sentiment = 'positive') - count_if(sentiment = 'negative') AS balance"
    )
    majority_df = labels.groupBy("post_id").agg(vote_margin).filter("balance <> 0")
    return majority_df.selectExpr(
        "post_id AS id", "if(balance > 0, 'positive', 'negative') AS verdict"
    )


def evaluate_scores(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the stored scores' agreement with the majority-vote labels and their exact ROC AUC, per language."""
    scored_df = (
        posts.filter("positive_score IS NOT NULL")
        .select("id", "lang", "positive_score")
        .distinct()
    )
    score_counts_df = (
        scored_df.join(majority_vote_labels(labels), "id")
        .withColumn("side", side())
        .groupBy(coalesce_unknown("lang").alias("lang"), "positive_score")
        .agg(
            expr("count_if(verdict = 'positive') AS positives"),
            expr("count_if(verdict = 'negative') AS negatives"),
            expr("count_if(side = verdict) AS agreed"),
            expr("count_if(side = 'neutral') AS neutral"),
        )
    )
    score_bucket = floor(col("positive_score") * _SCORE_BUCKETS)
    cumulative_df = add_running_totals(
        materialize(score_counts_df),
        ["lang"],
        "positive_score",
        score_bucket,
        ["negatives"],
    )
    # Mann-Whitney U: for each positive example, count the negatives with a lower score plus half of the tied ones.
    u_statistic = "sum(positives * (negatives_so_far - negatives / 2))"
    return cumulative_df.groupBy("lang").agg(
        expr("sum(positives + negatives) AS examples"),
        *sum_columns("positives", "agreed", "neutral"),
        expr("sum(positives + negatives - agreed - neutral) AS opposed"),
        expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def threshold_sweep(
    posts: DataFrame, band_widths: Sequence[int] = NEUTRAL_BAND_WIDTHS
) -> DataFrame:
    """Compute sentiment counts and controversiality across all discussions for each neutral band, in a single pass."""
    count_exprs, summary_exprs = [], []
    for width in band_widths:
        suffix = f"_{width}"
        count_exprs += reaction_sentiment_counts(
            (100 - width) / 200, (100 + width) / 200, suffix
        )
        summary_exprs.append(
            struct(
                lit(width).alias("band_width"),
                *(
                    expr(f"coalesce(sum({name}{suffix}), 0) AS {name}")
                    for name in SENTIMENTS
                ),
                count_if(controversiality(suffix) >= 0.5).alias("divided"),
                avg(controversiality(suffix)).alias("mean_controversiality"),
            )
        )
    discussion_counts_df = reactions(posts).groupBy("original").agg(*count_exprs)
    return discussion_counts_df.agg(array(*summary_exprs).alias("bands")).select(
        inline("bands")
    )
