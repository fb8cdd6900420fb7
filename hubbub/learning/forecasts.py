"""Forecast a discussion's size and controversiality from its early activity."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, flatten, lit, ln, unix_micros

from hubbub.functions.posts import (
    controversiality,
    is_interaction,
    reaction_sentiment_counts,
)
from hubbub.functions.times import DAY, HOUR, seconds_between
from hubbub.learning.examples import held_out
from hubbub.operators.reactions import (
    REACTION_IDENTITY,
    explode_keywords,
    attribute_to_original,
    distinct_interactions,
    reactions,
    filter_timestamped,
)
from hubbub.operators.skew import lookup_join, top_per_group
from hubbub.sources.folders import materialize, materialize_with_metrics

EARLY_REACTIONS = 5

# Features aggregated over a discussion's first hour, where ``age`` ranges from 0 to 1.
_FIRST_HOUR_FEATURES = {
    "late_share": "avg(int(age > 1 / 2))",
    "quick_share": "avg(int(age <= 1 / 6))",
    "last_age": "max(age)",
    "mean_audience": "avg(ln(greatest(user_followers, 1)))",
    "top_audience": "max(ln(greatest(user_followers, 1)))",
    "verified_share": "avg(int(user_verified IS TRUE))",
}

# Features aggregated over a discussion's first reactions.
_FIRST_REACTIONS_FEATURES = {
    "lean": "coalesce(abs(avg(positive_score) - 0.5), 0)",
    "score_spread": "coalesce(stddev_pop(positive_score), 0)",
    "conviction": "coalesce(avg(abs(positive_score - 0.5)), 0)",
    "checked_share": "avg(int(factchecked IS TRUE))",
}

# Target encoding smoothing: each keyword gets this many pseudo-observations at the mean controversiality.
_KEYWORD_PRIOR = 5

_TRAINING_FILTER = "label IS NOT NULL AND NOT held_out"


def _fit_predict_ridge(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit a ridge regression for ``label`` and add ``prediction``, which is null if there are no training rows."""
    features_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    training_df = features_df.filter(_TRAINING_FILTER)
    if training_df.isEmpty():
        return df.withColumn("prediction", lit(None).cast("double"))
    return (
        LinearRegression(solver="normal", regParam=0.01)
        .fit(training_df)
        .transform(features_df)
    )


def forecast_sizes(posts: DataFrame) -> DataFrame:
    """Return each discussion's size after one hour and one day, plus the one-day size predicted from the first hour.

    ``day_size`` is null until the data covers the discussion's entire first day.
    """
    by_discussion = attribute_to_original(
        filter_timestamped(posts).filter(is_interaction())
    ).groupBy("original")
    time_ranges, metrics = materialize_with_metrics(
        by_discussion.agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
        ),
        end=unix_micros(F.max("ended_at")),
    )
    has_full_day = (
        f"unix_micros(started_at) + {DAY * 1_000_000} <= {metrics['end'] or 0}"
    )
    sizes = materialize(
        lookup_join(
            distinct_interactions(filter_timestamped(posts)),
            time_ranges.drop("ended_at"),
            ["original"],
        )
        .withColumn("age", seconds_between("started_at", "created_at") / HOUR)
        .filter(f"age <= {DAY // HOUR}")
        .groupBy("original", "started_at")
        .agg(
            expr("count_if(age <= 1) AS hour_size"),
            expr(f"if({has_full_day}, count(*), NULL) AS day_size"),
            *(
                expr(f"{sql} FILTER (WHERE age <= 1) AS {name}")
                for name, sql in _FIRST_HOUR_FEATURES.items()
            ),
        )
        .withColumns(
            {"log_size": ln("hour_size"), "label": expr("ln(day_size / hour_size)")}
        )
        .withColumn("held_out", held_out("original"))
    )
    return _fit_predict_ridge(sizes, ["log_size", *_FIRST_HOUR_FEATURES]).selectExpr(
        "original",
        "hour_size",
        "day_size",
        "held_out",
        "hour_size * exp(greatest(prediction, 0)) AS predicted_size",
    )


def _with_keyword_target_encoding(
    discussions: DataFrame, mean_label: float
) -> DataFrame:
    """Add ``keyword_record``, the mean leave-one-out target encoding of a discussion's keywords.

    The encoding uses training rows only, is centered on `mean_label` and is smoothed toward zero.
    """
    keyword_rows = explode_keywords(discussions).selectExpr(
        "original",
        "keyword",
        f"if({_TRAINING_FILTER}, label - {mean_label}D, 0) AS own_excess",
        f"int({_TRAINING_FILTER}) AS own_count",
    )
    totals = keyword_rows.groupBy("keyword").agg(
        F.sum("own_excess").alias("excess"), F.sum("own_count").alias("count")
    )
    encodings = (
        lookup_join(keyword_rows, materialize(totals), ["keyword"])
        .groupBy("original")
        .agg(
            expr(
                f"avg((excess - own_excess) / (count - own_count + {_KEYWORD_PRIOR})) AS keyword_record"
            )
        )
    )
    return (
        discussions.drop("keywords")
        .join(encodings, "original", "left")
        .fillna({"keyword_record": 0.0})
    )


def forecast_controversy(
    posts: DataFrame, early_reactions: int = EARLY_REACTIONS
) -> DataFrame:
    """Return early, current and predicted controversiality for discussions with at least `early_reactions` reactions.

    The model is trained on non-holdout discussions that have reached at least twice that many reactions.
    """
    reactions_df = materialize(reactions(filter_timestamped(posts), keep_keywords=True))
    early_features = (
        top_per_group(
            reactions_df,
            ["original"],
            ["created_at", *REACTION_IDENTITY],
            early_reactions,
        )
        .groupBy("original")
        .agg(
            *reaction_sentiment_counts(suffix="_early"),
            *(expr(sql).alias(name) for name, sql in _FIRST_REACTIONS_FEATURES.items()),
            flatten(collect_list("keywords")).alias("keywords"),
        )
        .filter(f"reactions_early = {early_reactions}")
    )
    discussions, metrics = materialize_with_metrics(
        early_features.join(
            reactions_df.groupBy("original").agg(*reaction_sentiment_counts()),
            "original",
        )
        .withColumns(
            {
                "early_controversiality": controversiality("_early"),
                "controversiality": controversiality(),
            }
        )
        .withColumn(
            "label",
            expr(f"if(reactions >= {2 * early_reactions}, controversiality, NULL)"),
        )
        .withColumn("held_out", held_out("original")),
        mean_label=expr(f"avg(if({_TRAINING_FILTER}, label, NULL))"),
    )
    features_df = materialize(
        _with_keyword_target_encoding(discussions, metrics["mean_label"] or 0.0)
    )
    return _fit_predict_ridge(
        features_df,
        ["early_controversiality", "keyword_record", *_FIRST_REACTIONS_FEATURES],
    ).selectExpr(
        "original",
        "reactions",
        "early_controversiality",
        "controversiality",
        "held_out",
        "least(greatest(coalesce(prediction, early_controversiality), 0), 1) AS predicted_controversiality",
    )
