"""Column expressions for the posts table: original post, interaction type and sentiment."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr

from hubbub.schemas import BARE_RETWEET_TEXT, LANGUAGES

# Scores between these bounds (inclusive) are neutral.
NEUTRAL_LOW = 0.4
NEUTRAL_HIGH = 0.6

SENTIMENTS = ("positive", "negative", "neutral")


def original() -> Column:
    """Return the id of the post a row is attributed to. A reply with a quote is attributed only to the quoted post."""
    return expr("coalesce(retweet_of, reply_to)")


def is_bare_retweet() -> Column:
    """Return whether the row is a retweet with no added text. Never null."""
    return expr(f"retweet_of IS NOT NULL AND text <=> '{BARE_RETWEET_TEXT}'")


def is_reaction() -> Column:
    """Return whether the row is a reply or quote. Never null. A quoting reply of just ``RT`` is also a bare retweet."""
    return expr(
        f"reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text IS NOT NULL AND text <> '{BARE_RETWEET_TEXT}')"
    )


def is_interaction() -> Column:
    """Return whether the row is a reaction or a bare retweet. Never null."""
    return expr("reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text IS NOT NULL)")


def is_supported_language(lang_col: str) -> Column:
    """Return whether `lang_col` contains a supported language, or null if the value is null."""
    return expr(f"{lang_col} IN {LANGUAGES}")


def _sentiment_conditions(low: float, high: float) -> dict[str, str]:
    return {
        "positive": f"positive_score > {high}D",
        "negative": f"positive_score < {low}D",
        "neutral": f"positive_score >= {low}D AND positive_score <= {high}D",
    }


def side() -> Column:
    """Classify ``positive_score`` as ``positive``, ``negative`` or ``neutral``, or as ``unscored`` if it is null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{label}'"
        for label, condition in _sentiment_conditions(NEUTRAL_LOW, NEUTRAL_HIGH).items()
    )
    return expr(f"CASE {cases} ELSE 'unscored' END")


def sentiment_counts(
    low: float = NEUTRAL_LOW, high: float = NEUTRAL_HIGH, suffix: str = ""
) -> list[Column]:
    """Return the ``positive``, ``negative`` and ``neutral`` count aggregates. Unscored rows are excluded."""
    return [
        expr(f"count_if({condition}) AS {label}{suffix}")
        for label, condition in _sentiment_conditions(low, high).items()
    ]


def reaction_sentiment_counts(
    low: float = NEUTRAL_LOW, high: float = NEUTRAL_HIGH, suffix: str = ""
) -> list[Column]:
    """Return the total ``reactions`` count, including unscored rows, followed by the counts per sentiment."""
    return [
        expr(f"count(*) AS reactions{suffix}"),
        *sentiment_counts(low, high, suffix),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def partial_score_aggregates() -> list[Column]:
    """Return the partial aggregates that `merged_mean_score` uses to compute the mean score across groups."""
    return [
        expr("sum(positive_score) AS score_sum"),
        expr("count(positive_score) AS scored"),
    ]


def merged_mean_score() -> Column:
    return expr("try_divide(sum(score_sum), sum(scored)) AS mean_score")


def controversiality(suffix: str = "") -> Column:
    """Return the controversy score: 1 for an even positive/negative split with no neutrals, 0 if either is absent.

    Expects the columns from `reaction_sentiment_counts`, each with `suffix` appended to its name.
    """
    return expr(
        f"1 - (abs(positive{suffix} - negative{suffix}) + neutral{suffix}) / reactions{suffix}"
    )


def distinct_keywords() -> Column:
    """Return a row's distinct non-null keywords, or null if the array is null."""
    return expr("array_except(keywords, array(CAST(NULL AS STRING)))")


def keywords_digest() -> Column:
    """Return a 128-bit hash of the keyword array that is sensitive to order, duplicates and nulls."""
    return expr("unhex(md5(to_json(keywords)))")


def keywords_text() -> Column:
    """Join the non-null keywords with spaces in stored order, or return null if the array is null."""
    return array_join("keywords", " ")
