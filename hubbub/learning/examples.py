"""Training examples and the holdout split used for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hubbub.schemas import BARE_RETWEET_TEXT

HOLDOUT_MODULUS = 5


def held_out(id_col: str) -> Column:
    """Return whether a row is in the holdout set. The split depends only on the id, so it is deterministic."""
    return expr(f"{id_col} % {HOLDOUT_MODULUS} = 0")


def get_posts_with_text(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by id, excluding bare retweets and rows with a null id or text.

    Takes the minimum ``text`` (with its ``lang``), ``stored_score`` and ``country`` per id, and adds ``held_out``.
    """
    return (
        posts.filter(f"id IS NOT NULL AND text <> '{BARE_RETWEET_TEXT}'")
        .groupBy("id")
        .agg(
            expr("min(struct(text, lang IS NULL AS unstated, lang)) AS wording"),
            expr("min(positive_score) AS stored_score"),
            expr("min(country) AS country"),
        )
        .select(
            "id",
            "wording.text",
            "wording.lang",
            "stored_score",
            "country",
            held_out("id").alias("held_out"),
        )
    )
