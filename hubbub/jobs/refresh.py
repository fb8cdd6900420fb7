"""Incrementally refresh a stored metrics table without rescanning the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hubbub.functions.times import day_label
from hubbub.operators.metrics import (
    TALLIES_SCHEMA,
    merge_tallies,
    metrics_from_tallies,
    tallies,
)
from hubbub.operators.reactions import attribute_to_original
from hubbub.operators.skew import lookup_join
from hubbub.schemas import BARE_RETWEET_TEXT, METRICS_SCHEMA
from hubbub.sources.folders import materialize
from hubbub.sources.loads import UpsertTable, id_range_partition, posts_table


class MetricsStore:
    """Manage the ``posts``, ``daily_tallies`` and ``metrics`` tables in one directory.

    Duplicate rows share a timestamp, so a discussion's daily aggregates are additive across days. Each load
    therefore reads posts only from the affected day partitions, even when it updates a discussion that is years old.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.posts = posts_table(spark, f"{folder}/posts")
        self.metrics = UpsertTable(
            spark, f"{folder}/metrics", METRICS_SCHEMA, key=["tweet_id"]
        )
        schema = f"day STRING, {TALLIES_SCHEMA}"
        key = ["original", "day"]
        self._daily = UpsertTable(
            spark,
            f"{folder}/daily_tallies",
            schema,
            key,
            part=id_range_partition("original"),
        )

    def merge(self, new_posts: DataFrame, load_id: str) -> None:
        """Append `new_posts` and upsert metrics for the affected discussions. Skip the load if already processed."""
        if self.metrics.has(load_id):
            return
        self.posts.append(new_posts, load_id)
        stored_posts = attribute_to_original(self.posts.read(with_folders=True))
        # The aggregates only check whether text is null or the retweet marker, so blank the rest to shrink the shuffle.
        blanked_text = expr(f"if(text <> '{BARE_RETWEET_TEXT}', '', text)")
        affected_posts = stored_posts.filter(
            col("day").isin(self.posts.days_of(load_id))
        ).withColumn("text", blanked_text)
        affected_ids = None
        if not self.metrics.is_new():
            affected_ids = materialize(
                attribute_to_original(self.posts.read_load(load_id))
                .select("original")
                .distinct()
            )
            affected_posts = lookup_join(
                affected_posts, affected_ids, ["original"], "left_semi", rereadable=True
            )
        self._daily.upsert(
            tallies(affected_posts, [day_label("created_at").alias("day")]), load_id
        )
        daily_aggregates = (
            self._daily.read()
            if affected_ids is None
            else self._daily.rows_of(affected_ids)
        )
        self.metrics.upsert(
            metrics_from_tallies(merge_tallies(daily_aggregates)), load_id
        )


def with_merge_outcome(
    metrics_after: DataFrame, metrics_before: DataFrame, new_posts: DataFrame
) -> DataFrame:
    """Add an ``outcome`` column marking each metrics row as ``inserted``, ``updated`` or ``untouched`` by the load."""
    existing_ids = metrics_before.selectExpr("tweet_id", "true AS known")
    affected_ids = (
        attribute_to_original(new_posts)
        .selectExpr("original AS tweet_id", "true AS touched")
        .distinct()
    )
    outcome = "CASE WHEN known IS NULL THEN 'inserted' WHEN touched THEN 'updated' ELSE 'untouched' END AS outcome"
    return (
        metrics_after.join(existing_ids, "tweet_id", "left")
        .join(affected_ids, "tweet_id", "left")
        .selectExpr(*metrics_after.columns, outcome)
    )
