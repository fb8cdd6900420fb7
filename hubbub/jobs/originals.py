"""Build the original posts table from the copies embedded in quotes and retweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hubbub.operators.messages import extract_nested_posts
from hubbub.sources.folders import materialize
from hubbub.sources.loads import UpsertTable, id_range_partition

# The last three columns identify the observation that supplied the content, so loads can be merged in any order.
_SCHEMA = """
    post_id BIGINT, text STRING, lang STRING, created_at TIMESTAMP, link STRING, first_seen TIMESTAMP,
    sightings BIGINT, last_seen TIMESTAMP, message_id BIGINT, slot INT"""
_CONTENT_COLUMNS = ("text", "lang", "created_at", "link")


def _merge_observations(observations: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", "message_id", "slot", *_CONTENT_COLUMNS))
    return (
        observations.groupBy("post_id")
        .agg(
            latest.alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .select("post_id", "first_seen", "sightings", "newest.*")
    )


class OriginalPostsTable:
    """Table with one row per quoted or retweeted post, holding its most recently observed content."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, _SCHEMA, key=["post_id"], part=id_range_partition("post_id")
        )

    def merge(self, feed: DataFrame, load_id: str) -> None:
        """Upsert the nested posts in `feed` into the table. Skip the load if it has already been processed."""
        if self._table.has(load_id):
            return
        observations = extract_nested_posts(feed).withColumnRenamed(
            "received_at", "last_seen"
        )
        merged = _merge_observations(
            observations.withColumns(
                {"first_seen": col("last_seen"), "sightings": lit(1)}
            )
        )
        if not self._table.is_new():
            updates = materialize(merged)
            merged = _merge_observations(
                updates.unionByName(self._table.rows_of(updates.select("post_id")))
            )
        self._table.upsert(merged, load_id)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "post_id", *_CONTENT_COLUMNS, "first_seen", "last_seen", "sightings"
        )
