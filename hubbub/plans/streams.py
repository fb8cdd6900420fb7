"""Streaming queries that replay a stored table in several micro-batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.operators.geolocation import Atlas
from hubbub.sources.folders import make_unique_path
from hubbub.sources.streams import table_stream
from hubbub.streaming import feed, posts, replies

REPLAY_BATCHES = 3


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "feed_messages", REPLAY_BATCHES)


def _read_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "stored_posts", REPLAY_BATCHES)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts, regardless of how often or how late the broker redelivers them."""
    deduplicated_df = feed.drop_redeliveries(
        _read_feed_stream(spark, data_dir), make_unique_path(spark, "first-deliveries")
    ).finish()
    return deduplicated_df.select("id", "message_id", "received_at", "user_followers")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly message counts and lateness by message kind or reject reason."""
    return feed.watch_health(
        _read_feed_stream(spark, data_dir), make_unique_path(spark, "feed-health")
    ).finish()


def stream_location_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the persistent cache that maps profile locations to countries."""
    atlas = Atlas.from_folder(spark, data_dir)
    return feed.cache_locations(
        _read_feed_stream(spark, data_dir),
        atlas,
        make_unique_path(spark, "location-cache"),
    ).finish()


def stream_reply_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join replies to their parent posts in the feed and compute each reply's delay."""
    return replies.match_replies(
        _read_feed_stream(spark, data_dir), make_unique_path(spark, "reply-delays")
    ).finish()


def stream_discussion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the metrics view as a table and update it as posts arrive."""
    return posts.keep_metrics(
        _read_posts_stream(spark, data_dir), make_unique_path(spark, "live-metrics")
    ).finish()


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of deduplicated reactions by hour and country."""
    return posts.keep_hourly_sentiment(
        _read_posts_stream(spark, data_dir), make_unique_path(spark, "hourly-sentiment")
    ).finish()


def stream_keyword_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent keywords in sliding six-hour windows."""
    return posts.keep_keyword_windows(
        _read_posts_stream(spark, data_dir), make_unique_path(spark, "keyword-windows")
    ).finish()


def stream_discussion_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each discussion into bursts of activity to show when an old post becomes active again."""
    return posts.keep_bursts(
        _read_posts_stream(spark, data_dir), make_unique_path(spark, "bursts")
    ).finish()


def stream_controversy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each discussion first met both the reaction count and controversiality thresholds."""
    return posts.keep_alerts(
        _read_posts_stream(spark, data_dir), make_unique_path(spark, "alerts")
    ).finish()
