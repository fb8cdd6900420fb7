"""Streaming jobs over stored posts. Each writes its tables and checkpoint under `folder`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)

from hubbub.functions.posts import SENTIMENTS, reaction_sentiment_counts, sum_columns
from hubbub.functions.text import coalesce_unknown
from hubbub.functions.times import utc_hour
from hubbub.jobs.export import Export
from hubbub.operators.metrics import discussion_metrics
from hubbub.operators.reactions import explode_keywords, reactions, filter_timestamped
from hubbub.operators.skew import lookup_join
from hubbub.operators.timelines import (
    ALERT_MIN_CONTROVERSIALITY,
    ALERT_MIN_REACTIONS,
    BURST_GAP,
    aggregate_partial_bursts,
    first_alerts,
    merge_bursts,
    count_sentiment_by_timestamp,
)
from hubbub.sources.database import PostsDatabase
from hubbub.sources.folders import materialize
from hubbub.sources.loads import UpsertTable, id_range_partition
from hubbub.streaming.runner import (
    RunningJob,
    start_upsert_job,
    start_batch_writer,
    start_stateful_batch_writer,
)

_BURSTS_SCHEMA = "original BIGINT, burst_start TIMESTAMP, burst_end TIMESTAMP, posts BIGINT, bare_retweets BIGINT"
_ALERTS_SCHEMA = (
    "original BIGINT, alert_at TIMESTAMP, reactions BIGINT, controversiality DOUBLE"
)
_SENTIMENT_COUNT_COLUMNS = ("reactions", *SENTIMENTS)
_TOTALS_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in ("original", *_SENTIMENT_COUNT_COLUMNS)
)
_ORIGINAL_ID_PARTITION = id_range_partition("original")


def export_posts(
    posts: DataFrame, database: PostsDatabase, folder: str, interval: str | None = None
) -> RunningJob:
    """Insert each post into a relational database exactly once, quarantining oversize rows."""
    export = Export(database, f"{folder}/oversize")
    return RunningJob(
        start_batch_writer(posts, export.store, folder, interval), export.read
    )


def keep_metrics(
    posts: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain the metrics view as a table. Each batch updates the running aggregates and upserts only changed rows."""
    return start_upsert_job(discussion_metrics(posts), ["tweet_id"], folder, interval)


def keep_hourly_sentiment(
    posts: DataFrame, folder: str, interval: str | None = None
) -> RunningJob:
    """Maintain sentiment aggregates of the deduplicated reactions by hour and country."""
    hourly_sentiment = (
        reactions(filter_timestamped(posts))
        .groupBy(
            utc_hour("created_at").alias("hour_start"),
            coalesce_unknown("country").alias("country"),
        )
        .agg(*reaction_sentiment_counts(), avg("positive_score").alias("mean_score"))
    )
    return start_upsert_job(
        hourly_sentiment, ["hour_start", "country"], folder, interval
    )


def keep_keyword_windows(
    posts: DataFrame,
    folder: str,
    interval: str | None = None,
    length: str = "6 hours",
    slide: str = "2 hours",
    min_posts: int = 5,
) -> RunningJob:
    """Maintain the keywords that appear in at least `min_posts` rows per sliding window. Counts never decrease."""
    frequent_keywords = (
        explode_keywords(filter_timestamped(posts))
        .groupBy(
            window("created_at", length, slide)["start"].alias("window_start"),
            "keyword",
        )
        .agg(count("*").alias("posts"), avg("positive_score").alias("mean_score"))
        .filter(col("posts") >= min_posts)
    )
    return start_upsert_job(
        frequent_keywords, ["window_start", "keyword"], folder, interval
    )


def keep_bursts(
    posts: DataFrame,
    folder: str,
    interval: str | None = None,
    gap_seconds: int = BURST_GAP,
) -> RunningJob:
    """Incrementally sessionize each discussion into bursts of activity.

    Spark's session windows need a watermark, which would drop late rows. The output table serves as the state
    instead: each batch is merged with the existing bursts for its original posts, and the result is upserted.
    """
    bursts = UpsertTable(
        posts.sparkSession,
        f"{folder}/table",
        _BURSTS_SCHEMA,
        ["original"],
        part=_ORIGINAL_ID_PARTITION,
    )

    def write_batch(batch: DataFrame, load: str) -> None:
        partial_bursts = aggregate_partial_bursts(batch, gap_seconds)
        if not bursts.is_new():
            partial_bursts = materialize(partial_bursts)
            partial_bursts = partial_bursts.unionByName(
                bursts.rows_of(partial_bursts.select("original"))
            )
        bursts.upsert(merge_bursts(partial_bursts, gap_seconds), load)

    projected = posts.select("text", "created_at", "reply_to", "retweet_of")
    return RunningJob(
        start_batch_writer(projected, write_batch, folder, interval), bursts.read
    )


def keep_alerts(
    posts: DataFrame,
    folder: str,
    interval: str | None = None,
    min_reactions: int = ALERT_MIN_REACTIONS,
    min_controversiality: float = ALERT_MIN_CONTROVERSIALITY,
) -> RunningJob:
    """Maintain one alert per discussion, at the time it first met both the reaction and controversiality thresholds.

    A late reaction can move or retract an alert, so per-timestamp sentiment counts are stored alongside the totals.
    Each batch recomputes a discussion only from its earliest new reaction, and skips it if the existing alert
    predates that reaction or the discussion is still below `min_reactions`.
    """
    spark = posts.sparkSession
    timeline = UpsertTable(
        spark,
        f"{folder}/moments",
        f"{_TOTALS_SCHEMA}, created_at TIMESTAMP",
        [],
        part=_ORIGINAL_ID_PARTITION,
    )
    totals = UpsertTable(
        spark,
        f"{folder}/totals",
        _TOTALS_SCHEMA,
        ["original"],
        part=_ORIGINAL_ID_PARTITION,
    )
    alerts = UpsertTable(
        spark,
        f"{folder}/table",
        _ALERTS_SCHEMA,
        ["original"],
        part=_ORIGINAL_ID_PARTITION,
    )

    def read_recent_history(to_recompute: DataFrame) -> DataFrame:
        """Read each discussion's counts from ``oldest_news`` on, with earlier counts rolled up at that timestamp."""
        min_times = (
            to_recompute.groupBy(expr(_ORIGINAL_ID_PARTITION))
            .agg(unix_micros(F.min("oldest_news")))
            .collect()
        )
        cutoff = timestamp_micros(
            lit(min((micros for _, micros in min_times), default=0))
        )
        counts = timeline.read_parts([partition for partition, _ in min_times]).filter(
            col("created_at") >= cutoff
        )
        joined = lookup_join(
            counts,
            to_recompute.select("original", "oldest_news"),
            ["original"],
            rereadable=True,
        )
        recent = materialize(joined.filter("created_at >= oldest_news"))
        negated = recent.selectExpr(
            "original",
            "oldest_news",
            *(f"-{name} AS {name}" for name in _SENTIMENT_COUNT_COLUMNS),
        )
        baseline = to_recompute.unionByName(negated).groupBy(
            "original", col("oldest_news").alias("created_at")
        )
        return recent.drop("oldest_news").unionByName(
            baseline.agg(*sum_columns(*_SENTIMENT_COUNT_COLUMNS))
        )

    def write_batch(new_reactions: DataFrame, load: str) -> None:
        if alerts.has(load):
            return
        history = batch_counts = materialize(
            count_sentiment_by_timestamp(new_reactions)
        )
        timeline.upsert(batch_counts, load)
        batch_keys = batch_counts.select("original")
        combined_counts = batch_counts.drop("created_at").unionByName(
            totals.rows_of(batch_keys)
        )
        totals.upsert(
            combined_counts.groupBy("original").agg(
                *sum_columns(*_SENTIMENT_COUNT_COLUMNS)
            ),
            load,
        )
        retracted = None
        if not alerts.is_new():
            min_times = batch_counts.groupBy("original").agg(
                F.min("created_at").alias("oldest_news")
            )
            eligible = (
                totals.rows_of(batch_keys)
                .filter(col("reactions") >= min_reactions)
                .join(min_times, "original")
            )
            with_alerts = eligible.join(
                alerts.rows_of(batch_keys).select("original", "alert_at"),
                "original",
                "left",
            )
            to_recompute = materialize(
                with_alerts.filter("alert_at IS NULL OR oldest_news <= alert_at")
            )
            history = read_recent_history(to_recompute.drop("alert_at"))
            retracted = to_recompute.filter("alert_at IS NOT NULL")
        alerts.upsert(
            first_alerts(history, min_reactions, min_controversiality), load, retracted
        )

    deduplicated = reactions(filter_timestamped(posts)).select(
        "original", "created_at", "positive_score"
    )
    return RunningJob(
        start_stateful_batch_writer(
            deduplicated, write_batch, alerts.has, folder, interval, mode="append"
        ),
        alerts.read,
    )
