"""End-to-end pipeline from raw feed messages to the published ranking of all discussions."""

from pyspark.sql import DataFrame

from hubbub.jobs.ingest import Ingest
from hubbub.operators.enrichment import Enricher
from hubbub.operators.metrics import discussion_metrics
from hubbub.operators.rankings import rank_discussions
from hubbub.schemas import METRICS_SCHEMA
from hubbub.sources.loads import AppendTable

HISTORY_LOAD = "history"


def ingest_and_rank(
    feed: DataFrame,
    enricher: Enricher,
    output_dir: str,
    load_id: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Ingest `feed` into the posts table in `output_dir`, then write and return the ranking as of `load_id`.

    `history` contains posts that predate the table and is imported only once. Rerunning a load is a no-op
    that returns the ranking from its original run.
    """
    spark = feed.sparkSession
    ingest = Ingest.into(spark, output_dir, enricher)
    if history is not None:
        ingest.posts.append(history, HISTORY_LOAD)
    ingest.store(feed, f"feed-{load_id}")

    rankings = AppendTable(
        spark, f"{output_dir}/rankings", f"{METRICS_SCHEMA}, ranking BIGINT"
    )
    if not rankings.has(load_id):
        rankings.append(
            rank_discussions(discussion_metrics(ingest.posts.read())), load_id
        )
    return rankings.read_load(load_id)
