"""Queries that parse, classify and report on the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.operators import feed_reports, messages
from hubbub.operators.enrichment import fact_checkers, lexicon_scorer
from hubbub.sources.folders import materialize, make_unique_path
from hubbub.sources.loads import quarantine_table
from hubbub.sources.tables import read_feed


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into a typed row, flagging malformed payloads instead of failing the job."""
    return messages.extract_outer_fields(read_feed(spark, data_dir))


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten posts in supported languages into rows with full text, event time and author fields."""
    return messages.flatten(read_feed(spark, data_dir))


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's kind and reject reason, if any, and append rejected messages to a quarantine table."""
    classified = materialize(
        messages.select_outcomes(messages.classify(read_feed(spark, data_dir)), "kind")
    )
    quarantine_table(spark, make_unique_path(spark, "quarantine")).append(
        messages.filter_rejected(classified), "feed"
    )
    return classified.select("message_id", "kind", "reject_reason")


def normalize_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize replies, quotes and retweets to a common schema that includes the referenced post's ID."""
    return messages.extract_interactions(read_feed(spark, data_dir)).select(
        "message_id", *messages.INTERACTION_COLUMNS
    )


def flag_factchecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interaction's first link and fact-check flag."""
    flagged = fact_checkers(spark, data_dir).flag(
        messages.extract_interactions(read_feed(spark, data_dir))
    )
    return flagged.select("message_id", "kind", "link", "factchecked")


def extract_shared_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link shared by each quoted or retweeted post."""
    return messages.extract_links(read_feed(spark, data_dir))


def ingest_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the interactions dropped and fact-checks missed by the legacy rules, by language and kind."""
    interactions = messages.extract_interactions(read_feed(spark, data_dir))
    return feed_reports.legacy_losses(interactions, fact_checkers(spark, data_dir))


def factcheck_site_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fact-checking site's citations, and those missed because they are not the first link."""
    return fact_checkers(spark, data_dir).usage(
        messages.extract_interactions(read_feed(spark, data_dir))
    )


def link_host_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the responses to posts that share a link, grouped by link host."""
    feed = read_feed(spark, data_dir)
    return feed_reports.host_reactions(
        feed, fact_checkers(spark, data_dir), lexicon_scorer(spark, data_dir)
    )
