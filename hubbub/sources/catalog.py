"""Register the posts table and the metrics view in the Spark catalog for SQL access."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.functions.posts import NEUTRAL_HIGH, NEUTRAL_LOW
from hubbub.schemas import BARE_RETWEET_TEXT, POST_COLUMNS, POSTS_DDL, POSTS_SCHEMA

# A persistent view must be defined in SQL, so this query mirrors `operators.metrics`.
_METRICS_VIEW = f"""
WITH entries AS (
    SELECT coalesce(retweet_of, reply_to) AS original, id, created_at, user_verified, user_followers, country,
           unhex(md5(to_json(keywords))) AS keywords_digest, as_reaction,
           if(as_reaction, factchecked, NULL) AS flag, if(as_reaction, positive_score, NULL) AS score,
           count_if(NOT as_reaction AND retweet_of IS NOT NULL AND text = '{BARE_RETWEET_TEXT}') AS bare_copies
    FROM {{posts}}
    LATERAL VIEW explode(if(reply_to IS NOT NULL OR text <> '{BARE_RETWEET_TEXT}', array(false, true), array(false)))
        AS as_reaction
    WHERE reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text IS NOT NULL)
    GROUP BY ALL
), tallies AS (
    SELECT original AS tweet_id, min(created_at) AS earliest, count_if(NOT as_reaction) AS resonance,
           sum(if(NOT as_reaction AND user_followers > 0, log10(user_followers), 0)) AS resonance_adjusted,
           double(count_if(score > {NEUTRAL_HIGH}D)) AS pos_re,
           double(count_if(score >= {NEUTRAL_LOW}D AND score <= {NEUTRAL_HIGH}D)) AS neu_re,
           double(count_if(score < {NEUTRAL_LOW}D)) AS neg_re,
           sum(bare_copies) FILTER (WHERE bare_copies > 0) AS bare_rts, double(count_if(as_reaction)) AS all_re,
           sort_array(collect_set(country)) AS country_set
    FROM entries
    GROUP BY original
), divided AS (
    SELECT *, 1 - (abs(pos_re - neg_re) + neu_re) / all_re AS controversiality FROM tallies WHERE all_re > 0
)
SELECT tweet_id, earliest, earliest AS latest, resonance, resonance_adjusted, pos_re, neu_re, neg_re, bare_rts, all_re,
       pos_re / all_re AS positivity, neg_re / all_re AS negativity,
       (neg_re + bare_rts) / (all_re + bare_rts) AS neutrality_abs,
       controversiality, controversiality * log10(resonance) AS controversiality_adjusted,
       if(size(country_set) > 0, array_join(country_set, ', '), NULL) AS countries,
       bigint(size(country_set)) AS countries_count
FROM divided
ORDER BY controversiality_adjusted DESC, tweet_id
"""


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_posts_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the 13-column external posts table at `location` if it does not exist.

    The location may be an output folder of the ingest job. A session that has already read the table must run
    ``REFRESH TABLE`` to see new loads.
    """
    if not spark.catalog.tableExists(_quote_identifier(table)):
        spark.catalog.createTable(
            _quote_identifier(table),
            location,
            "parquet",
            POSTS_SCHEMA,
            recursiveFileLookup="true",
        )


def register_day_partitions(spark: SparkSession, table: str, location: str) -> None:
    """Register the ingest job's existing ``load`` and ``day`` partitions in `table` to enable partition pruning."""
    definition = f"({POSTS_DDL}, load STRING, day STRING) USING parquet PARTITIONED BY (load, day)"
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} {definition} LOCATION '{escaped_location}'"
    )
    spark.catalog.recoverPartitions(_quote_identifier(table))


def create_metrics_view(spark: SparkSession, view: str, table: str) -> None:
    """Create or replace the 17-column metrics view, which is recomputed from `table` on every read."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(view)} AS {_METRICS_VIEW.format(posts=_quote_identifier(table))}"
    )


def insert_posts(posts_df: DataFrame, table: str) -> None:
    """Append posts to a table that is populated through the catalog rather than by the ingest job."""
    posts_df.select(*POST_COLUMNS).write.insertInto(_quote_identifier(table))
