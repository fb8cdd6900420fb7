"""DuckDB SQL equivalents of the `plans.storage` queries, run against views named after the input tables."""

from hubbub.plans.discussions_sql import (
    IS_BARE_RETWEET,
    KEYWORDS_TEXT,
    day_sql,
    metrics_sql,
)
from hubbub.plans.feed_sql import LANGUAGES, words_sql

VALIDATE_STORED_POSTS = f"""
WITH totals AS (
    SELECT count(*) AS checked, count(*) - count(id) AS null_id, count(*) - count(created_at) AS null_time,
           count(*) - count(text) AS null_text, count(*) - count(coalesce(retweet_of, reply_to)) AS no_original,
           count(*) FILTER (id IN (reply_to, retweet_of)) AS self_reference,
           count(reply_to) FILTER (text = 'RT') AS marker_on_reply,
           count(*) FILTER (text <> 'RT' AND positive_score IS NULL) AS unscored_text,
           count(*) FILTER (user_followers < 0) AS negative_followers,
           count(*) - count(*) FILTER (lang IN {LANGUAGES}) AS unsupported_language,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_posts)) AS repeated_row
    FROM stored_posts
)
SELECT check_name, failing, checked
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE failing)
"""

COMPACT_POSTS_TABLE = f"""
SELECT coalesce({day_sql("created_at")}::VARCHAR, 'unknown') AS day, sum(copies)::BIGINT AS rows_before,
       sum(if({IS_BARE_RETWEET}, copies, 1))::BIGINT AS rows_after, sum(if({IS_BARE_RETWEET}, copies, 0))::BIGINT AS bare_retweets
FROM (SELECT *, count(*) AS copies FROM stored_posts GROUP BY ALL)
GROUP BY 1
"""

RESCORE_STORED_POSTS = f"""
WITH marked AS (
    SELECT *,
           (positive_score IS NULL AND text <> 'RT' AND coalesce(retweet_of, reply_to) IS NOT NULL) IS TRUE AS rescored
    FROM stored_posts
), scores AS (
    SELECT text, (count(*) FILTER (polarity = 1) + 1) / (count(*) + 2) AS new_score
    FROM (SELECT text, unnest({words_sql("text")}) AS word FROM (SELECT DISTINCT text FROM marked WHERE rescored))
    JOIN (SELECT DISTINCT * FROM sentiment_words) USING (word)
    GROUP BY text
)
SELECT id, created_at, reply_to, retweet_of, score AS positive_score, 1 - score AS negative_score, rescored
FROM (
    SELECT *, if(rescored, coalesce(new_score, 0.5), positive_score) AS score FROM marked LEFT JOIN scores USING (text)
)
"""

REFRESH_METRICS_INCREMENTALLY = f"""
WITH dated AS (
    SELECT *, ({day_sql("created_at")} < max({day_sql("created_at")}) OVER ()) IS TRUE AS is_history FROM stored_posts
), history AS (FROM dated WHERE is_history)
SELECT *, CASE WHEN tweet_id NOT IN (SELECT tweet_id FROM ({metrics_sql("history")})) THEN 'inserted'
               WHEN tweet_id IN (SELECT coalesce(retweet_of, reply_to) FROM dated WHERE NOT is_history) THEN 'updated'
               ELSE 'untouched' END AS outcome
FROM ({metrics_sql("stored_posts")})
"""

PUBLISH_SQL_VIEWS = f"""
SELECT length(resonance::VARCHAR)::INTEGER AS size_band, count(*) AS discussions,
       sum(resonance)::BIGINT AS interactions, sum(all_re)::BIGINT AS reactions,
       count(*) - count(bare_rts) AS never_retweeted, avg(controversiality) AS mean_controversiality
FROM ({metrics_sql("stored_posts")})
GROUP BY 1
"""

EXPORT_STATUS = """
CASE WHEN length(text) > 500 THEN 'text_too_long' WHEN length(lang) > 10 THEN 'lang_too_long'
     WHEN length(country) > 10 THEN 'country_too_long' ELSE 'exported' END"""

EXPORT_POSTS_TO_DATABASE = f"""
SELECT * REPLACE ({KEYWORDS_TEXT} AS keywords), {EXPORT_STATUS} AS status FROM stored_posts
"""

EXPORT_METRICS_TO_DATABASE = metrics_sql("stored_posts")
