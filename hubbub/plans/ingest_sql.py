"""DuckDB SQL equivalents of the `plans.ingest` queries, run against views named after the input tables."""

from hubbub.plans.discussions_sql import (
    IS_BARE_RETWEET,
    KEYWORDS_TEXT,
    RANKING_ORDER,
    day_sql,
    metrics_sql,
)
from hubbub.plans.feed_sql import (
    ACCEPTED,
    DECODED,
    KEPT_BY_LEGACY_RULES,
    SCORED,
    entity_urls_sql,
    factchecked_sql,
    full_text_sql,
    created_at_sql,
)
from hubbub.plans.geo_sql import LOCATE_BY_GAZETTEER, RESOLVE_COUNTRIES
from hubbub.plans.language_sql import KEYWORD_LISTS
from hubbub.plans.storage_sql import EXPORT_STATUS


def _new_posts_sql(
    urls: str,
    negative_score: str,
    predicate: str,
    countries_query: str = RESOLVE_COUNTRIES,
) -> str:
    return f"""
    SELECT id, text, lang, created_at, user_verified, user_followers, reply_to, retweet_of,
           {factchecked_sql(urls)} AS factchecked, positive_score, {negative_score} AS negative_score, country,
           coalesce(keywords, []) AS keywords
    FROM ({SCORED}) LEFT JOIN ({countries_query}) USING (location) LEFT JOIN ({KEYWORD_LISTS}) USING (message_id)
    WHERE {predicate}"""


_NEW_POSTS = _new_posts_sql("urls", "1 - positive_score", "true")

STREAM_INGEST_POSTS = (
    f"SELECT * REPLACE ({KEYWORDS_TEXT} AS keywords) FROM ({_NEW_POSTS})"
)

STREAM_FEED_TO_DATABASE = f"""
SELECT * REPLACE ({KEYWORDS_TEXT} AS keywords), {EXPORT_STATUS} AS status
FROM ({_new_posts_sql("urls", "1 - positive_score", "true", LOCATE_BY_GAZETTEER)})
"""

INGEST_POSTS_AS_WRITTEN = f"""
SELECT * REPLACE ({KEYWORDS_TEXT} AS keywords) FROM ({_new_posts_sql("top_urls", "NULL::DOUBLE", KEPT_BY_LEGACY_RULES)})
"""

BACKFILL_POSTS_FROM_FILES = rf"""
WITH archived AS (SELECT * REPLACE (regexp_replace(payload, '[\r\n]', ' ', 'g') AS payload) FROM feed_messages)
SELECT {day_sql("created_at")} AS day, count(*) AS posts, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER {IS_BARE_RETWEET} AS bare_retweets, count(*) FILTER (factchecked) AS factchecked,
       count(country) AS located, sum(len(keywords))::BIGINT AS keyword_uses, avg(positive_score) AS mean_score
FROM ({_NEW_POSTS.replace("FROM feed_messages", "FROM archived")})
GROUP BY 1
"""

RESUME_INGEST_AFTER_STOP = f"""
SELECT coalesce(retweet_of, reply_to) AS original, count(*) FILTER (was_stored) AS rows_before,
       count(*) AS rows_after, max(created_at) AS last_seen
FROM (
    SELECT reply_to, retweet_of, created_at, true AS was_stored FROM stored_posts
    UNION ALL SELECT reply_to, retweet_of, created_at, false FROM ({ACCEPTED})
)
WHERE original IS NOT NULL
GROUP BY 1
"""

FEED_TO_RANKED_DISCUSSIONS = f"""
WITH all_posts AS MATERIALIZED (SELECT * FROM stored_posts UNION ALL SELECT * FROM ({_NEW_POSTS}))
SELECT *, row_number() OVER (ORDER BY {RANKING_ORDER}) AS ranking FROM ({metrics_sql("all_posts")})
"""

UPSERT_ORIGINAL_POSTS = f"""
SELECT seen.id AS post_id, {full_text_sql("seen")} AS text, seen.lang, {created_at_sql("seen")} AS created_at,
       ({entity_urls_sql("seen")})[1].expanded_url AS link, min(received_at) OVER same_post AS first_seen,
       received_at AS last_seen, count(*) OVER same_post AS sightings
FROM (
    SELECT message_id, received_at, unnest([0, 1]) AS slot, unnest([post.quoted_status, post.retweeted_status]) AS seen
    FROM ({DECODED})
)
WHERE seen.id IS NOT NULL
WINDOW same_post AS (PARTITION BY seen.id)
QUALIFY row_number() OVER (same_post ORDER BY received_at DESC, message_id DESC, slot DESC) = 1
"""
