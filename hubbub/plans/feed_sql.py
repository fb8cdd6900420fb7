"""DuckDB SQL equivalents of the `plans.feed` queries, run against views named after the input tables."""

LANGUAGES = "('de', 'en', 'es', 'fr', 'it', 'pt', 'el', 'ru')"

_URLS = '[{"expanded_url": "VARCHAR"}]'
_POST = f"""
    "id": "BIGINT", "text": "VARCHAR", "lang": "VARCHAR", "created_at": "VARCHAR", "truncated": "BOOLEAN",
    "quoted_status_id": "BIGINT", "urls": {_URLS}, "entities": {{"urls": {_URLS}}},
    "extended_tweet": {{"full_text": "VARCHAR", "entities": {{"urls": {_URLS}}}}}"""
_MESSAGE = f"""{{{_POST},
    "user": {{"verified": "BOOLEAN", "followers_count": "INTEGER", "location": "VARCHAR"}},
    "in_reply_to_status_id": "BIGINT", "is_quote_status": "BOOLEAN",
    "quoted_status": {{{_POST}}}, "retweeted_status": {{{_POST}}}}}"""

_POST_FIELD_TYPES = {
    "id": "BIGINT",
    "truncated": "BOOLEAN",
    "quoted_status_id": "BIGINT",
    "urls": "ARRAY",
    "entities": "OBJECT",
    "entities.urls": "ARRAY",
    "extended_tweet": "OBJECT",
    "extended_tweet.entities": "OBJECT",
    "extended_tweet.entities.urls": "ARRAY",
}
_FIELD_TYPES = {
    "user": "OBJECT",
    "user.verified": "BOOLEAN",
    "user.followers_count": "INTEGER",
    "in_reply_to_status_id": "BIGINT",
    "is_quote_status": "BOOLEAN",
    "quoted_status": "OBJECT",
    "retweeted_status": "OBJECT",
} | {
    prefix + field: field_type
    for prefix in ("", "quoted_status.", "retweeted_status.")
    for field, field_type in _POST_FIELD_TYPES.items()
}


def _type_check_sql(field: str, expected_type: str) -> str:
    actual_type = f"json_type(doc, '$.{field}')"
    if expected_type in ("BIGINT", "INTEGER"):
        type_matches = f"{actual_type} IN ('BIGINT', 'UBIGINT') AND try_cast(doc ->> '$.{field}' AS {expected_type}) IS NOT NULL"
    elif expected_type == "ARRAY":
        type_matches = f"{actual_type} = 'ARRAY' AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.{field}[*]'))"
    else:
        type_matches = f"{actual_type} = '{expected_type}'"
    return f"(coalesce({actual_type}, 'NULL') = 'NULL' OR {type_matches})"


def full_text_sql(post: str) -> str:
    return f"CASE WHEN {post}.truncated THEN {post}.extended_tweet.full_text ELSE {post}.text END"


def created_at_sql(post: str) -> str:
    timestamp_pattern = r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d? \d\d:\d\d:\d\d [+-]\d{4} \d{4}"
    parsed = f"try_strptime(substr({post}.created_at, 5), '%b %d %H:%M:%S %z %Y')"
    return f"CASE WHEN regexp_full_match({post}.created_at, '{timestamp_pattern}') THEN {parsed} END"


def entity_urls_sql(post: str) -> str:
    return f"if({post}.extended_tweet IS NULL, {post}.entities.urls, {post}.extended_tweet.entities.urls)"


def factchecked_sql(urls: str) -> str:
    cites_fact_checker = f"EXISTS (FROM factcheck_sites WHERE contains({urls}[1].expanded_url, fragment))"
    return f"(kind = 'reply_quote' OR (kind <> 'retweet' AND {cites_fact_checker}))"


DECODED = f"""
SELECT message_id, received_at,
       CASE WHEN json_type(doc) = 'OBJECT' AND {" AND ".join(_type_check_sql(*field) for field in _FIELD_TYPES.items())}
            THEN json_transform(doc, '{_MESSAGE}') END AS post
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM feed_messages)
"""

DECODE_MESSAGES = f"""
SELECT message_id, post IS NOT NULL AS valid, post.id, post.text, post.lang, post.created_at AS created_at_text,
       post.user.followers_count AS user_followers, post.user.location, post.in_reply_to_status_id,
       post.is_quote_status, post.quoted_status_id, post.retweeted_status.id AS retweeted_id
FROM ({DECODED})
"""

FLATTEN_POSTS = f"""
SELECT message_id, post.id, {full_text_sql("post")} AS text, post.lang, {created_at_sql("post")} AS created_at,
       post.user.verified AS user_verified, post.user.followers_count AS user_followers, post.user.location
FROM ({DECODED})
WHERE post.id IS NOT NULL AND (post.lang IS NULL OR post.lang IN {LANGUAGES})
"""


def _source_post_value_sql(expr_template: str) -> str:
    retweeted_expr, outer_expr = (
        expr_template.replace("POST", post)
        for post in ("post.retweeted_status", "post")
    )
    return f"if(kind = 'retweeted_quote', {retweeted_expr}, {outer_expr})"


CLASSIFIED = f"""
WITH kinds AS MATERIALIZED (
    SELECT *, CASE WHEN post IS NULL THEN NULL
                   WHEN post.in_reply_to_status_id IS NOT NULL AND post.is_quote_status THEN 'reply_quote'
                   WHEN post.in_reply_to_status_id IS NOT NULL THEN 'reply'
                   WHEN post.is_quote_status AND post.retweeted_status IS NOT NULL THEN 'retweeted_quote'
                   WHEN post.is_quote_status THEN 'quote'
                   WHEN post.retweeted_status IS NOT NULL THEN 'retweet'
                   ELSE 'standalone' END AS kind
    FROM ({DECODED})
), flat AS (
    SELECT *, {_source_post_value_sql("POST.id")} AS id, if(kind = 'retweet', 'RT', {_source_post_value_sql(full_text_sql("POST"))}) AS text,
           {_source_post_value_sql("POST.lang")} AS lang, {_source_post_value_sql(created_at_sql("POST"))} AS created_at,
           post.user.verified AS user_verified, post.user.followers_count AS user_followers, post.user.location,
           post.in_reply_to_status_id AS reply_to,
           CASE WHEN kind = 'retweet' THEN post.retweeted_status.id
                WHEN kind <> 'reply' THEN {_source_post_value_sql("POST.quoted_status_id")} END AS retweet_of,
           {_source_post_value_sql("POST.urls")} AS top_urls, {_source_post_value_sql(f"coalesce(POST.urls, {entity_urls_sql('POST')})")} AS urls
    FROM kinds
), worded AS (
    SELECT *, CASE kind WHEN 'reply' THEN text
                        WHEN 'retweet' THEN post.retweeted_status.text
                        WHEN 'reply_quote' THEN post.text || ': "' || post.quoted_status.text || '"'
                        ELSE coalesce(post.quoted_status.text, text) END AS keyword_text
    FROM flat
)
SELECT *, CASE WHEN post IS NULL THEN 'bad_json'
               WHEN post.lang NOT IN {LANGUAGES} THEN 'language'
               WHEN kind = 'standalone' THEN 'not_interaction'
               WHEN post.user IS NULL OR id IS NULL OR text IS NULL OR keyword_text IS NULL
                    OR (kind <> 'reply' AND retweet_of IS NULL) THEN 'missing_field'
               WHEN created_at IS NULL THEN 'bad_time' END AS reject_reason
FROM worded
"""

ACCEPTED = f"FROM ({CLASSIFIED}) WHERE reject_reason IS NULL"

CLASSIFY_MESSAGES = f"SELECT message_id, kind, reject_reason FROM ({CLASSIFIED})"

NORMALIZE_INTERACTIONS = f"""
SELECT message_id, kind, id, text, lang, created_at, user_verified, user_followers, location, reply_to, retweet_of,
       keyword_text
FROM ({ACCEPTED})
"""

FLAG_FACTCHECKS = f"""
SELECT message_id, kind, urls[1].expanded_url AS link, {factchecked_sql("urls")} AS factchecked FROM ({ACCEPTED})
"""

EXTRACT_SHARED_LINKS = f"""
SELECT message_id, post.quoted_status.id AS quoted_id,
       ({entity_urls_sql("post.quoted_status")})[1].expanded_url AS quoted_link,
       post.retweeted_status.id AS retweeted_id,
       ({entity_urls_sql("post.retweeted_status")})[1].expanded_url AS retweeted_link
FROM ({DECODED})
WHERE post.quoted_status IS NOT NULL OR post.retweeted_status IS NOT NULL
"""

KEPT_BY_LEGACY_RULES = "(kind = 'retweet' OR (kind <> 'quote' AND (location IS NULL OR length(location) > 4)))"

INGEST_LOSS_AUDIT = f"""
SELECT coalesce(lang, 'unknown') AS lang, kind, count(*) AS accepted,
       count(*) FILTER (kind = 'quote') AS lost_as_quote,
       count(*) FILTER (kind <> 'quote' AND NOT stays) AS lost_short_location,
       count(*) FILTER (stays) AS kept, count(*) FILTER (stays AND missed) AS missed_factchecks
FROM (
    SELECT *, {KEPT_BY_LEGACY_RULES} AS stays, {factchecked_sql("urls")} AND NOT {factchecked_sql("top_urls")} AS missed
    FROM ({ACCEPTED})
)
GROUP BY 1, 2
"""

FACTCHECK_SITE_USAGE = f"""
WITH linking AS (
    SELECT id, coalesce(retweet_of, reply_to) AS original, urls[1].expanded_url AS first_link, unnest(urls) AS url
    FROM ({ACCEPTED})
    WHERE kind <> 'retweet'
)
SELECT fragment, count(DISTINCT id) FILTER (contains(first_link, fragment)) AS posts,
       count(DISTINCT original) FILTER (contains(first_link, fragment)) AS discussions,
       count(DISTINCT id) FILTER (contains(first_link, fragment) IS NOT TRUE) AS overlooked_posts
FROM factcheck_sites LEFT JOIN linking ON contains(url.expanded_url, fragment)
GROUP BY fragment
"""


def lowercase_sql(text: str) -> str:
    """Build SQL for Unicode default lowercasing. DuckDB's `lower` does not handle final sigma or dotted capital I."""
    final_sigma = (
        rf"regexp_replace({text}, '(\pL\pM*)Σ(\pM*(?:[^\pL\pM]|$))', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def words_sql(text: str) -> str:
    return rf"regexp_extract_all({lowercase_sql(text)}, '[\pL\pM\pN]+')"


SCORED = f"""
WITH accepted AS MATERIALIZED ({ACCEPTED}), hits AS (
    SELECT message_id, count(*) FILTER (polarity = 1)::INTEGER AS positive_hits,
           count(*) FILTER (polarity = -1)::INTEGER AS negative_hits
    FROM (SELECT message_id, unnest({words_sql("text")} || [NULL]) AS word FROM accepted WHERE kind <> 'retweet')
    LEFT JOIN (SELECT DISTINCT * FROM sentiment_words) USING (word)
    GROUP BY message_id
)
SELECT *, (positive_hits + 1) / (positive_hits + negative_hits + 2) AS positive_score
FROM accepted LEFT JOIN hits USING (message_id)
"""

LINK_HOST_REACTIONS = rf"""
WITH shared AS (
    SELECT unnest([quoted_id, retweeted_id]) AS original, unnest([quoted_link, retweeted_link]) AS link
    FROM ({EXTRACT_SHARED_LINKS})
), hosts AS (
    SELECT DISTINCT original,
           regexp_replace(regexp_extract({lowercase_sql("link")}, '^https?://([^/?#:]*)', 1), '^www\.', '') AS host
    FROM shared
), responses AS (
    SELECT coalesce(retweet_of, reply_to) AS original, kind, positive_score, {factchecked_sql("urls")} AS flagged
    FROM ({SCORED})
)
SELECT host, count(DISTINCT original) AS posts, count(*) FILTER (kind = 'retweet') AS retweets,
       count(*) FILTER (kind <> 'retweet') AS reactions, count(*) FILTER (flagged) AS factchecked,
       avg(positive_score) AS mean_score
FROM hosts LEFT JOIN responses USING (original)
WHERE host <> '' AND original IS NOT NULL
GROUP BY host
"""
