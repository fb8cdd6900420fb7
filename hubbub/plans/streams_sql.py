"""DuckDB SQL equivalents of the final `plans.streams` results, using views named after the input tables."""

from hubbub.plans.discussions_sql import (
    IS_BARE_RETWEET,
    REACTIONS,
    SIDE_COUNTS,
    hour_sql,
    metrics_sql,
)
from hubbub.plans.feed_sql import CLASSIFIED, DECODED, created_at_sql
from hubbub.plans.geo_sql import RESOLVE_COUNTRIES

STREAM_FEED_HEALTH = f"""
SELECT {hour_sql("received_at")} AS hour_start, coalesce(reject_reason, kind) AS outcome, count(*) AS messages,
       count(*) FILTER (lag_seconds > 3600) AS late, max(lag_seconds) AS max_lag_seconds
FROM (SELECT *, floor(epoch(received_at) - epoch({created_at_sql("post")}))::BIGINT AS lag_seconds FROM ({CLASSIFIED}))
GROUP BY 1, 2
"""

STREAM_LOCATION_CACHE = f"""
SELECT location, country, method, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS messages
FROM (SELECT post.user.location, received_at FROM ({DECODED})) JOIN ({RESOLVE_COUNTRIES}) USING (location)
GROUP BY location, country, method
"""

STREAM_REPLY_DELAYS = f"""
WITH posts AS MATERIALIZED (
    SELECT post.id, {created_at_sql("post")} AS written, post.in_reply_to_status_id AS reply_to FROM ({DECODED})
)
SELECT DISTINCT reply.id AS reply_id, parent.id AS parent_id, reply.written AS replied_at, parent.written AS parent_at,
       (epoch(reply.written) - epoch(parent.written))::BIGINT AS delay_seconds
FROM posts reply JOIN posts parent ON parent.id = reply.reply_to
WHERE reply.id IS NOT NULL AND delay_seconds BETWEEN 0 AND 86400
"""

STREAM_DISCUSSION_METRICS = metrics_sql("stored_posts")

STREAM_HOURLY_SENTIMENT = f"""
SELECT {hour_sql("created_at")} AS hour_start, coalesce(country, 'unknown') AS country, count(*) AS reactions,
       {SIDE_COUNTS}, avg(positive_score) AS mean_score
FROM ({REACTIONS})
WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""

STREAM_KEYWORD_WINDOWS = """
SELECT to_timestamp((floor(epoch(created_at) / 7200) - steps_back) * 7200) AS window_start, keyword,
       count(*) AS posts, avg(positive_score) AS mean_score
FROM (
    SELECT *, unnest([0, 1, 2]) AS steps_back
    FROM (SELECT created_at, positive_score, unnest(list_distinct(keywords)) AS keyword FROM stored_posts)
)
WHERE created_at IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 5
"""

STREAM_DISCUSSION_BURSTS = f"""
WITH gaps AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY original ORDER BY created_at) AS gap
    FROM (SELECT coalesce(retweet_of, reply_to) AS original, created_at, {IS_BARE_RETWEET} AS bare FROM stored_posts)
    WHERE original IS NOT NULL AND created_at IS NOT NULL
)
SELECT original, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS posts,
       count(*) FILTER (bare) AS bare_retweets
FROM (SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY original ORDER BY created_at) AS burst FROM gaps)
GROUP BY original, burst
"""

STREAM_CONTROVERSY_ALERTS = f"""
WITH running AS (
    SELECT original, created_at AS alert_at, count(*) OVER so_far AS reactions,
           1 - (abs(count(*) FILTER (side = 'positive') OVER so_far - count(*) FILTER (side = 'negative') OVER so_far)
                + count(*) FILTER (side = 'neutral') OVER so_far) / count(*) OVER so_far AS controversiality
    FROM ({REACTIONS})
    WHERE created_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY original ORDER BY created_at)
)
SELECT * FROM running
WHERE reactions >= 10 AND controversiality >= 0.5
QUALIFY row_number() OVER (PARTITION BY original ORDER BY alert_at) = 1
"""
