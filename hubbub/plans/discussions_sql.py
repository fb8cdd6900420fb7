"""DuckDB SQL equivalents of the `plans.discussions` queries, run against views named after the input tables."""

_IDENTITY_COLUMNS = "id, coalesce(retweet_of, reply_to) AS original, created_at, user_verified, user_followers, country, keywords"
_IS_REACTION = "(reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text <> 'RT'))"
IS_BARE_RETWEET = "(text = 'RT' AND retweet_of IS NOT NULL)"

KEYWORDS_TEXT = "CASE WHEN keywords IS NOT NULL THEN coalesce(list_aggregate(keywords, 'string_agg', ' '), '') END"

SIDE_COUNTS = """count(*) FILTER (side = 'positive') AS positive, count(*) FILTER (side = 'negative') AS negative,
       count(*) FILTER (side = 'neutral') AS neutral"""

RANKING_ORDER = "round(controversiality_adjusted, 6) DESC, tweet_id"


def _reactions_sql(posts_table: str) -> str:
    return f"""
    SELECT DISTINCT {_IDENTITY_COLUMNS}, factchecked, positive_score,
           CASE WHEN positive_score IS NULL THEN 'unscored' WHEN positive_score > 0.6 THEN 'positive'
                WHEN positive_score < 0.4 THEN 'negative' ELSE 'neutral' END AS side
    FROM {posts_table} WHERE {_IS_REACTION}"""


def _interactions_sql(posts_table: str) -> str:
    return f"SELECT DISTINCT {_IDENTITY_COLUMNS} FROM {posts_table} WHERE {_IS_REACTION} OR {IS_BARE_RETWEET}"


def day_sql(timestamp_expr: str) -> str:
    return f"timezone('UTC', {timestamp_expr})::DATE"


def hour_sql(timestamp_expr: str) -> str:
    return f"to_timestamp(floor(epoch({timestamp_expr}) / 3600) * 3600)"


_REACH_AGGREGATES = """count(*) AS resonance, min(created_at) AS first_seen, max(created_at) AS last_seen,
       sum(log10(greatest(user_followers, 1))) AS resonance_adjusted,
       string_agg(DISTINCT country, ', ' ORDER BY country) AS countries, count(DISTINCT country) AS countries_count,
       count(*) FILTER (user_verified) AS verified_users"""


def _all_metrics_sql(posts_table: str, period: str = "0") -> str:
    return f"""
    WITH reach AS (SELECT original, {period} AS period, {_REACH_AGGREGATES} FROM ({_interactions_sql(posts_table)}) GROUP BY 1, 2),
    moods AS (
        SELECT original, {period} AS period, count(*) AS n, {SIDE_COUNTS} FROM ({_reactions_sql(posts_table)}) GROUP BY 1, 2
    ), echoes AS (
        SELECT retweet_of AS original, {period} AS period, count(*) AS bare FROM {posts_table} WHERE {IS_BARE_RETWEET} GROUP BY 1, 2
    )
    SELECT original AS tweet_id, first_seen AS earliest, first_seen AS latest, resonance, resonance_adjusted,
           positive::DOUBLE AS pos_re, neutral::DOUBLE AS neu_re, negative::DOUBLE AS neg_re, bare AS bare_rts,
           n::DOUBLE AS all_re, positive / n AS positivity, negative / n AS negativity,
           (negative + bare) / (n + bare) AS neutrality_abs,
           1 - (abs(positive - negative) + neutral) / n AS controversiality,
           controversiality * log10(resonance) AS controversiality_adjusted, countries, countries_count, last_seen,
           (neutral + coalesce(bare, 0)) / (n + coalesce(bare, 0)) AS neutrality, verified_users, period
    FROM reach JOIN moods USING (original, period) LEFT JOIN echoes USING (original, period)"""


def metrics_sql(posts_table: str) -> str:
    return f"SELECT * EXCLUDE (last_seen, neutrality, verified_users, period) FROM ({_all_metrics_sql(posts_table)})"


REACTIONS = _reactions_sql("stored_posts")
INTERACTIONS = _interactions_sql("stored_posts")
_METRICS = metrics_sql("stored_posts")

DISCUSSION_METRICS = f"{_METRICS} ORDER BY controversiality_adjusted DESC, tweet_id"

DISCUSSION_METRICS_CORRECTED = (
    f"SELECT * EXCLUDE (period) FROM ({_all_metrics_sql('stored_posts')})"
)

DISCUSSION_REACH = (
    f"SELECT original, {_REACH_AGGREGATES} FROM ({INTERACTIONS}) GROUP BY original"
)

SELECT_REACTIONS = f"""
SELECT id, original, created_at, user_verified, user_followers, factchecked, positive_score, country,
       {KEYWORDS_TEXT} AS keywords, side
FROM ({REACTIONS})
"""

SELECT_BARE_RETWEETS = f"""
SELECT * REPLACE ({KEYWORDS_TEXT} AS keywords) FROM (SELECT {_IDENTITY_COLUMNS} FROM stored_posts WHERE {IS_BARE_RETWEET})
"""

UNION_INTERACTIONS = (
    f"SELECT * REPLACE ({KEYWORDS_TEXT} AS keywords) FROM ({INTERACTIONS})"
)

STRONGEST_REACTIONS = f"""
SELECT original, side,
       row_number() OVER (
           PARTITION BY original, side
           ORDER BY if(side = 'positive', positive_score, 0) DESC, positive_score, id NULLS LAST
       )::INTEGER AS ranking,
       id, positive_score
FROM (SELECT DISTINCT original, side, id, positive_score FROM ({REACTIONS}) WHERE side IN ('positive', 'negative'))
QUALIFY ranking <= 3
"""

TOP_CONTROVERSIAL_DISCUSSIONS = f"""
WITH uses AS (
    SELECT original AS tweet_id, keyword, count(*) AS n
    FROM (SELECT original, unnest(list_distinct(keywords)) AS keyword FROM ({REACTIONS}))
    GROUP BY ALL
), words AS (
    SELECT tweet_id, array_to_string(list(keyword ORDER BY n DESC, keyword)[:5], ' ') AS words FROM uses GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY {RANKING_ORDER})::INTEGER AS ranking, tweet_id, resonance, controversiality,
       controversiality_adjusted, coalesce(words, '') AS top_keywords
FROM ({_METRICS}) LEFT JOIN words USING (tweet_id)
QUALIFY ranking <= 100
"""

DAILY_TOP_DISCUSSIONS = f"""
WITH top AS (
    SELECT period AS day, row_number() OVER (PARTITION BY period ORDER BY {RANKING_ORDER})::INTEGER AS ranking,
           tweet_id, resonance, controversiality_adjusted
    FROM ({_all_metrics_sql("stored_posts", day_sql("created_at"))})
    QUALIFY ranking <= 10
)
SELECT top.*, previous.ranking AS previous_ranking
FROM top LEFT JOIN top previous ON previous.tweet_id = top.tweet_id AND previous.day = top.day - 1
"""

BROWSE_METRICS = f"""
SELECT row_number() OVER (ORDER BY round(neutrality_abs, 6) DESC NULLS LAST, resonance DESC, tweet_id) AS row_no,
       tweet_id, resonance, neutrality_abs, controversiality, countries, count(*) OVER () AS total
FROM ({_METRICS})
WHERE resonance >= 2 AND countries_count >= 1
QUALIFY row_no BETWEEN 21 AND 70
"""

BROWSE_POSTS = f"""
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id, text, lang, country, keywords) AS row_no, *,
       count(*) OVER () AS total
FROM (SELECT id, created_at, text, lang, country, {KEYWORDS_TEXT} AS keywords FROM stored_posts WHERE factchecked)
QUALIFY row_no BETWEEN 26 AND 50
"""

SEARCH_POSTS = """
WITH terms AS (
    SELECT keyword
    FROM (SELECT unnest(list_distinct(keywords)) AS keyword FROM stored_posts)
    GROUP BY keyword
    ORDER BY count(*) DESC, keyword
    LIMIT 10
), searched AS (
    SELECT id, text, lang, created_at, coalesce(retweet_of, reply_to) AS original, country,
           (SELECT string_agg(keyword, ' ' ORDER BY keyword) FROM terms WHERE list_contains(keywords, keyword))
               AS matched
    FROM stored_posts
    WHERE factchecked AND lang IN ('en', 'es', 'de')
)
SELECT * FROM searched WHERE matched IS NOT NULL
"""

DISCUSSION_TIMELINE = f"""
WITH hours AS (
    SELECT original, {hour_sql("created_at")} AS hour_start, count(*) AS reactions, {SIDE_COUNTS}
    FROM ({REACTIONS})
    WHERE created_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, (sum(reactions) OVER so_far)::BIGINT AS reactions_so_far,
       1 - (abs(sum(positive - negative) OVER so_far) + sum(neutral) OVER so_far) / sum(reactions) OVER so_far
           AS controversiality_so_far
FROM hours
WINDOW so_far AS (PARTITION BY original ORDER BY hour_start)
"""

DISCUSSION_LIFETIMES = f"""
WITH numbered AS (
    SELECT original, created_at, count(*) OVER (PARTITION BY original) AS n,
           row_number() OVER (PARTITION BY original ORDER BY created_at) AS place,
           count(*) OVER (
               PARTITION BY original ORDER BY epoch_us(created_at) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
           ) AS in_hour
    FROM ({INTERACTIONS})
    WHERE created_at IS NOT NULL
)
SELECT original, count(*) AS interactions, min(created_at) AS first_seen,
       min(created_at) FILTER (place = (n + 1) // 2) AS half_at,
       min(created_at) FILTER (place = (9 * n + 9) // 10) AS ninety_at, max(created_at) AS last_seen,
       max(in_hour) AS peak_count, first(created_at ORDER BY in_hour DESC, created_at) AS peak_at
FROM numbered
GROUP BY original
"""

FACTCHECK_EFFECT = f"""
WITH phases AS (
    SELECT *, min(created_at) FILTER (factchecked) OVER (PARTITION BY original) AS first_check,
           CASE WHEN factchecked THEN 'check' WHEN created_at <= first_check THEN 'before' ELSE 'after' END AS phase
    FROM ({REACTIONS})
    WHERE created_at IS NOT NULL
)
SELECT original, count(*) FILTER (phase = 'check') AS checks, min(created_at) AS first_reaction_at,
       min(first_check) AS first_check_at, count(*) FILTER (phase = 'before') AS reactions_before,
       count(*) FILTER (phase = 'after') AS reactions_after,
       avg(positive_score) FILTER (phase = 'before') AS score_before,
       avg(positive_score) FILTER (phase = 'after') AS score_after
FROM phases
WHERE first_check IS NOT NULL
GROUP BY original
"""

_ROLLUP_GRAINS = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {country} AS country, {day} AS day, count(*) AS reactions,
           count(DISTINCT original) AS discussions, {SIDE_COUNTS}, count(*) FILTER (factchecked) AS factchecked,
           avg(positive_score) AS mean_score
    FROM labelled GROUP BY 1, 2, 3"""
    for grain, country, day in (
        ("country_day", "country_label", "day_label"),
        ("country", "country_label", "'*'"),
        ("day", "'*'", "day_label"),
        ("total", "'*'", "'*'"),
    )
)

COUNTRY_SENTIMENT_ROLLUP = f"""
WITH labelled AS (
    SELECT *, coalesce(country, 'unknown') AS country_label,
           coalesce({day_sql("created_at")}::VARCHAR, 'unknown') AS day_label
    FROM ({REACTIONS})
){_ROLLUP_GRAINS}
"""

DISCUSSION_COUNTRY_SPLIT = f"""
WITH stances AS (
    SELECT original, country, {SIDE_COUNTS}, (positive - negative) / count(*) AS stance
    FROM ({REACTIONS})
    WHERE positive_score IS NOT NULL AND country IS NOT NULL
    GROUP BY original, country
    HAVING count(*) >= 3
)
SELECT original, count(*) AS countries,
       first(country ORDER BY stance DESC, country) AS warmest_country, max(stance) AS warmest_stance,
       last(country ORDER BY stance DESC, country) AS coldest_country, min(stance) AS coldest_stance
FROM stances
GROUP BY original
HAVING count(*) >= 2
"""

AUDIENCE_SENTIMENT = f"""
WITH reactions AS ({REACTIONS}), minorities AS (
    SELECT original,
           CASE WHEN positive < negative THEN 'positive' WHEN negative < positive THEN 'negative' END AS minority
    FROM (SELECT original, {SIDE_COUNTS} FROM reactions GROUP BY original)
)
SELECT user_verified IS TRUE AS verified,
       if(user_followers > 0, length(user_followers::VARCHAR), 0)::INTEGER AS follower_band, count(*) AS reactions,
       {SIDE_COUNTS}, avg(positive_score) AS mean_score, count(*) FILTER (side = minority) AS against_majority
FROM reactions JOIN minorities USING (original)
GROUP BY 1, 2
"""
