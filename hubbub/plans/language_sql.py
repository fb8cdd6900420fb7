"""DuckDB SQL equivalents of the `plans.language` queries, run against views named after the input tables."""

from hubbub.plans.discussions_sql import REACTIONS
from hubbub.plans.feed_sql import ACCEPTED, LANGUAGES, SCORED, words_sql

SCORE_SENTIMENT_LEXICON = f"""
SELECT message_id, positive_hits, negative_hits, positive_score, 1 - positive_score AS negative_score FROM ({SCORED})
"""

TAG_TOKENS_BY_LANGUAGE = f"""
WITH tokens AS (
    SELECT message_id, lang, generate_subscripts(words, 1)::INTEGER AS token_no, unnest(words) AS word
    FROM (SELECT message_id, lang, {words_sql("keyword_text")} AS words FROM ({ACCEPTED}) WHERE lang IN {LANGUAGES})
)
SELECT message_id, token_no, word AS token, lang, coalesce(pos, 'NOUN') AS pos, listed IS TRUE AS is_stop
FROM tokens
LEFT JOIN (SELECT DISTINCT * FROM word_tags) USING (lang, word)
LEFT JOIN (SELECT DISTINCT *, true AS listed FROM stop_words) USING (lang, word)
"""

KEYWORD_LISTS = f"""
SELECT message_id, list(DISTINCT token ORDER BY token) AS keywords
FROM ({TAG_TOKENS_BY_LANGUAGE})
WHERE NOT is_stop AND length(token) >= 2 AND pos IN ('PROPN', 'ADJ', 'NOUN', 'VERB')
GROUP BY message_id
"""

EXTRACT_KEYWORDS = f"""
SELECT message_id, lang, coalesce(array_to_string(keywords, ' '), '') AS keywords,
       coalesce(len(keywords), 0)::INTEGER AS keyword_count
FROM ({ACCEPTED}) LEFT JOIN ({KEYWORD_LISTS}) USING (message_id)
"""

VERDICTS = """
SELECT post_id AS id, if(sum(vote) > 0, 'positive', 'negative') AS verdict
FROM (SELECT post_id, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 END AS vote FROM sentiment_labels)
GROUP BY post_id
HAVING sum(vote) <> 0
"""

EVALUATE_SENTIMENT_SCORES = f"""
WITH examples AS (
    SELECT coalesce(lang, 'unknown') AS lang, positive_score AS score, verdict = 'positive' AS liked
    FROM (SELECT DISTINCT id, lang, positive_score FROM stored_posts) JOIN ({VERDICTS}) USING (id)
    WHERE positive_score IS NOT NULL
), pairs AS (
    SELECT lang, avg((sign(p.score - n.score) + 1) / 2) AS auc
    FROM examples p JOIN examples n USING (lang)
    WHERE p.liked AND NOT n.liked
    GROUP BY lang
)
SELECT lang, count(*) AS examples, count(*) FILTER (liked) AS positives,
       count(*) FILTER (if(liked, score > 0.6, score < 0.4)) AS agreed,
       count(*) FILTER (score BETWEEN 0.4 AND 0.6) AS neutral,
       count(*) FILTER (if(liked, score < 0.4, score > 0.6)) AS opposed, min(auc) AS auc
FROM examples LEFT JOIN pairs USING (lang)
GROUP BY lang
"""

SENTIMENT_THRESHOLD_SWEEP = f"""
WITH bands(band_width, low, high) AS (
    VALUES (0, 0.5, 0.5), (10, 0.45, 0.55), (20, 0.4, 0.6), (40, 0.3, 0.7), (60, 0.2, 0.8)
), discussions AS (
    SELECT band_width, count(*) FILTER (positive_score > high) AS p, count(*) FILTER (positive_score < low) AS n,
           count(positive_score) - p - n AS u, 1 - (abs(p - n) + u) / count(*) AS controversiality
    FROM (SELECT *, unnest([0, 10, 20, 40, 60]) AS band_width FROM ({REACTIONS})) JOIN bands USING (band_width)
    GROUP BY band_width, original
)
SELECT band_width, coalesce(sum(p), 0)::BIGINT AS positive, coalesce(sum(n), 0)::BIGINT AS negative,
       coalesce(sum(u), 0)::BIGINT AS neutral, count(*) FILTER (controversiality >= 0.5) AS divided,
       avg(controversiality) AS mean_controversiality
FROM bands LEFT JOIN discussions USING (band_width)
GROUP BY band_width
"""
