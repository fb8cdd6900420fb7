"""DuckDB SQL equivalents of the `plans.subjects` queries, using views named after the input tables."""

from hubbub.plans.discussions_sql import INTERACTIONS, REACTIONS, SIDE_COUNTS, day_sql

_REACTION_KEYWORDS = (
    f"SELECT *, unnest(list_distinct(keywords)) AS keyword FROM ({REACTIONS})"
)
_INTERACTION_KEYWORDS = (
    f"SELECT *, unnest(list_distinct(keywords)) AS keyword FROM ({INTERACTIONS})"
)

DISCUSSION_SIDE_KEYWORDS = f"""
WITH two_sided AS (
    SELECT original
    FROM ({REACTIONS})
    GROUP BY original
    HAVING bool_or(side = 'positive') AND bool_or(side = 'negative')
), uses AS (
    SELECT original, side, keyword, count(*) AS reactions
    FROM ({_REACTION_KEYWORDS}) JOIN two_sided USING (original)
    WHERE side IN ('positive', 'negative')
    GROUP BY ALL
)
SELECT original, side,
       row_number() OVER (PARTITION BY original, side ORDER BY reactions DESC, keyword)::INTEGER AS ranking,
       keyword, reactions, (sum(reactions) OVER (PARTITION BY original, keyword) - reactions)::BIGINT AS other_side
FROM uses
QUALIFY ranking <= 5
"""

KEYWORD_CONTROVERSY = f"""
SELECT keyword, count(*) AS reactions, count(DISTINCT original) AS discussions, count(DISTINCT country) AS countries,
       {SIDE_COUNTS}, count(*) FILTER (factchecked) AS factchecked,
       1 - (abs(positive - negative) + neutral) / reactions AS controversiality,
       controversiality * log10(reactions) AS controversiality_adjusted
FROM ({_REACTION_KEYWORDS})
GROUP BY keyword
HAVING count(*) >= 5
"""

KEYWORD_PAIRS = f"""
WITH uses AS MATERIALIZED ({_REACTION_KEYWORDS}), held AS (SELECT keyword, count(*) AS n FROM uses GROUP BY keyword),
pairs AS (
    SELECT keyword_a, keyword_b, count(*) AS together
    FROM (SELECT keyword AS keyword_a, unnest(list_distinct(keywords)) AS keyword_b FROM uses)
    WHERE keyword_a < keyword_b
    GROUP BY ALL
)
SELECT pairs.*, a.n AS reactions_a, b.n AS reactions_b,
       together * (SELECT count(*) FROM ({REACTIONS})) / (a.n * b.n) AS lift
FROM pairs JOIN held a ON a.keyword = keyword_a JOIN held b ON b.keyword = keyword_b
WHERE together >= 5
"""

TRENDING_KEYWORDS = f"""
WITH daily AS (
    SELECT {day_sql("created_at")} AS day, keyword, count(*) AS uses
    FROM ({_INTERACTION_KEYWORDS})
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), rising AS (
    SELECT d.day, d.keyword, d.uses, coalesce(sum(p.uses), 0)::BIGINT AS prior_uses,
           7 * (d.uses + 1) / (prior_uses + 7) AS growth
    FROM daily d LEFT JOIN daily p ON p.keyword = d.keyword AND p.day BETWEEN d.day - 7 AND d.day - 1
    WHERE d.uses >= 5
    GROUP BY d.day, d.keyword, d.uses
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY growth DESC, uses DESC, keyword)::INTEGER AS ranking,
       keyword, uses, prior_uses, growth
FROM rising
QUALIFY ranking <= 10
"""

SIMILAR_DISCUSSIONS = f"""
WITH leading_words AS (
    SELECT original, keyword
    FROM ({_INTERACTION_KEYWORDS})
    GROUP BY original, keyword
    QUALIFY row_number() OVER (PARTITION BY original ORDER BY count(*) DESC, keyword) <= 10
), profiles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY original) AS size FROM leading_words QUALIFY size >= 5
)
SELECT a.original AS original_a, b.original AS original_b, count(*)::INTEGER AS shared_keywords,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM profiles a JOIN profiles b ON a.keyword = b.keyword AND a.original < b.original
GROUP BY a.original, b.original, a.size, b.size
HAVING overlap >= 0.5
"""
