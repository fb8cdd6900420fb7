"""DuckDB SQL equivalents of the `plans.threads` queries, using views named after the input tables."""

from hubbub.plans.discussions_sql import REACTIONS, SIDE_COUNTS

THREAD_ROOTS = """
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT id, min(coalesce(retweet_of, reply_to)) AS parent
    FROM stored_posts
    WHERE id IS NOT NULL AND coalesce(retweet_of, reply_to) IS NOT NULL
    GROUP BY id
), rooted(id, root, depth) AS (
    SELECT id, parent, 1 FROM parents WHERE parent NOT IN (SELECT id FROM parents)
    UNION ALL SELECT parents.id, root, depth + 1 FROM parents JOIN rooted ON parent = rooted.id
)
SELECT id, parent, root, depth FROM parents LEFT JOIN rooted USING (id)
"""

THREAD_METRICS = f"""
WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY root, depth) AS width FROM ({THREAD_ROOTS}) WHERE root IS NOT NULL
), shapes AS (
    SELECT root, count(*) AS posts, count(*) FILTER (depth = 1) AS direct_posts, max(depth) AS max_depth,
           max(width) AS max_width
    FROM members
    GROUP BY root
), moods AS (
    SELECT root, count(*) AS n, {SIDE_COUNTS} FROM members JOIN ({REACTIONS}) USING (id) GROUP BY root
)
SELECT shapes.*, coalesce(n, 0) AS reactions, 1 - (abs(positive - negative) + neutral) / n AS controversiality
FROM shapes LEFT JOIN moods USING (root)
"""

POST_INFLUENCE_RANK = """
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source) AS out_links
    FROM (SELECT id AS source, reply_to AS target FROM stored_posts UNION SELECT id, retweet_of FROM stored_posts)
    WHERE source <> target
), posts AS MATERIALIZED (
    SELECT source AS post_id FROM edges UNION SELECT target FROM edges
), ranks(step, post_id, influence) AS (
    SELECT 0, post_id, 1::DOUBLE FROM posts
    UNION ALL
    SELECT own.step + 1, own.post_id, 0.15 + 0.85 * coalesce(sum(sender.influence / out_links), 0)
    FROM ranks own LEFT JOIN edges ON target = own.post_id LEFT JOIN ranks sender ON sender.post_id = source
    WHERE own.step < 20
    GROUP BY own.step, own.post_id
)
SELECT post_id, (SELECT count(*) FROM edges WHERE target = post_id) AS in_links, influence FROM ranks WHERE step = 20
"""
