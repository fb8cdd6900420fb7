import math

import duckdb
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from hubbub.operators import browsing
from hubbub.plans import discussions
from hubbub.plans.discussions_sql import DISCUSSION_METRICS_CORRECTED
from tests.support import at, post, rows_of

# Use low-cardinality columns so that duplicates and near-duplicates are common.
COLLIDING_POSTS_STRATEGY = st.lists(
    st.builds(
        post,
        id=st.sampled_from([None, 1]),
        text=st.sampled_from([None, "RT", "rt"]),
        created_at=st.sampled_from([None, at(1), at(2)]),
        user_verified=st.sampled_from([None, True]),
        user_followers=st.sampled_from([None, -1, 100]),
        reply_to=st.sampled_from([None, 10]),
        retweet_of=st.sampled_from([None, 10, 20]),
        factchecked=st.sampled_from([None, True]),
        positive_score=st.sampled_from([None, 0.1, 0.4, 0.6, 0.9]),
        country=st.sampled_from([None, "de", "fr"]),
    ),
    min_size=60,
    max_size=120,
)


def test_discussions_are_sorted_by_controversiality_descending(spark, tables):
    scores = [
        row.controversiality_adjusted
        for row in discussions.discussion_metrics(spark, tables).collect()
    ]
    assert scores == sorted(scores, reverse=True)


def test_pagination_is_consistent_across_shallow_and_deep_offsets(spark, monkeypatch):
    monkeypatch.setattr(browsing, "SHALLOW_ROWS", 20)
    df = spark.range(100).withColumn("group", col("id") % 3)
    order_by = [desc("group"), "id"]
    pages = [
        browsing.browse(df, order_by, "id < 50", ["id"], offset, 20)
        for offset in (0, 20, 40, 60)
    ]
    expected_ids = sorted(range(50), key=lambda id: (-(id % 3), id))
    assert [row for page in pages for row in sorted(rows_of(page))] == [
        (n, id, 50) for n, id in enumerate(expected_ids, 1)
    ]
