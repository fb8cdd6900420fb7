import re
from itertools import combinations

from hubbub.operators import subjects
from hubbub.sources.folders import materialize
from tests.support import assert_rows_equal, get_physical_plan, post, create_posts_df


def replies(post_ids, keywords):
    return [post(post_id, reply_to=1, keywords=keywords) for post_id in post_ids]


def test_keyword_lists_are_numerically_encoded_before_shuffle(
    spark, monkeypatch, capsys
):
    materialized_plans = []

    def materialize_spy(df):
        materialized_plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(subjects, "materialize", materialize_spy)
    subjects.keyword_pairs(
        create_posts_df(spark, replies(range(5), ["tax", "vote"]))
    ).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "keyword" in columns for columns in shuffle_inputs
    )
    [keyword_counts_plan] = materialized_plans
    assert re.findall(r"Exchange hashpartitioning\((\w+)", keyword_counts_plan) == [
        "keyword"
    ]


def test_counts_are_exact_with_nulls_duplicates_rare_keywords_and_long_lists(
    spark, either_size
):
    long_list = [f"word{i:02d}" for i in range(subjects.KEYWORDS_PER_TASK + 3)]
    posts = [
        *replies([1, 1, None, None], ["vote", None, "tax", "vote"]),
        *replies([1], ["tax", "vote"]),
        *replies([2], ["tax", "vote", "rare"]),
        *replies([3], ["tax", "vote", ""]),
        *replies([4], ["tax"]),
        *replies([5], None),
        *replies([6], []),
        *replies([7], [None]),
        *replies(range(10, 15), long_list),
    ]
    expected = [
        ("tax", "vote", 5, 6, 5, 14 / 6),
        *((a, b, 5, 5, 5, 14 / 5) for a, b in combinations(long_list, 2)),
    ]
    assert_rows_equal(subjects.keyword_pairs(create_posts_df(spark, posts)), expected)
    assert_rows_equal(subjects.keyword_pairs(create_posts_df(spark, [])), [])
