import random
from collections import Counter
from itertools import combinations

from hubbub.operators import graphs, subjects
from hubbub.plans import subjects as subject_plans
from hubbub.plans import threads
from hubbub.plans.subjects_sql import KEYWORD_PAIRS
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    post,
    create_posts_df,
    create_duckdb_connection,
)


def test_find_roots_handles_deep_chains_stars_and_cycles(spark, either_size):
    chain = [(n + 1, n, 0, n + 1) for n in range(70)]
    star = [(1000 + n, 5, 0, 6) for n in range(40)]
    cyclic = [
        (n, parent, None, None)
        for n, parent in [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4), (-6, -5)]
    ]
    expected = chain + star + cyclic
    assert_rows_equal(
        graphs.find_roots(create_df(spark, expected, "node BIGINT, parent BIGINT")),
        expected,
    )


def test_connected_components_of_shuffled_paths_and_stars(spark, either_size):
    nodes = random.Random(1).sample(range(1000), 60)
    edges = [
        *zip(nodes[:30], nodes[1:31]),
        *((max(nodes[31:55]), n) for n in nodes[31:55]),
        (nodes[55], nodes[55]),
    ]
    components_df = graphs.with_component(
        create_df(spark, zip(nodes), "n INT"),
        create_df(spark, 2 * edges, "a INT, b INT"),
        "n",
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for node, component in brute_force.components(nodes, edges).items()
        ],
    )


def test_influence_matches_reference_pagerank(spark, either_size):
    rng = random.Random(2)
    edges = {(rng.randrange(40), rng.randrange(12)) for _ in range(70)}
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    ranks = dict.fromkeys(out_degree | in_degree, 1.0)
    for _ in range(4):
        ranks = {
            n: 0.15 + 0.85 * sum(ranks[a] / out_degree[a] for a, b in edges if b == n)
            for n in ranks
        }
    actual_df = graphs.influence(
        create_df(spark, edges, "source INT, target INT"), iterations=4
    )
    assert_rows_equal(
        actual_df, [(node, in_degree[node], rank) for node, rank in ranks.items()]
    )


def test_conversation_components_match_brute_force(spark, tables, either_size):
    rows = (
        create_duckdb_connection(tables)
        .sql("SELECT id, reply_to, retweet_of FROM stored_posts")
        .fetchall()
    )
    edges = [
        (post_id, target)
        for post_id, *targets in rows
        for target in targets
        if None not in (post_id, target)
    ]
    components = brute_force.components(
        {value for row in rows for value in row} - {None}, edges
    )
    expected = [
        (post_id, min(component), len(component))
        for post_id, component in components.items()
    ]
    assert_rows_equal(threads.conversation_components(spark, tables), expected)


def test_keyword_communities_match_brute_force(spark, tables, either_size):
    pairs = create_duckdb_connection(tables).sql(KEYWORD_PAIRS).fetchall()
    edges = [
        (a, b)
        for a, b, pair_count, count_a, count_b, _ in pairs
        if 5 * pair_count >= count_a + count_b - pair_count
    ]
    keyword_counts = {a: n for a, _, _, n, _, _ in pairs} | {
        b: n for _, b, _, _, n, _ in pairs
    }
    degree = Counter(keyword for edge in edges for keyword in edge)
    expected = [
        (
            keyword,
            keyword_counts[keyword],
            degree[keyword],
            min(component, key=lambda k: (-keyword_counts[k], k)),
            len(component),
        )
        for keyword, component in brute_force.components(degree, edges).items()
    ]
    assert expected
    assert_rows_equal(subject_plans.keyword_communities(spark, tables), expected)


def test_similar_discussions_finds_all_pairs_among_overlapping_profiles(spark):
    rng = random.Random(3)
    profiles = [
        set(rng.sample("abcdefghijklmnop", rng.randint(4, 10))) for _ in range(120)
    ]
    profiles += 4 * [set("abcde")]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(profiles), 2)
        if min(len(a), len(b)) >= 5 and 2 * len(a & b) >= len(a | b)
    ]
    posts_df = create_posts_df(
        spark,
        [
            post(n, reply_to=n, keywords=sorted(profile))
            for n, profile in enumerate(profiles)
        ],
    )
    assert_rows_equal(subjects.similar_discussions(posts_df), expected)
