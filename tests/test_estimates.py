"""Check that approximate aggregates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from hubbub.operators import sketches
from hubbub.plans import estimates
from hubbub.plans.discussions_sql import INTERACTIONS, REACTIONS
from tests.support import get_data_dir, create_duckdb_connection


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, tables):
    return tables if request.param == "awkward" else get_data_dir(request.param)


def assert_close(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(0.2 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.99 * len(
        errors
    )


def test_approx_discussion_sizes(spark, folder):
    connection = create_duckdb_connection(folder)
    keyword_count_expr = "len(list_distinct(flatten(list(keywords))))"
    distinct_counts_sql = f"SELECT original, count(*), {keyword_count_expr} FROM ({INTERACTIONS}) GROUP BY 1"
    exact = {
        original: counts
        for original, *counts in connection.sql(distinct_counts_sql).fetchall()
    }
    stored_counts = connection.sql(
        """SELECT coalesce(retweet_of, reply_to), count(*) FROM stored_posts
           WHERE reply_to IS NOT NULL OR (retweet_of IS NOT NULL AND text IS NOT NULL) GROUP BY 1"""
    )
    estimated = estimates.approx_discussion_sizes(spark, folder).collect()
    assert sorted(row[:2] for row in estimated) == sorted(stored_counts.fetchall())
    assert_close((row.resonance_estimate, exact[row.original][0]) for row in estimated)
    assert_close((row.keywords_estimate, exact[row.original][1]) for row in estimated)


def test_approx_keyword_reach(spark, folder):
    exact = create_duckdb_connection(folder).sql(
        """SELECT keyword, period, count(*), count(DISTINCT original)
           FROM (SELECT *, unnest([date_trunc('week', created_at)::DATE::VARCHAR, 'all']) AS period
                 FROM (SELECT coalesce(retweet_of, reply_to) AS original, created_at,
                              unnest(list_distinct(keywords)) AS keyword FROM stored_posts))
           WHERE original IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""
    )
    estimated = estimates.approx_keyword_reach(spark, folder).collect()
    pairs = list(zip(sorted(estimated), sorted(exact.fetchall()), strict=True))
    assert all(actual[:3] == expected[:3] for actual, expected in pairs)
    assert_close((actual[3], expected[3]) for actual, expected in pairs)


def test_approx_reaction_quantiles(spark, folder):
    connection, values_by_group = create_duckdb_connection(folder), {}
    for measure in ("positive_score", "user_followers"):
        non_null_sql = f"FROM ({REACTIONS}) WHERE {measure} IS NOT NULL"
        values_sql = f"SELECT coalesce(country, 'unknown'), list({measure}) {non_null_sql} GROUP BY 1"
        values_by_group |= {
            (country, measure): sorted(values)
            for country, values in connection.sql(values_sql).fetchall()
        }
    estimated = estimates.approx_reaction_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, p) for key in values_by_group for p in sketches.PERCENTILES
    )
    for country, measure, percentile, count, estimate in estimated:
        values = values_by_group[country, measure]
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.005) * count + 1
            and upper_rank >= (percentile / 100 - 0.005) * count - 1
        )


def test_approx_frequent_keywords(spark, folder):
    occurrences = create_duckdb_connection(folder).sql(
        "SELECT coalesce(lang, 'unknown'), unnest(list_distinct(keywords)) FROM stored_posts"
    )
    exact = Counter(occurrences.fetchall())
    totals = Counter(lang for lang, _ in exact.elements())
    estimated = estimates.approx_frequent_keywords(spark, folder).collect()
    assert {key for key, count in exact.items() if 500 * count >= totals[key[0]]} <= {
        row[:2] for row in estimated
    }
    for lang, keyword, total, estimate in estimated:
        assert total == totals[lang]
        assert (
            1000 * abs(estimate - exact[lang, keyword])
            <= total
            <= 1000 * exact[lang, keyword]
        )
