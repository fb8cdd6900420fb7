"""Check that each named query with reference SQL returns the same columns and rows as that SQL."""

import importlib
import importlib.util
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hubbub.cli import get_named_queries
from hubbub.operators import skew
from tests.support import assert_matches_sql, get_data_dir

QUERIES = get_named_queries()


def _sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _sql(name)]


def _run_selected_comparisons(request, spark, data_dir: str) -> dict[str, Future]:
    """Return a future per selected comparison. They run concurrently because planning dominates small queries."""

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), _sql(name), data_dir)

    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    selected_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(compare, name) for name in selected_names}


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, tables):
    return _run_selected_comparisons(request, spark, tables)


@pytest.fixture(scope="module")
def on_odd_tables(request, spark):
    if not os.path.isdir(get_data_dir("odd")):
        pytest.skip("the test data has no odd tables")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "BROADCAST_BYTES", 0)
        patch.setattr(skew, "ROWS_PER_TASK", 50)
        return _run_selected_comparisons(request, spark, get_data_dir("odd"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_nulls_and_duplicates_without_broadcasts(
    on_odd_tables, name
):
    on_odd_tables[name].result()


@pytest.mark.parametrize(
    "name",
    ["factcheck_effect", "keyword_pairs", "similar_discussions", "stream_reply_delays"],
)
def test_query_matches_sql_on_edge_cases_without_broadcasts(
    spark, tables, as_if_large, name
):
    assert_matches_sql(QUERIES[name](spark, tables), _sql(name), tables)
