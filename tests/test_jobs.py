from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from hubbub.jobs import maintenance
from hubbub.jobs.originals import OriginalPostsTable
from hubbub.sources import catalog
from hubbub.sources.tables import read_feed
from tests.support import assert_rows_equal, at, create_posts_df, rows_of


def test_incremental_originals_merge_matches_full_load(spark, tables, tmp_path):
    feed_df = read_feed(spark, tables)
    full_table = OriginalPostsTable(spark, str(tmp_path / "whole"))
    incremental_table = OriginalPostsTable(spark, str(tmp_path / "pieced"))
    full_table.merge(feed_df, "all")
    for remainder in (1, 0, 1):
        incremental_table.merge(
            feed_df.filter(f"pmod(message_id, 2) = {remainder}"), f"part-{remainder}"
        )
    assert_rows_equal(incremental_table.read(), full_table.read())


def test_validation_reports_all_schema_mismatches(spark, tmp_path):
    posts_df = (
        create_posts_df(spark, [])
        .drop("lang")
        .withColumns({"id": lit(1.0), "extra": lit(1)})
    )
    with pytest.raises(
        ValueError, match="id: expected bigint, found double; lang: .*; extra: "
    ):
        maintenance.validate(posts_df, str(tmp_path / "findings"))
