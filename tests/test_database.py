import uuid

import pytest
from hubbub.sources.database import PostsDatabase
from tests.samples import GOLDEN_POSTS
from tests.support import assert_rows_equal, post, create_posts_df


def create_database(spark, database_cls=PostsDatabase, **settings):
    return database_cls(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", **settings
    )


def test_duplicates_staged_by_task_retry_are_not_committed(spark, monkeypatch):
    original_stage = PostsDatabase._stage
    attempts = []

    def stage_with_duplicates(database, posts_df, staging_table):
        attempts.append(staging_table)
        if len(attempts) == 1:
            original_stage(database, posts_df.limit(3), staging_table)
        return original_stage(database, posts_df, staging_table)

    monkeypatch.setattr(PostsDatabase, "_stage", stage_with_duplicates)
    posts_df = create_posts_df(spark, GOLDEN_POSTS)
    database = create_database(spark)
    database.append(posts_df, "a")
    assert len(attempts) == 2
    assert_rows_equal(database.read(), posts_df)


def test_large_load_resumes_from_failed_chunk(spark, monkeypatch):
    original_move, attempts = PostsDatabase._move, []

    def move_with_transient_failure(database, df, chunk_name):
        attempts.append(chunk_name)
        if len(attempts) == 2:
            raise OSError("the connection was lost")
        original_move(database, df, chunk_name)

    monkeypatch.setattr(PostsDatabase, "_move", move_with_transient_failure)
    posts_df = create_posts_df(spark, GOLDEN_POSTS)
    database = create_database(spark, connections=2, rows_per_part=7)
    with pytest.raises(OSError):
        database.append(posts_df, "a")
    assert not database.has("a")
    database.append(posts_df.repartition(3), "a")
    assert attempts == ["a 1/3", "a 2/3", "a 2/3", "a"]
    assert_rows_equal(database.read(), posts_df)


def test_nul_character_is_rejected_only_where_unsupported(spark):
    posts_df = create_posts_df(
        spark,
        [post(1, text="a\0b"), post(2, keywords=[None, "\0"]), post(3, text=None)],
    )
    postgres_db = PostsDatabase(spark, "jdbc:postgresql://db.example/posts")
    derby_db = create_database(spark)
    expected = [(1, "nul_character", None), (2, "nul_character", None), (3, None, None)]
    assert_rows_equal(
        posts_df.select("id", postgres_db.refusal(), derby_db.refusal()), expected
    )
