import os
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hubbub.sources import catalog, loads
from hubbub.sources.folders import (
    exists,
    materialize,
    names_in,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from hubbub.sources.loads import AppendTable, UpsertTable, posts_table, read_posts_at
from hubbub.sources.tables import read_posts, split_off_last_day
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    post,
    create_posts_df,
)

SCHEMA = "key INT, value STRING"


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for load, rows in [
        ("a", [(1, "x"), (1, "x")]),
        ("empty", []),
        ("a", [(2, "y")]),
        ("empty", [(3, "z")]),
    ]:
        table.append(create_df(spark, rows, SCHEMA), load)
    assert_rows_equal(table.read(), [(1, "x"), (1, "x")])


def test_failed_load_leaves_no_files_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(0, 4, 1, 1).selectExpr(
        "int(id) AS key", "if(id < 3, 'x', raise_error('no')) AS value"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(failing_df, "a")
    assert os.listdir(tmp_path) == []
    table.append(create_df(spark, [(1, "x")], SCHEMA), "a")
    assert_rows_equal(table.read(), [(1, "x")])


def test_load_with_missing_column_is_rejected(spark, tmp_path):
    keys_df = create_df(spark, [(1,)], "key INT")
    with pytest.raises(PySparkException):
        AppendTable(spark, str(tmp_path), SCHEMA).append(keys_df, "a")
    with pytest.raises(PySparkException):
        UpsertTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(keys_df, "a")


@pytest.mark.parametrize("load", ["", "../up", "a/b", "_hidden", "it's"])
def test_unsafe_load_name_is_rejected(spark, tmp_path, load):
    with pytest.raises(ValueError):
        AppendTable(spark, str(tmp_path), SCHEMA).has(load)


def test_posts_are_partitioned_by_utc_day_and_readable_as_plain_parquet(
    spark, tmp_path
):
    table = posts_table(spark, str(tmp_path))
    table.append(
        create_posts_df(
            spark, [post(1, created_at=at(23, 59)), post(2, created_at=None)]
        ),
        "a",
    )
    assert table.days_of("a") == ["2021-03-10", "unknown"]
    assert spark.read.parquet(str(tmp_path)).count() == 2


@pytest.mark.parametrize("merge_every", [2, 3, 100])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, merge_every):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], merge_every)
    assert_rows_equal(table.read(), [])
    table.upsert(
        create_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")], SCHEMA),
        "first-load",
    )
    first_snapshot_df = table.read()
    table.upsert(
        create_df(spark, [(1, "f"), (3, "g")], SCHEMA),
        "second",
        withdrawn=create_df(spark, [(2,), (3,)], "key INT"),
    )
    table.upsert(create_df(spark, [(3, "h"), (3, "i")], SCHEMA), "third")
    table.upsert(create_df(spark, [], SCHEMA), "fourth")
    table.upsert(create_df(spark, [(1, "again")], SCHEMA), "first-load")
    assert_rows_equal(table.read(), [(1, "f"), (3, "h"), (3, "i"), (4, "e")])
    assert_rows_equal(UpsertTable.open(spark, str(tmp_path)).read(), table.read())
    assert first_snapshot_df.count() == 5


def test_day_filter_prunes_partitions_and_timestamp_filter_is_pushed_down(
    spark, tables, tmp_path
):
    posts_table(spark, str(tmp_path)).append(
        create_posts_df(spark, [post(1), post(2, created_at=at(24))]), "a"
    )
    catalog.register_day_partitions(spark, "posts_in_days", str(tmp_path))
    for posts_df in (read_posts_at(spark, str(tmp_path)), spark.table("posts_in_days")):
        one_day_df = posts_df.filter("day = '2021-03-11'").select("id")
        assert "PartitionFilters: [isnotnull(day" in get_physical_plan(one_day_df)
        assert_rows_equal(one_day_df, [(2,)])
    _, last_day_df = split_off_last_day(read_posts(spark, tables), "created_at")
    assert "PushedFilters: [Or(GreaterThanOrEqual(created_at" in get_physical_plan(
        last_day_df
    )


def test_small_load_file_io_does_not_grow_with_unrelated_history(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], merge_every=4, part="key DIV 10"
    )
    listed_names = []
    keys_df = materialize(create_df(spark, [(1,)], "key INT"))

    def names_in_spy(*args):
        listed_names.extend(names := names_in(*args))
        return names

    monkeypatch.setattr(loads, "names_in", names_in_spy)
    for i in range(10):
        table.upsert(
            create_df(spark, [(10 * i + 1, "x"), (10 * i + 2, "y")], SCHEMA), f"load{i}"
        )
        assert (
            len({*table.rows_of(keys_df).inputFiles()} - {*keys_df.inputFiles()}) == 1
        )
    assert listed_names == []
    assert_rows_equal(table.rows_of(keys_df), [(1, "x")])
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        "4",
        "8",
        "9",
        "10",
    }


def test_load_that_fails_before_publish_is_not_treated_as_committed(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, key=[])
    table.upsert(create_df(spark, [(1, "a")], SCHEMA), "a")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(loads.Draft, "publish")
        table.upsert(create_df(spark, [(1, "b")], SCHEMA), "b")
    for load in ("c", "b", "c"):
        table.upsert(create_df(spark, [(1, load)], SCHEMA), load)
    assert_rows_equal(table.read(), [(1, "a"), (1, "b"), (1, "c")])


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_removes_only_its_own_temporary_folders(spark):
    existing_dir = create_scratch_folder(spark)
    with scratch_scope():
        temp_dir = create_scratch_folder(spark)
        persistent_dir = create_scratch_folder(spark, lasting=True)
    assert [
        exists(spark, path) for path in (existing_dir, temp_dir, persistent_dir)
    ] == [True, False, True]
