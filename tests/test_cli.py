import json
import shutil
import uuid

import pytest

from hubbub.cli import build_parser
from hubbub.schemas import POST_COLUMNS
from hubbub.sources.database import MetricsDatabase, PostsDatabase
from hubbub.sources.loads import UpsertTable
from tests.samples import LOOKUP_TABLES, QUOTE_FIELDS, reply
from tests.support import (
    assert_rows_equal,
    create_feed_df,
    post,
    create_posts_df,
    write_tables,
)


@pytest.fixture
def run(spark):
    def run_command(command_line: str) -> None:
        args = build_parser().parse_args(command_line.split())
        args.run(spark, args)

    return run_command


def test_ingest_browse_and_export_end_to_end(spark, run, lookups, tmp_path, capsys):
    replies = [
        reply(id=1, text="good"),
        reply(id=2, text="bad"),
        reply(id=3, in_reply_to_status_id=200),
    ]
    create_feed_df(spark, replies).write.parquet(f"{tmp_path}/inbox")
    run(f"ingest --folder {tmp_path}/inbox --lookups {lookups} --out {tmp_path}/store")

    posts_path = f"{tmp_path}/store/posts"
    run(f"follow metrics --posts {posts_path} --out {tmp_path}/live")
    capsys.readouterr()
    for relation in (f"metrics {posts_path}", f"table {tmp_path}/live/table"):
        run(
            f"browse {relation} --columns tweet_id controversiality --order resonance:desc tweet_id"
        )
        assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
            {"row_no": 1, "tweet_id": 100, "controversiality": 1.0, "total": 2},
            {"row_no": 2, "tweet_id": 200, "controversiality": 0.0, "total": 2},
        ]

    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for _ in range(2):
        run(f"export --posts {posts_path} --url {url} --out {tmp_path}/export")
        run(f"export-metrics --posts {posts_path} --url {url} --connections 2")
    assert PostsDatabase(spark, url).read().count() == 3
    assert_rows_equal(
        MetricsDatabase(spark, url).read().select("tweet_id", "resonance"),
        [(100, 2), (200, 1)],
    )

    run(f"browse posts {posts_path} --where day='2021-03-10' --order id --page-size 1")
    assert list(json.loads(capsys.readouterr().out)) == [
        "row_no",
        *POST_COLUMNS,
        "total",
    ]


def test_ingest_database_with_models_runs_without_address_or_word_tables(
    spark, run, tmp_path
):
    lookups_dir = write_tables(
        tmp_path,
        gazetteer=LOOKUP_TABLES["gazetteer"],
        factcheck_sites=LOOKUP_TABLES["factcheck_sites"],
    )
    create_feed_df(
        spark, [reply(id=1), reply(id=2, location="Old Harbour")]
    ).write.parquet(f"{tmp_path}/inbox")
    create_posts_df(spark, []).write.parquet(f"{tmp_path}/history")
    run(f"learn --posts {tmp_path}/history --out {tmp_path}/scorer")
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    model_args = f"--learned-scorer {tmp_path}/scorer --spacy ru m"
    run(
        f"ingest-database --folder {tmp_path}/inbox --lookups {lookups_dir} --url {url} --out {tmp_path}/out {model_args}"
    )
    assert_rows_equal(
        PostsDatabase(spark, url).read().select("id", "country", "keywords"),
        [(1, "de", []), (2, None, [])],
    )


def test_maintenance_commands_can_be_chained(spark, run, lookups, tmp_path):
    create_feed_df(spark, [reply(id=1, **QUOTE_FIELDS)]).write.parquet(
        f"{tmp_path}/feed"
    )
    create_posts_df(spark, 2 * [post(2, text="bad", retweet_of=200)]).write.parquet(
        f"{tmp_path}/history"
    )
    run(
        f"rank --feed {tmp_path}/feed --history {tmp_path}/history --lookups {lookups} --out {tmp_path} --load a"
    )
    run(f"compact --posts {tmp_path}/posts --out {tmp_path}/compacted")
    run(
        f"rescore --posts {tmp_path}/compacted --lookups {lookups} --out {tmp_path}/rescored"
    )
    run(f"refresh --posts {tmp_path}/rescored --out {tmp_path}/stored --load a")
    run(
        f"publish --posts {tmp_path}/rescored --table upkept_posts --view upkept_metrics"
    )
    run(f"originals --feed {tmp_path}/feed --out {tmp_path}/originals --load a")

    for metrics_df in (
        UpsertTable.open(spark, f"{tmp_path}/stored/metrics").read(),
        spark.table("upkept_metrics"),
    ):
        assert_rows_equal(
            metrics_df.select("tweet_id", "all_re", "neg_re"), [(200, 2.0, 1.0)]
        )
    assert_rows_equal(
        UpsertTable.open(spark, f"{tmp_path}/originals")
        .read()
        .select("post_id", "text"),
        [(200, "quoted")],
    )


def test_gazetteer_locations_and_watch_end_to_end(
    run, lookups, tmp_path, spark, capsys
):
    shutil.copytree(
        lookups, tmp_path / "lookups", ignore=shutil.ignore_patterns("gazetteer.*")
    )
    (tmp_path / "countries.json").write_text('{"berlin": "zz"}')
    create_feed_df(spark, [reply()]).write.parquet(f"{tmp_path}/inbox")
    run(f"gazetteer --countries {tmp_path}/countries.json --lookups {tmp_path}/lookups")
    run(
        f"locations --folder {tmp_path}/inbox --lookups {tmp_path}/lookups --out {tmp_path}/located"
    )
    assert "zz|country" in capsys.readouterr().out
    run(f"watch health --folder {tmp_path}/inbox --out {tmp_path}/health")
    assert "reply|" in capsys.readouterr().out


def test_named_query_result_can_be_saved(spark, run, tables, tmp_path):
    run(f"query sentiment_threshold_sweep --data {tables} --save {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5


def test_stream_requires_exactly_one_source():
    for source_args in ("", "--folder in --servers broker:9092"):
        with pytest.raises(SystemExit):
            build_parser().parse_args(
                f"ingest --lookups a --out b {source_args}".split()
            )
