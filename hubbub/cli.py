"""Run Hubbub's jobs and queries. Every location may be on any file system that Spark can reach."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, struct, to_json

from hubbub.jobs import maintenance
from hubbub.jobs.ingest import Ingest
from hubbub.jobs.originals import OriginalPostsTable
from hubbub.jobs.ranking import ingest_and_rank
from hubbub.jobs.refresh import MetricsStore
from hubbub.learning.sentiment import (
    LearnedScorer,
    train_from_ratings,
    train_from_scores,
)
from hubbub.operators.browsing import browse
from hubbub.operators.enrichment import Enricher, dictionary_tagger, lexicon_scorer
from hubbub.operators.geolocation import Atlas
from hubbub.operators.keywords import ModelTagger
from hubbub.operators.metrics import discussion_metrics
from hubbub.operators.sentiment import Scorer, ZeroShotScorer
from hubbub.plans import (
    discussions,
    estimates,
    feed,
    geo,
    ingest,
    language,
    models,
    storage,
    streams,
    subjects,
    threads,
)
from hubbub.schemas import FEED_SCHEMA, POST_COLUMNS, POSTS_DDL, TABLE_SCHEMAS
from hubbub.session import build_session
from hubbub.sources import catalog
from hubbub.sources.archive import Archive
from hubbub.sources.database import (
    DEFAULT_CONNECTIONS,
    DatabaseTable,
    MetricsDatabase,
    PostsDatabase,
)
from hubbub.sources.folders import materialize
from hubbub.sources.gazetteer import load_gazetteer
from hubbub.sources.loads import (
    UpsertTable,
    is_partitioned_by_day,
    posts_table,
    read_posts_at,
)
from hubbub.sources.models import onnx_classifier, spacy_tagger, transformers_classifier
from hubbub.sources.streams import folder_feed, kafka_feed, posts_stream
from hubbub.sources.tables import read_optional_table, read_parquet
from hubbub.streaming import feed as feed_jobs
from hubbub.streaming import posts as post_jobs
from hubbub.streaming.replies import match_replies

Arguments = argparse.Namespace

FEED_JOBS = {
    "health": feed_jobs.watch_health,
    "redeliveries": feed_jobs.drop_redeliveries,
    "replies": match_replies,
}
POST_JOBS = {
    "metrics": post_jobs.keep_metrics,
    "hourly-sentiment": post_jobs.keep_hourly_sentiment,
    "keyword-windows": post_jobs.keep_keyword_windows,
    "bursts": post_jobs.keep_bursts,
    "alerts": post_jobs.keep_alerts,
}

# Credentials come from the environment, where a process list does not show them.
_DATABASE_VARIABLES = {
    "user": "HUBBUB_DATABASE_USER",
    "password": "HUBBUB_DATABASE_PASSWORD",
}

_REQUIRED_OPTIONS = {
    "archive": "folder of the JSON-lines archive",
    "countries": "JSON file from country word to code",
    "data": "folder that holds the input tables",
    "feed": "Parquet file or folder of feed messages",
    "load": "name of this delivery; one that is known is skipped",
    "lookups": "folder that holds the lookup tables",
    "out": "folder for what the job writes",
    "posts": "the posts table",
    "url": "JDBC address of the database",
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (
        feed,
        ingest,
        geo,
        language,
        discussions,
        subjects,
        threads,
        estimates,
        models,
        storage,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_kafka_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.folder:
        return folder_feed(spark, args.folder)
    return kafka_feed(
        spark,
        args.servers,
        args.topic,
        args.start,
        consumer_options=dict(args.consumer),
    )


def _build_database_table[Table: DatabaseTable](
    spark: SparkSession, args: Arguments, kind: type[Table]
) -> Table:
    options = {
        name: os.environ[variable]
        for name, variable in _DATABASE_VARIABLES.items()
        if variable in os.environ
    }
    return kind(spark, args.url, args.table or kind.table, options, args.connections)


def _build_scorer(spark: SparkSession, args: Arguments) -> Scorer:
    if args.learned_scorer:
        return LearnedScorer(args.learned_scorer)
    if args.zero_shot:
        return ZeroShotScorer(transformers_classifier(args.zero_shot))
    if args.onnx:
        return ZeroShotScorer(onnx_classifier(args.onnx))
    return lexicon_scorer(spark, args.lookups)


def _build_enricher(spark: SparkSession, args: Arguments) -> Enricher:
    tagger = None
    if args.spacy:
        has_dictionary = (
            read_optional_table(spark, args.lookups, "word_tags") is not None
        )
        otherwise = dictionary_tagger(spark, args.lookups) if has_dictionary else None
        tagger = ModelTagger(
            {lang: spacy_tagger(name) for lang, name in args.spacy}, otherwise
        )
    return Enricher.from_folder(spark, args.lookups, _build_scorer(spark, args), tagger)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the feed into the posts table."""
    job = feed_jobs.ingest_posts(
        _read_kafka_feed(spark, args),
        _build_enricher(spark, args),
        args.out,
        args.interval,
        args.legacy,
    )
    job.query.awaitTermination()


def _ingest_database(spark: SparkSession, args: Arguments) -> None:
    """Stream the feed into the posts table of a relational database."""
    messages = _read_kafka_feed(spark, args)
    enrich = _build_enricher(spark, args)
    database = _build_database_table(spark, args, PostsDatabase)
    feed_jobs.ingest_into_database(
        messages, enrich, database, args.out, args.interval
    ).query.awaitTermination()


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Write whole days of the feed to the JSON-lines archive."""
    Archive(spark, args.archive).add(read_parquet(spark, args.feed, FEED_SCHEMA))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Load the archive's days into the posts table."""
    Ingest.into(spark, args.out, _build_enricher(spark, args), args.legacy).backfill(
        Archive(spark, args.archive), args.days
    )


def _rank(spark: SparkSession, args: Arguments) -> None:
    """Add stored feed messages to the posts table and write the ranking of all discussions."""
    history = read_parquet(spark, args.history, POSTS_DDL) if args.history else None
    messages = read_parquet(spark, args.feed, FEED_SCHEMA)
    ingest_and_rank(
        messages, _build_enricher(spark, args), args.out, args.load, history
    ).orderBy("ranking").show()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge a load of posts into a stored metrics table."""
    MetricsStore(spark, args.out).merge(
        read_parquet(spark, args.posts, POSTS_DDL), args.load
    )


def _originals(spark: SparkSession, args: Arguments) -> None:
    """Merge the quoted and retweeted posts of stored feed messages into the table of discussed posts."""
    OriginalPostsTable(spark, args.out).merge(
        read_parquet(spark, args.feed, FEED_SCHEMA), args.load
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Check the posts table, and write out the rows that fail."""
    maintenance.validate(
        spark.read.parquet(args.posts, recursiveFileLookup=True), args.out
    ).show()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the posts table into few files per day, without needless copies."""
    maintenance.compact(
        read_parquet(spark, args.posts, POSTS_DDL), posts_table(spark, args.out)
    ).show()


def _rescore(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the posts table with its missing scores filled in."""
    maintenance.rescore(
        read_parquet(spark, args.posts, POSTS_DDL), _build_scorer(spark, args), args.out
    )


def _learn(spark: SparkSession, args: Arguments) -> None:
    """Learn a model for --learned-scorer: from hand ratings if they are given, else from the stored scores."""
    posts = read_parquet(spark, args.posts, POSTS_DDL)
    if args.labels:
        train_from_ratings(
            posts,
            read_parquet(spark, args.labels, TABLE_SCHEMAS["sentiment_labels"]),
            args.out,
        )
    else:
        train_from_scores(posts, args.out)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Keep a table about the feed current."""
    FEED_JOBS[args.job](
        _read_kafka_feed(spark, args), args.out, args.interval
    ).finish().show()


def _locations(spark: SparkSession, args: Arguments) -> None:
    """Keep the table from profile location to country current."""
    atlas = Atlas.from_folder(spark, args.lookups)
    feed_jobs.cache_locations(
        _read_kafka_feed(spark, args), atlas, args.out, args.interval
    ).finish().show()


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Keep a table about the posts current while the posts table grows."""
    POST_JOBS[args.job](
        posts_stream(spark, args.posts), args.out, args.interval
    ).finish().show()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Copy the posts that a relational database does not have yet into it."""
    database = _build_database_table(spark, args, PostsDatabase)
    post_jobs.export_posts(
        posts_stream(spark, args.posts), database, args.out, args.interval
    ).query.awaitTermination()


def _export_metrics(spark: SparkSession, args: Arguments) -> None:
    """Publish or renew the metrics in a relational database, whose readers see the old or the new ones in full."""
    _build_database_table(spark, args, MetricsDatabase).publish(
        discussion_metrics(read_parquet(spark, args.posts, POSTS_DDL))
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Register the posts table and the metrics view in Spark's catalog."""
    catalog.create_posts_table(spark, args.table, args.posts)
    catalog.create_metrics_view(spark, args.view, args.table)
    if is_partitioned_by_day(spark, args.posts):
        catalog.register_day_partitions(spark, f"{args.table}_by_day", args.posts)


def _gazetteer(spark: SparkSession, args: Arguments) -> None:
    """Load the dictionary files into the table gazetteer.parquet of a lookup folder."""
    load_gazetteer(
        spark, args.countries, args.cities, f"{args.lookups}/gazetteer.parquet"
    )


def _browse(spark: SparkSession, args: Arguments) -> None:
    """Print one page as JSON lines: of a posts table, of the metrics over it, or of a table that a job keeps."""
    columns = args.columns
    if args.relation == "table":
        rows = UpsertTable.open(spark, args.path).read()
    elif args.relation == "metrics":
        rows = materialize(
            discussion_metrics(read_parquet(spark, args.path, POSTS_DDL))
        )
    else:
        rows = read_posts_at(spark, args.path)
        columns = columns or POST_COLUMNS
    order = [
        (
            desc_nulls_last(key.removesuffix(":desc"))
            if key.endswith(":desc")
            else asc_nulls_last(key)
        )
        for key in args.order
    ]
    page = browse(
        rows, order, args.where, columns, args.offset, args.page_size
    ).orderBy("row_no")
    for (line,) in page.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and show its first rows or save all of them."""
    result = get_named_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _source_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--folder", help="folder in which Parquet files of feed messages land"
    )
    source.add_argument("--servers", help="Kafka bootstrap servers")
    command.add_argument("--topic", default="tweets")
    command.add_argument(
        "--start", default="latest", help="Kafka offsets to begin at on the first start"
    )
    command.add_argument(
        "--consumer",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Kafka consumer option",
    )


def _database_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--table", help="name in the database, if not posts or metrics"
    )
    command.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="how many tasks may write at a time",
    )


def _interval_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--interval",
        help='time between batches, such as "30 seconds"; without it, catch up and end',
    )


def _scorer_options(command: argparse.ArgumentParser) -> None:
    scorer = command.add_mutually_exclusive_group()
    scorer.add_argument(
        "--learned-scorer",
        metavar="PATH",
        help="score with a model that the learn command saved",
    )
    scorer.add_argument(
        "--zero-shot", metavar="MODEL", help="score with a transformers model"
    )
    scorer.add_argument(
        "--onnx", metavar="FOLDER", help="score with an entailment model in ONNX format"
    )


def _model_options(command: argparse.ArgumentParser) -> None:
    _scorer_options(command)
    command.add_argument(
        "--spacy",
        nargs=2,
        action="append",
        metavar=("LANG", "MODEL"),
        help="tag with a spacy model",
    )


def _legacy_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--legacy", action="store_true", help="apply the legacy rules, losses included"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hubbub", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, required: Sequence[str], *options: Callable
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name in required:
            added.add_argument(f"--{name}", required=True, help=_REQUIRED_OPTIONS[name])
        for add_to in options:
            add_to(added)
        return added

    command(
        _ingest,
        ["lookups", "out"],
        _source_options,
        _interval_option,
        _model_options,
        _legacy_option,
    )
    into_database = (
        _source_options,
        _interval_option,
        _model_options,
        _database_options,
    )
    command(_ingest_database, ["lookups", "url", "out"], *into_database)
    command(_archive, ["feed", "archive"])
    command(
        _backfill, ["archive", "lookups", "out"], _model_options, _legacy_option
    ).add_argument("--days", nargs="+")
    command(_rank, ["feed", "lookups", "out", "load"], _model_options).add_argument(
        "--history", help="earlier posts"
    )
    command(_refresh, ["posts", "out", "load"])
    command(_originals, ["feed", "out", "load"])
    command(_validate, ["posts", "out"])
    command(_compact, ["posts", "out"])
    command(_rescore, ["posts", "lookups", "out"], _scorer_options)
    command(_learn, ["posts", "out"]).add_argument(
        "--labels", help="Parquet table of hand ratings"
    )
    command(_watch, ["out"], _source_options, _interval_option).add_argument(
        "job", choices=FEED_JOBS
    )
    command(_locations, ["lookups", "out"], _source_options, _interval_option)
    command(_follow, ["posts", "out"], _interval_option).add_argument(
        "job", choices=POST_JOBS
    )
    command(_export, ["posts", "url", "out"], _interval_option, _database_options)
    command(_export_metrics, ["posts", "url"], _database_options)
    command(_gazetteer, ["countries", "lookups"]).add_argument(
        "--cities", help="JSON file from city word to code"
    )

    publish = command(_publish, ["posts"])
    publish.add_argument("--table", default="posts")
    publish.add_argument("--view", default="metrics")

    page = command(_browse, [])
    page.add_argument("relation", choices=["posts", "metrics", "table"])
    page.add_argument("path")
    page.add_argument("--where", default="true", help="a SQL condition")
    page.add_argument("--columns", nargs="+")
    page.add_argument("--order", nargs="+", required=True, metavar="COLUMN[:desc]")
    page.add_argument("--offset", type=int, default=0)
    page.add_argument("--page-size", type=int, default=50)

    query = command(_query, ["data"])
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in get_named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(args.master), args)
