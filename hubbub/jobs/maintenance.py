"""Maintenance jobs for the posts table. Rewrites go to a new table, leaving the old one intact until it is retired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from hubbub.functions.posts import is_bare_retweet, is_supported_language
from hubbub.functions.times import day_label
from hubbub.operators.sentiment import Scorer, fill_missing_scores
from hubbub.schemas import (
    BARE_RETWEET_TEXT,
    POST_COLUMNS,
    POSTS_DDL,
    check_posts_schema,
)
from hubbub.sources.folders import write_and_read
from hubbub.sources.loads import AppendTable

_DUPLICATE_ROW_CHECK = "repeated_row"


def _build_validation_checks() -> dict[str, Column]:
    return {
        "null_id": expr("id IS NULL"),
        "null_time": expr("created_at IS NULL"),
        "null_text": expr("text IS NULL"),
        "no_original": expr("reply_to IS NULL AND retweet_of IS NULL"),
        "self_reference": expr("id = reply_to OR id = retweet_of"),
        "marker_on_reply": expr(
            f"text = '{BARE_RETWEET_TEXT}' AND reply_to IS NOT NULL"
        ),
        "unscored_text": expr(
            f"text <> '{BARE_RETWEET_TEXT}' AND positive_score IS NULL"
        ),
        "negative_followers": expr("user_followers < 0"),
        "unsupported_language": isnull("lang") | ~is_supported_language("lang"),
        _DUPLICATE_ROW_CHECK: expr("copies > 1"),
    }


def validate(posts: DataFrame, findings_path: str) -> DataFrame:
    """Validate the table's schema and rows, and return the number of failing rows per check.

    Each distinct failing row is written to `findings_path` with ``copies`` and ``failed_checks`` columns.
    """
    check_posts_schema(posts.schema)
    checks = _build_validation_checks()
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    distinct_posts = posts.groupBy(*POST_COLUMNS).agg(count("*").alias("copies"))
    invalid_posts = distinct_posts.withColumn("failed_checks", failed_checks).filter(
        "size(failed_checks) > 0"
    )
    findings = write_and_read(invalid_posts, findings_path)

    def count_failures(name: str) -> Column:
        count_expr = "copies - 1" if name == _DUPLICATE_ROW_CHECK else "copies"
        return expr(
            f"coalesce(sum({count_expr}) FILTER (WHERE array_contains(failed_checks, '{name}')), 0) AS {name}"
        )

    failure_counts = findings.agg(*map(count_failures, checks)).unpivot(
        [], list(checks), "check_name", "failing"
    )
    return failure_counts.withColumn("checked", lit(posts.count()).cast("bigint"))


def compact(posts: DataFrame, target: AppendTable) -> DataFrame:
    """Deduplicate `posts` into the day-partitioned `target` table and return daily row counts before and after.

    Duplicate bare retweets are preserved because the metrics count them.
    """
    is_bare = is_bare_retweet()
    target.append(
        posts.filter(~is_bare).distinct().union(posts.filter(is_bare)), "compacted"
    )
    source_counts = posts.groupBy(day_label("created_at").alias("day")).agg(
        count("*").alias("rows_before")
    )
    target_by_day = target.read(with_folders=True).groupBy("day")
    return source_counts.join(
        target_by_day.agg(
            count("*").alias("rows_after"), count_if(is_bare).alias("bare_retweets")
        ),
        "day",
    )


def rescore(posts: DataFrame, scorer: Scorer, target_path: str) -> DataFrame:
    """Write `posts` with missing scores filled in, and return the written rows with a ``rescored`` flag.

    Rescored rows are written as a separate load, so they can be identified without changing the 13-column schema.
    """
    target = AppendTable(posts.sparkSession, target_path, POSTS_DDL)
    updated_posts = fill_missing_scores(posts, scorer).withColumn(
        "load", expr("if(rescored, 'rescored', 'kept')")
    )
    target.append_loads(updated_posts, ["rescored", "kept"])
    return target.read(with_folders=True).selectExpr(
        *POST_COLUMNS, "load = 'rescored' AS rescored"
    )
