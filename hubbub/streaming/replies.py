"""Join replies to their parent posts within the live feed.

A stream-stream join would keep all replies to a viral post in one task's state. Instead, both endpoints of a
candidate match are stored in a table partitioned by day, and each batch is joined only to the partitions in range.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, unix_seconds

from hubbub.functions.times import DAY, parse_post_time
from hubbub.operators.messages import decode
from hubbub.operators.skew import deduplicate, fits_broadcast, lookup_join, salted_join
from hubbub.sources.folders import materialize
from hubbub.sources.loads import AppendTable, UpsertTable
from hubbub.streaming.runner import RunningJob, start_stateful_batch_writer

_ENDPOINTS_SCHEMA = "parent_id BIGINT, reply_id BIGINT, at TIMESTAMP"
_MATCHES_SCHEMA = "reply_id BIGINT, parent_id BIGINT, replied_at TIMESTAMP, parent_at TIMESTAMP, delay_seconds BIGINT"
_DAY_NUMBER = f"floor(unix_seconds(at) / {DAY})"


def _extract_endpoints(feed: DataFrame) -> DataFrame:
    """Emit each post as a candidate parent with a null ``reply_id``, and each reply again keyed by its parent id."""
    created_at = parse_post_time(col("post.created_at")).alias("at")
    posts = (
        decode(feed)
        .select("post.id", "post.in_reply_to_status_id", created_at)
        .dropna(subset=["id", "at"])
    )
    stack_expr = "stack(2, id, CAST(NULL AS BIGINT), in_reply_to_status_id, id) AS (parent_id, reply_id)"
    return posts.selectExpr(stack_expr, "at").filter("parent_id IS NOT NULL")


def _select_replies(endpoints: DataFrame) -> DataFrame:
    return endpoints.filter("reply_id IS NOT NULL").selectExpr(
        "parent_id", "reply_id", "at AS replied_at"
    )


def _select_parents(endpoints: DataFrame) -> DataFrame:
    return endpoints.filter("reply_id IS NULL").selectExpr(
        "parent_id", "at AS parent_at"
    )


def _find_new_matches(
    batch: DataFrame, endpoints: UpsertTable, within_seconds: int
) -> DataFrame:
    """Return the matches with at least one endpoint in `batch`, which must not yet be stored in `endpoints`."""
    max_days = math.ceil(within_seconds / DAY)
    batch_days = batch.selectExpr(_DAY_NUMBER).distinct().collect()
    stored = endpoints.read_parts(
        {
            day + offset
            for (day,) in batch_days
            for offset in range(-max_days, max_days + 1)
        }
    )
    stored_parents = _select_parents(stored)

    new_parent_matches = lookup_join(
        _select_replies(stored.union(batch)),
        _select_parents(batch),
        ["parent_id"],
        rereadable=True,
    )
    if fits_broadcast(batch):
        stored_parent_matches = stored_parents.join(
            broadcast(_select_replies(batch)), "parent_id"
        )
    else:
        stored_parent_matches = salted_join(
            _select_replies(batch), stored_parents, ["parent_id"], rereadable=True
        )
    return (
        new_parent_matches.unionByName(stored_parent_matches)
        .withColumn(
            "delay_seconds", unix_seconds("replied_at") - unix_seconds("parent_at")
        )
        .filter(col("delay_seconds").between(0, within_seconds))
    )


def match_replies(
    feed: DataFrame, folder: str, interval: str | None = None, within_seconds: int = DAY
) -> RunningJob:
    """Append each reply posted within `within_seconds` of its parent exactly once, as soon as both have arrived."""
    endpoints = UpsertTable(
        feed.sparkSession, f"{folder}/ends", _ENDPOINTS_SCHEMA, key=[], part=_DAY_NUMBER
    )
    matches = AppendTable(feed.sparkSession, f"{folder}/table", _MATCHES_SCHEMA)

    def write_batch(batch: DataFrame, load: str) -> None:
        if not endpoints.has(load):
            new_endpoints = materialize(batch)
            matches.append(
                _find_new_matches(new_endpoints, endpoints, within_seconds), load
            )
            endpoints.upsert(new_endpoints, load)

    query = start_stateful_batch_writer(
        deduplicate(_extract_endpoints(feed)),
        write_batch,
        endpoints.has,
        folder,
        interval,
        mode="append",
    )
    return RunningJob(query, matches.read)
