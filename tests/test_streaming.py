"""Streaming tests. Each delivery is ingested by restarting the job after a crash that forces a last-batch replay."""

import os
import random
import uuid

import pyarrow.parquet as pq
import pytest
from hubbub.plans import streams
from hubbub.plans.feed_sql import DECODED
from hubbub.streaming.replies import match_replies
from tests.support import at, post, rows_of, create_duckdb_connection

# Modification time for every file except the first, simulating a restore from backup.
OLD_TIMESTAMP = at(0).timestamp()


def format_created_at(hour: int, day: int = 10, second: int = 0) -> str:
    return f"Wed Mar {day} {hour:02d}:00:{second:02d} +0000 2021"


def test_deduplication_keeps_exactly_one_delivery_per_post(spark, tables):
    deliveries_sql = f"SELECT post.id, message_id, received_at, post.user.followers_count FROM ({DECODED})"
    deliveries = {
        row
        for row in create_duckdb_connection(tables).sql(deliveries_sql).fetchall()
        if row[0] is not None
    }
    deduplicated_rows = rows_of(streams.stream_drop_redeliveries(spark, tables))
    assert set(deduplicated_rows) < deliveries
    assert sorted(id for id, *_ in deduplicated_rows) == sorted(
        {id for id, *_ in deliveries}
    )
