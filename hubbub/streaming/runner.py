"""Start streaming queries that write each micro-batch as a named load, making replays idempotent."""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hubbub.schemas import as_ddl
from hubbub.session import is_local
from hubbub.sources.folders import scratch_scope
from hubbub.sources.loads import UpsertTable

# These jobs never drop late rows, so their state is unbounded and belongs on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, the default manager launches several helper processes for every checkpoint file that it renames.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a query copies them when it starts."""
    with _settings_lock, ExitStack() as cleanup:
        for name, value in (
            _STATE_SETTINGS | (_LOCAL_SETTINGS if is_local(spark) else {})
        ).items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                cleanup.callback(spark.conf.unset, name)
        yield


def start_batch_writer(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    folder: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch, load)`` for each micro-batch, checkpointing to ``checkpoint`` under `folder`.

    With a trigger `interval` such as ``"30 seconds"``, the query runs until stopped. Without one, it processes the
    available data and terminates. Load names combine the query id and batch id, so a replayed batch reuses its name
    and a fresh checkpoint never collides with an existing load.
    """
    spark = df.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            write_batch(batch, f"{query_id}.{batch_id:09d}")

    writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _stream_defaults(spark):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


def start_stateful_batch_writer(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    is_committed: Callable[[str], bool],
    folder: str,
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Run `start_batch_writer` for a stateful query, whose state advances only when a batch is fully consumed.

    `write_batch` skips a replayed batch for which `is_committed` is true, so it is consumed here with a no-op write.
    """

    def consume_and_write(batch: DataFrame, load: str) -> None:
        if is_committed(load):
            batch.write.format("noop").mode("append").save()
        write_batch(batch, load)

    return start_batch_writer(df, consume_and_write, folder, interval, mode)


def start_upsert_job(
    agg_df: DataFrame, key: list[str], folder: str, interval: str | None
) -> RunningJob:
    """Upsert the changed rows of a streaming aggregation into ``table`` under `folder` after each batch."""
    table = UpsertTable(
        agg_df.sparkSession, f"{folder}/table", as_ddl(agg_df.schema), key
    )
    return RunningJob(
        start_stateful_batch_writer(agg_df, table.upsert, table.has, folder, interval),
        table.read,
    )
