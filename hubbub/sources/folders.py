"""Utilities for Hadoop-compatible file systems and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hubbub.session import is_local

_scratch_scope_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in `folder`, excluding those Spark treats as hidden. Return [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class Draft:
    """A hidden staging folder under `parent` that holds output until it is published.

    Publishing is atomic if the file system supports atomic folder renames, which streaming checkpoints
    also require. The staging folder and any unpublished output are deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self.path = f"{parent}/_draft-{uuid.uuid4().hex}"

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def publish(self, name: str) -> None:
        """Move the staged subfolder `name` into the parent, publishing an empty folder if nothing was written."""
        fs, source = _get_fs_and_path(self._spark, f"{self.path}/{name}")
        _, target = _get_fs_and_path(self._spark, f"{self._parent}/{name}")
        if not fs.exists(source):
            fs.mkdirs(source)
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(
                f"cannot publish {self._parent}/{name}; is another job writing this table?"
            )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, which a cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hubbub-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a unique table or view name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/hubbub/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create an empty scratch folder in the shared folder and return its path.

    It is deleted when the enclosing `scratch_scope` exits. If `lasting` is set or no scope is active, it is
    deleted when the application ends instead.
    """
    path = make_unique_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    scope = _scratch_scope_stack.get()
    if scope is None or lasting:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit so they do not accumulate across micro-batches."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope_stack.reset, _scratch_scope_stack.set(scope))
        yield


def materialize(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Write `rows` to a folder from `create_scratch_folder` and read them back.

    This truncates the lineage in a way that survives executor loss, avoids recomputation for multiple consumers,
    and gives downstream joins actual size statistics instead of estimates.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, lasting)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a Parquet table at `path`, which must not already exist, and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
