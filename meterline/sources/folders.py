"""Helpers for the cluster's shared file system and for materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A path on a file system that Spark can access, such as HDFS or a mounted volume."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._parse = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._parse(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._files.globStatus(self._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def rename(self, target: str) -> None:
        """Rename the directory to `target`, which must not already exist."""
        if self._files.exists(self._parse(target)):
            raise FileExistsError(target)
        if not self._files.rename(self._path, self._parse(target)):
            raise OSError(f"could not rename {self._path.toString()} to {target}")


class _ScratchFolder(SharedPath):
    """A randomly named temporary directory. These are the only directories a run deletes."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = new_folder(spark, "scratch")
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class Scratch:
    """Tracks the tables materialized within one `scratch_scope`."""

    def __init__(self, outer: "Scratch | None") -> None:
        self.outer = outer
        self.folders: list[_ScratchFolder] = []

    def keep(self, materialized_df: DataFrame) -> DataFrame:
        """Let a result of `materialize` outlive this scope."""
        self.folders.remove(_folder_of[materialized_df])
        if self.outer:
            self.outer.folders.append(_folder_of[materialized_df])
        return materialized_df


_scope: ContextVar[Scratch | None] = ContextVar("scratch_scope", default=None)
_folder_of: WeakKeyDictionary[DataFrame, _ScratchFolder] = WeakKeyDictionary()
_local_folder_lock = Lock()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="meterline-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    with _local_folder_lock:
        return f"file:{_local_folder().name}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output directory."""
    return f"{shared_folder(spark).rstrip('/')}/meterline/{prefix}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance partitions by `day` after a shuffle to avoid writing many small files.

    A small day goes to one task, and a large one is split across as many tasks as needed.
    """
    return rows.hint("rebalance", "day")


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize rows in the shared directory until the `scratch_scope` or the application ends.

    This truncates lineage and survives executor loss. Downstream steps benefit from column and
    partition pruning, and Spark plans their joins using the actual data size.
    """
    scratch_dir = _ScratchFolder(rows.sparkSession)
    if scope := _scope.get():
        scope.folders.append(scratch_dir)
    materialized_df = write_table(rows, f"{scratch_dir.path}/rows", partition_by)
    _folder_of[materialized_df] = scratch_dir
    return materialized_df


def supersede(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's rows, then release the materialized `previous_df`."""
    next_df = materialize(rows)
    release(previous_df)
    return next_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a result of `materialize`. It must not be read afterwards."""
    _folder_of[materialized_df].remove()


@contextmanager
def scratch_scope() -> Iterator[Scratch]:
    """Track the tables that `materialize` writes within the block and delete them on exit."""
    scope = Scratch(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for scratch_dir in scope.folders:
            scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block so that multiple writes can reuse it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
