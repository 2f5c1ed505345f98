"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory.

The tables survive executor loss, which causes a re-read but never changes the result. Only the
randomly named directories created by this module are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import is_local
from tillwatch.sources.filesystem import resolve

_scope_folders: ContextVar[list[str]] = ContextVar("made_in_scope")
_checkpoint_root_lock = Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`, falling back to the SparkContext's checkpoint directory.

    Only a local session may leave both unset. It gets a temporary directory, deleted on exit.
    """
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        existing_dir = sc.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or existing_dir
        if root is None:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            root = tempfile.mkdtemp(prefix="tillwatch-")
            filesystem, hadoop_path = resolve(spark, root)
            filesystem.deleteOnExit(hadoop_path)
        if existing_dir is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when its `scratch_scope` or the application ends."""
    directory = f"{checkpoint_root(spark)}/tillwatch-{uuid.uuid4().hex}"
    filesystem, hadoop_path = resolve(spark, directory)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    _scope_folders.get([]).append(directory)
    return directory


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created inside the block on exit.

    Yields a function that retains a DataFrame's input directories by transferring them to the
    parent scope.
    """
    parent_dirs = _scope_folders.get([])
    scope_dirs = []

    def retain(result: DataFrame) -> DataFrame:
        input_dir_names = {
            name for file in result.inputFiles() for name in file.split("/")[:-1]
        }
        for directory in [
            path for path in scope_dirs if path.rpartition("/")[2] in input_dir_names
        ]:
            scope_dirs.remove(directory)
            parent_dirs.append(directory)
        return result

    token = _scope_folders.set(scope_dirs)
    try:
        yield retain
    finally:
        _scope_folders.reset(token)
        for directory in scope_dirs:
            filesystem, hadoop_path = resolve(spark, directory)
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)


def with_scratch_cleanup(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch directories, except those its result reads.

    The job must take the SparkSession as its first argument.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark) as retain:
            return retain(job(spark, *args, **kwargs))

    return wrapper


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write `df` to scratch storage as Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, the result supports column pruning and has size statistics.
    """
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitions and their row order."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
